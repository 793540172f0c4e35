"""Corpus pipeline tests. All texts and the credential are synthetic."""

import corpus_pipeline
from listenlab.llm.queries import DEFAULT_TOKENIZER, read_table
from listenlab.sources.filesystem import materialize
from tests.llm.support import random_text, with_conflicting_columns
from tests.llm.test_packing import encode_text, load, unpack_token_ids
from tests.support import assert_rows_equal, make_df, records, collect_tuples

BENCHMARK_ITEM = (
    "Which of these rivers is the longest, and through how many countries does it flow?"
)
SECRET_TEXT = (
    "The settings of the server say token = 'madeup0madeup0madeup' and nothing else."
)
CLEAN_TEXT = "The children walked through the woods, and the weather was cold."


def write_tables(spark, data_dir, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = with_conflicting_columns(make_df(spark, schema, rows))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT.upper(),
        f"The quiz asks: {BENCHMARK_ITEM}",
        SECRET_TEXT,
        None,
        "",
        "12 345",
    ]
    texts.append(random_text(0, 30_000))
    rows = [
        (doc_id, text, "xx" if doc_id == 7 else "en", None, None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[0], (None, "The text without an id", "en", "web", 22)]
    rows += [
        (8, "これは日本語の文章です", None, "web", 11),
        (9, "The cold woods", None, "web", 14),
    ]
    docs_df = input_df = write_tables(spark, tmp_path, rows)

    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage[name] = [
            row["doc_id"] for row in records(docs_df.orderBy("doc_id"))
        ]
    assert doc_ids_by_stage == {
        "language_id": [None, 0, 0, 1, 2, 3, 7, 9],
        "near_dedup": [0, 2, 3, 7, 9],
        "decontamination": [0, 3, 7, 9],
        "secret_scan": [0, 3, 7, 9],
    }
    expected_texts = [
        CLEAN_TEXT,
        SECRET_TEXT.replace("madeup0madeup0madeup", "***"),
        texts[7],
        "The cold woods",
    ]
    assert_rows_equal(
        docs_df.select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )

    chunks_df = corpus_pipeline.run(spark, str(tmp_path)).orderBy(
        "sequence_id", "offset"
    )
    tokenizer = load(DEFAULT_TOKENIZER)
    packed_ids = b"".join(ids for (ids,) in collect_tuples(chunks_df, "ids"))
    assert unpack_token_ids(packed_ids) == [
        token for text in expected_texts for token in encode_text(tokenizer, text)
    ]


def test_language_filter_keeps_known_and_drops_unknown_languages_in_same_script(
    spark, data_dir
):
    unknown_lang_texts = [
        "Il tempo questa mattina era piuttosto freddo, e i bambini camminavano nel bosco. "
        "Niente di quello che avevano pensato avrebbe cambiato le cose.",
        "Het weer was vanochtend nogal koud, en de kinderen liepen door het bos. "
        "Niets waarover zij hadden nagedacht zou iets hebben veranderd.",
    ]
    rows = collect_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text", "lang"
    )
    # Synthetic text that is closer to another language than to its labelled one.
    rows.append((-2, "Lesenreréch éch est èreè.", "fr"))
    prefixes = (text.split()[:40] for _, text, _ in rows)
    prose_prefixes = [
        words for words in prefixes if len(set(filter(str.isalpha, words))) > 25
    ][:100]
    known_lang_texts = [
        " ".join(words[:count]) for words in prose_prefixes for count in (10, 40)
    ]
    unlabelled_rows = [
        (-1, text, None) for text in unknown_lang_texts + known_lang_texts
    ]
    docs_df = make_df(
        spark, "doc_id long, text string, lang string", rows + unlabelled_rows
    )
    filtered_rows = collect_tuples(
        corpus_pipeline.keep_known_languages(spark, docs_df, data_dir), "text", "lang"
    )
    assert sorted(text for text, lang in filtered_rows if lang is None) == sorted(
        known_lang_texts
    )
    assert len(known_lang_texts) == 200 and len(filtered_rows) == len(rows) + len(
        known_lang_texts
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
