"""Check jobs on the sample tables against reference SQL, brute force or held-out labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest

from listenlab.llm import queries, queries_sql
from listenlab.llm.simhash import fingerprint
from tests.llm.test_packing import encode_text, load
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    group_by_key,
    records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return {
        row["doc_id"]: row
        for row in records(queries.read_table(spark, data_dir, "documents"))
    }


@pytest.fixture
def per_document(spark, data_dir, docs):
    """Return a job runner that asserts one row per document and merges in the document's fields."""

    def run_job(job):
        rows = records(job(spark, data_dir))
        assert sorted(row["doc_id"] for row in rows) == sorted(docs)
        return [docs[row["doc_id"]] | row for row in rows]

    return run_job


def get_hash_bucket(row, num_buckets):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_buckets


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.TOP_INNER_PRODUCTS)


def test_repeated_passages_match_reference_sql(spark, data_dir):
    result_df = queries.repeated_passages(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.TEXTS_WITHOUT_REPEATS)


def test_only_documents_containing_benchmark_items_are_contaminated(
    spark, data_dir, per_document
):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize_text(text)
        for _, text in collect_tuples(queries.read_table(spark, data_dir, "benchmark"))
    ]
    rows = per_document(queries.benchmark_leaks)
    assert any(row["contaminated"] for row in rows)
    for row in rows:
        match_count = sum(map(normalize_text(row["text"]).__contains__, items))
        assert (row["contaminated"], row["n_items"]) == (match_count > 0, match_count)


def test_page_texts_extracts_article_text_blocks(spark, data_dir):
    def build_expected_row(page_id, url, page_html):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        return page_id, url, text, len(text)

    pages = collect_tuples(queries.read_table(spark, data_dir, "pages"))
    assert_rows_equal(
        queries.page_texts(spark, data_dir),
        [build_expected_row(*page) for page in pages],
    )


def test_near_duplicates_match_brute_force_connected_components(per_document):
    rows = per_document(queries.near_duplicates)
    fingerprints = [fingerprint(row["text"].encode()) % 2**64 for row in rows]
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    fingerprints, labels = np.array(fingerprints, np.uint64), np.array(
        [row["doc_id"] for row in rows]
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = next_labels
    assert [row["component_id"] for row in rows] == labels.tolist()


def test_document_licenses_match_license_notices_in_text(per_document):
    license_by_notice = {
        "gnu general public license version 3": "GPL-3.0",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
        "under the mit license": "MIT",
        "cc by nc 4 0": "CC-BY-NC-4.0",
        "the apache license version 2 0": "Apache-2.0",
    }
    rows = per_document(queries.document_licenses)
    assert {row["license"] for row in rows} == {None, *license_by_notice.values()}
    for row in rows:
        normalized_text = " ".join(re.findall(r"\w+", row["text"].lower()))
        expected = {
            name
            for notice, name in license_by_notice.items()
            if notice in normalized_text
        }
        assert set(row["licenses"].split(",")) - {""} == expected


def test_language_prediction_is_accurate_on_held_out_documents(per_document):
    rows = per_document(queries.document_languages)
    assert all(row["held_out"] == (get_hash_bucket(row, 4) == 2) for row in rows)
    assert (
        np.mean([row["lang"] == row["lang_pred"] for row in rows if row["held_out"]])
        >= 0.99
    )


def test_packed_sequences_contain_every_token_once_with_low_padding(
    spark, data_dir, docs
):
    chunks = records(
        queries.packed_sequences(spark, data_dir).orderBy("sequence_id", "offset")
    )
    tokenizer = load(queries.DEFAULT_TOKENIZER)
    chunks_by_doc = group_by_key(chunks, "doc_id")
    assert list(chunks_by_doc) == sorted(docs)
    for doc_id, doc_chunks in chunks_by_doc.items():
        token_ids = np.array(encode_text(tokenizer, docs[doc_id]["text"]), "<u4")
        parts = np.split(token_ids, [chunk["start"] for chunk in doc_chunks[1:]])
        expected = [(len(part), zlib.crc32(part), len(token_ids)) for part in parts]
        assert [
            (c["length"], c["ids_crc32"], c["doc_tokens"]) for c in doc_chunks
        ] == expected
    assert sum(c["length"] for c in chunks) > 0.98 * 4_096 * len(
        group_by_key(chunks, "sequence_id")
    )


def test_held_out_likelihoods_beat_unigram_baseline(per_document):
    splits = group_by_key(per_document(queries.document_likelihoods), "held_out")
    assert all(
        (get_hash_bucket(row, 10) == 0) == held_out
        for held_out, rows in splits.items()
        for row in rows
    )
    assert {r["train_tokens"] for r in splits[True]} == {
        sum(r["n_tokens"] for r in splits[False])
    }
    assert all(row["n_known"] == row["n_tokens"] for row in splits[False])
    assert np.mean([row["score"] > row["base_score"] for row in splits[True]]) > 0.9


def test_document_secrets_reports_matches_meeting_min_length(per_document):
    assignment_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    for row in per_document(queries.document_secrets):
        matches = sorted(
            (match.start(), rank, f"{name}:{match.start()}:{match.end()}")
            for rank, (name, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, row["text"], re.ASCII)
            if len(match[1]) >= min_length
        )
        spans = [span for _, _, span in matches]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(row["spans"].split(","))
        for name, _, _ in rules:
            assert row[f"n_{name}"] == sum(span.startswith(name) for span in spans)
