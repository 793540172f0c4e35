import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listenlab.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_min_cost_cuts,
    pack_documents,
)
from listenlab.llm.queries import END_ID, DEFAULT_TOKENIZER
from listenlab.llm.tokens import tokenize
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import assert_rows_equal, group_by_key, records, collect_tuples


def load(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_batch_tokenization_matches_per_text_encoding(name):
    fragments = [
        *"aeΣİß'.!? \n\t\x1c\x85\xa0́　🌙7",
        "'ll",
        "It's",
        "<|endoftext|>",
        ". ",
    ]
    rng, tokenizer = random.Random(0), load(name)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    texts += ["", "word " * 250_000, ""]
    token_stream = tokenize(
        [text.encode() for text in texts], tokenizer.to_str(), END_ID
    )
    actual = [
        token_stream.ids[start:end].tolist()
        for start, end in pairwise(token_stream.text_bounds)
    ]
    assert actual == [encode_text(tokenizer, text) for text in texts]

    token_stream = tokenize(
        [b"", b"One two. Three! Four", b"Five. Six"], tokenizer.to_str(), END_ID
    )
    assert token_stream.sentence_ends.tolist() == [4, 6, 10]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_min_cost_cuts_match_naive_dynamic_programming(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in steps)], strict=True)
    )

    def segment_cost(start, end):
        return 10 - (end - start) + penalties[end] if end - start <= 10 else np.inf

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + segment_cost(start, end) for start in min_cost
        )
    cuts = find_min_cost_cuts(positions, np.array(list(penalties.values())), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert (
        sum(segment_cost(*pair) for pair in pairwise(cuts)) == min_cost[positions[-1]]
    )


@pytest.mark.parametrize(
    ("penalty", "expected"),
    [
        (3, [(0, 0, 0, 6), (0, 1, 0, 3), (1, 1, 3, 3), (1, 2, 0, 6)]),
        (11, [(0, 0, 0, 6), (1, 1, 0, 6), (2, 2, 0, 6)]),
    ],
)
def test_splits_at_sentence_boundary_when_saved_padding_exceeds_penalty(
    spark, penalty, expected
):
    docs = make_documents_df(spark, enumerate(["one two. three four"] * 3))
    chunks = pack_documents(
        docs, DEFAULT_TOKENIZER, END_ID, PackingConfig(10, sentence_penalty=penalty)
    )
    assert_rows_equal(
        chunks.select("sequence_id", "doc_id", "start", "length"), expected
    )


def test_packed_sequences_round_trip_all_documents_in_order(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 9_000, random_text(0, 20_000)]
    texts += [random_text(n, n).replace("7 ", ". ") for n in range(150)]
    rows = [((n * 7_919) % 1_009 - 500, text) for n, text in enumerate(texts)]
    rows += rows[-2:]
    docs = make_documents_df(spark, [*rows, (None, "no id")])
    tokenizer = load(DEFAULT_TOKENIZER)
    chunks = pack_documents(
        docs, DEFAULT_TOKENIZER, END_ID, PackingConfig(256), run_bytes=50_000
    ).cache()

    tokens_by_doc = {doc_id: encode_text(tokenizer, text) for doc_id, text in rows}
    for sequence_chunks in group_by_key(
        records(chunks.orderBy("offset")), "sequence_id"
    ).values():
        end_offsets = np.cumsum([chunk["length"] for chunk in sequence_chunks])
        assert [chunk["offset"] for chunk in sequence_chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 256
        for chunk in sequence_chunks:
            doc_tokens = tokens_by_doc[chunk["doc_id"]]
            assert (
                unpack_token_ids(chunk["ids"])
                == doc_tokens[chunk["start"] :][: chunk["length"]]
            )
            assert chunk["doc_tokens"] == len(doc_tokens)

    all_tokens = []
    for row in records(
        assemble_sequences(chunks, 256, pad_id=70_000).orderBy("sequence_id")
    ):
        all_tokens += unpack_token_ids(row["ids"])[: row["n_tokens"]]
        assert unpack_token_ids(row["ids"])[row["n_tokens"] :] == [70_000] * (
            256 - row["n_tokens"]
        )
    assert all_tokens == [
        token
        for doc_id in sorted(doc_id for doc_id, _ in rows)
        for token in tokens_by_doc[doc_id]
    ]

    single_partition_chunks = pack_documents(
        docs.coalesce(1),
        DEFAULT_TOKENIZER,
        END_ID,
        PackingConfig(256),
        run_bytes=50_000,
    )
    assert_rows_equal(single_partition_chunks, collect_tuples(chunks))
    chunks.unpersist()


def test_handles_empty_dataframe_and_null_text(spark):
    assert_rows_equal(
        pack_documents(make_documents_df(spark, []), DEFAULT_TOKENIZER, END_ID), []
    )
    chunks = pack_documents(
        make_documents_df(spark, [(5, None)]), DEFAULT_TOKENIZER, END_ID
    )
    assert_rows_equal(chunks, [(5, 0, 1, 1, 0, 0, b"\x02\0\0\0")])
