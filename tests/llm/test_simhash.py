import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform, xxhash64

from listenlab.llm import simhash
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import assert_rows_equal, make_df, collect_tuples


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def make_near_duplicate_fingerprints(count, bit_positions):
    """Generate fingerprints by flipping up to six of ``bit_positions`` in an earlier one."""
    rng = random.Random(count)
    fingerprints = [0xF0F0_1234_ABCD_0000]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(bit_positions, rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


def test_fingerprints_are_consistent_with_spark_xxhash64(spark):
    shingles_by_text = {
        "A b\tC a b c É": ["a b c", "b c a", "c a b", "a b c", "b c É"],
        " two\nWords": ["two words"],
        "a tie of bits": ["a tie of", "tie of bits"],
    }
    for text, shingles in shingles_by_text.items():
        (hashes,) = (
            spark.range(1)
            .select(transform(lit(shingles), lambda s: xxhash64(s)))
            .first()
        )
        majority_bits = [
            bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        ]
        assert simhash.fingerprint(text.encode()) % 2**64 == sum(
            1 << bit for bit in majority_bits
        )
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("budget", [0, 1, 3, 5])
def test_trie_join_returns_each_close_pair_once_per_trie(monkeypatch, budget):
    monkeypatch.setattr(simhash, "_NODE_PAIRS_PER_STEP", 500)
    fingerprints = make_near_duplicate_fingerprints(200, range(64))
    keys = np.array(fingerprints * 2, np.uint64)
    trie_offsets = np.array([0, len(fingerprints)])
    batches = simhash.find_close_leaf_pairs(keys, trie_offsets, budget)
    actual_pairs = [pair for batch in batches for pair in np.transpose(batch).tolist()]
    all_pairs = combinations(range(len(fingerprints)), 2)
    close_pairs = [
        (i, j)
        for i, j in all_pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= budget
    ]
    assert sorted(actual_pairs) == [
        [i + offset, j + offset] for offset in trie_offsets for i, j in close_pairs
    ]


def test_splitting_oversized_subtries_preserves_connected_components(spark):
    fingerprints = (
        np.array(make_near_duplicate_fingerprints(400, range(30)), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    leaves_df = simhash._assign_subtries(fingerprints_df, 3, 120)
    assert (
        leaves_df.groupBy("top_bits", "path").count().agg(F.max("count")).first()[0]
        <= 120
    )
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    ]
    assert groups(
        fingerprints,
        collect_tuples(simhash.find_hamming_edges(fingerprints_df, 3, 120)),
    ) == groups(fingerprints, close_pairs)


def test_near_duplicate_grouping_is_transitive_and_handles_edge_cases(spark):
    rng = random.Random(0)
    words = random_text(0, 900).split()
    texts = [*EDGE_CASE_TEXTS]
    for step in range(60):
        words[rng.randrange(len(words))] = f"edit{step}"
        texts.append(" ".join(words))
    texts += [random_text(1, 50_000), *[texts[-1]] * 30]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows += rows[:9]

    fingerprints = {
        doc_id: simhash.fingerprint((text or "").encode()) for doc_id, text in rows
    }
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = {
        doc_id: min(members)
        for doc_id, members in groups(fingerprints, close_pairs).items()
    }
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[component_ids[doc_id]]) > 3
        for doc_id in fingerprints
    )

    docs_df = make_documents_df(spark, [*rows, (None, "no id")])
    expected = [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in rows
    ]
    assert_rows_equal(simhash.find_near_duplicate_groups(docs_df), expected)
    deduplicated_rows = {
        (doc_id, text) for doc_id, text in rows if component_ids[doc_id] == doc_id
    }
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df),
        collect_tuples(make_documents_df(spark, deduplicated_rows)),
    )


def test_empty_input_produces_no_groups(spark):
    assert_rows_equal(
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])), []
    )
