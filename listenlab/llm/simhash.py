"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

The join traverses pairs of trie nodes, tracks the Hamming distance between their paths, and prunes
a pair as soon as that distance exceeds the threshold.

A single trie is expensive to partition, since each subtrie would be joined with hundreds of others.
But by the pigeonhole principle, two fingerprints within distance d match exactly in one of any
d + 1 disjoint bit groups. So one trie is built per group, with that group's bits as an exact-match
prefix. Each subtrie below a prefix then needs only a self-join, which can run in any task.
Oversized subtries are split recursively on their remaining bits, so no edge is lost however skewed
the fingerprints are.
"""

import functools
import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from listenlab.llm.arrays import lengths_to_offsets, find_run_starts
from listenlab.llm.corpus import select_docs_with_id, row_key
from listenlab.operators.identity import connected_components
from listenlab.operators.joins import skew_join, salted_join
from listenlab.session import get_parallelism
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_at_least

FINGERPRINT_BITS = 64
HASH_SEED = 42

_NODE_PAIRS_PER_STEP = 50_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = (words[i:] for i in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    trie_size: int = 50_000,
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` and its group's ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked. Each group is a connected
    component, identified by its smallest document id. Each subtrie joined by a task has at most
    ``trie_size`` fingerprints.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows with a null id are
    dropped, and every other row produces one output row, including duplicates. Other columns are
    ignored, and an empty input returns no rows.
    """
    return _assign_components(docs, shingle_words, max_distance, trie_size).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    trie_size: int = 50_000,
) -> DataFrame:
    """Keep one full row with the smallest id per group of ``find_near_duplicate_groups``."""
    groups = _assign_components(docs, shingle_words, max_distance, trie_size)
    canonical_keys = groups.filter(col("doc_id") == col("component_id")).select("row.*")
    key = row_key().cast(groups.schema["row"].dataType).alias("row")
    keyed_df = docs.select(key, struct("*").alias("whole")).select("row.*", "whole")
    # The deduplication window reuses the join's partitioning, so texts are shuffled only once.
    row_num = row_number().over(
        Window.partitionBy(*canonical_keys.columns).orderBy("doc_id")
    )
    canonical_df = keyed_df.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    ).withColumn("copy", row_num)
    return canonical_df.filter(col("copy") == 1).select("whole.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, trie_size: int
) -> DataFrame:
    require_at_least("shingle_words", shingle_words, 1)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprinted_df = materialize(
        select_docs_with_id(docs).select(
            "doc_id",
            row_key().alias("row"),
            compute_fingerprints("text").alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_hamming_edges(distinct_df, max_distance, trie_size)
    )
    with_root_df = distinct_df.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_root_df = with_root_df.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_root_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = skew_join(with_root_df, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    labeled_df = salted_join(
        fingerprinted_df, component_lookup, "fingerprint", spread_by="doc_id"
    )
    return labeled_df.select("doc_id", "fingerprint", "component_id", "row")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Return (``high``, ``low``) edges between the values of a distinct ``fingerprint`` column.

    The edges form the same connected components as all pairs within ``max_distance`` bits would,
    but each subtrie emits fewer edges than it has leaves.
    """
    require_at_least("max_distance", max_distance, 0)
    require_at_least("trie_size", trie_size, 2**max_distance)
    leaves = _assign_subtries(fingerprints, max_distance, trie_size)
    num_forests = max(
        get_parallelism(leaves.sparkSession), math.ceil(leaves.count() / trie_size)
    )
    leaves = leaves.withColumn(
        "forest", pmod(xxhash64("top_bits", "path"), num_forests)
    )

    def find_forest_edges(forest: pa.Table) -> pa.Table:
        top_bits = forest["top_bits"].to_numpy()
        paths = forest["path"].to_numpy()
        keys = forest["fingerprint"].to_numpy()
        order = np.lexsort((keys.view(np.uint64), paths, top_bits))
        # Deduplicate, since different splits of an oversized subtrie can produce the same subtrie.
        order = order[find_run_starts(top_bits[order], keys[order])]
        keys = keys[order]
        trie_starts = find_run_starts(top_bits[order], paths[order])
        parents = np.arange(len(keys))
        for left, right in find_close_leaf_pairs(
            keys.view(np.uint64), trie_starts, max_distance
        ):
            parents = _union_components(parents, left, right)
        edges = np.stack([keys, keys[parents]])[:, keys != keys[parents]]
        return pa.table({"high": edges.max(axis=0), "low": edges.min(axis=0)})

    return leaves.groupBy("forest").applyInArrow(
        find_forest_edges, "high long, low long"
    )


def _assign_subtries(
    fingerprints: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Replicate fingerprints to subtries, keyed by mask ``top_bits`` and masked value ``path``."""
    subtrie_keys = ["top_bits", "path"]
    pending_df = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("top_bits")
    )
    masks, assigned_dfs = [0], []
    while True:
        child_masks = lit([_extend_mask(mask, max_distance + 1) for mask in masks])
        child_masks = map_from_arrays(lit(masks), child_masks).cast(
            "map<long, array<long>>"
        )
        pending_df = pending_df.select(
            "fingerprint", explode(child_masks[col("top_bits")]).alias("top_bits")
        ).withColumn("path", col("fingerprint").bitwiseAND(col("top_bits")))
        sizes_df = pending_df.groupBy(subtrie_keys).count()
        oversized_df = materialize(
            sizes_df.filter(col("count") > trie_size).select(subtrie_keys)
        )
        masks = [
            mask for (mask,) in oversized_df.select("top_bits").distinct().collect()
        ]
        if not masks:
            return functools.reduce(DataFrame.unionByName, assigned_dfs, pending_df)
        assigned_dfs.append(
            skew_join(pending_df, oversized_df, subtrie_keys, "left_anti")
        )
        pending_df = materialize(
            skew_join(pending_df, oversized_df, subtrie_keys, "left_semi").distinct()
        )


def _extend_mask(mask: int, num_groups: int) -> list[int]:
    """Split the unset bits of ``mask`` into groups and return one extended mask per group."""
    unset_bits = np.left_shift(
        1,
        [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1],
        dtype=np.int64,
    )
    return [
        mask | int(np.bitwise_or.reduce(group))
        for group in np.array_split(unset_bits, num_groups)
    ]


def find_close_leaf_pairs(
    keys: np.ndarray, trie_starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all same-trie index pairs whose keys are within ``max_distance`` bits.

    A trie is a sorted slice of distinct ``keys`` from one entry of ``trie_starts`` to the next,
    and a node is the index range of the keys below it. A node pair is a column of five integers:
    the start and end of each node, and the Hamming distance between their paths so far.
    """
    zero_prefix_sums = [
        lengths_to_offsets(keys >> bit & 1 == 0).astype(np.int32)
        for bit in range(FINGERPRINT_BITS)
    ]
    trie_ends = np.append(trie_starts[1:], len(keys))
    stack = [
        (
            FINGERPRINT_BITS - 1,
            np.stack(
                [
                    trie_starts,
                    trie_ends,
                    trie_starts,
                    trie_ends,
                    np.zeros_like(trie_starts),
                ]
            ),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        # When both nodes hold a single key, compare the keys directly instead of descending.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _expand_child_pairs(
                pairs[:, ~is_leaf_pair], zero_prefix_sums[bit], max_distance
            )
            for start in range(0, children.shape[1], _NODE_PAIRS_PER_STEP):
                stack.append(
                    (bit - 1, children[:, start : start + _NODE_PAIRS_PER_STEP])
                )


def _expand_child_pairs(
    pairs: np.ndarray, zero_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs of non-empty child nodes that are still within ``max_distance``."""
    a_start, a_end, b_start, b_end, distances = pairs
    a_split = a_start + zero_prefix_sums[a_end] - zero_prefix_sums[a_start]
    b_split = b_start + zero_prefix_sums[b_end] - zero_prefix_sums[b_start]
    children = np.hstack(
        [
            np.stack([a_start, a_split, b_start, b_split, distances]),
            np.stack([a_split, a_end, b_split, b_end, distances]),
            np.stack([a_start, a_split, b_split, b_end, distances + 1]),
            np.stack([a_split, a_end, b_start, b_split, distances + 1])[
                :, a_start != b_start
            ],
        ]
    )
    is_non_empty = (children[0] < children[1]) & (children[2] < children[3])
    return children[:, is_non_empty & (children[4] <= max_distance)]


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge linked indices with union-find, pointing each at its component's smallest index."""
    while (is_unmerged := parents[left] != parents[right]).any():
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
