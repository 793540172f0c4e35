"""Distributed training of random forests that need not fit on a single machine.

Training follows MLlib: a Poisson bootstrap of all rows, Gini splits at quantile bin edges, and a
new random feature subset for each node.

Nodes with too many rows for one task form the upper tree. They are split level by level, using
histograms that are computed per block of rows and merged in a shuffle. Only these few splits are
collected to the driver. Below them, rows are grouped by tree and node, and each group trains a
complete subtree. If the data fits in one block, no grouping is needed: each task receives the block
once and trains a subset of the trees on it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from listenlab.models.forest import (
    NODE_SCHEMA,
    Forest,
    to_matrix,
    each_of,
    build_node_table,
)
from listenlab.models.settings import TrainingSettings
from listenlab.models.subtrees import (
    MAX_BINS,
    find_best_splits,
    sample_features,
    grow_subtree,
    histogram_keys,
    narrow,
    serialize_arrays,
    sum_by_key,
    deserialize_arrays,
)
from listenlab.session import get_parallelism, pickle_module_by_value
from listenlab.sources.filesystem import discard, materialize

pickle_module_by_value(__name__)

# Maximum number of distinct rows a task trains a subtree on, and the approximate block size.
MAX_TASK_ROWS = 250_000

# As in MLlib, bin edges are estimated from a sample of this size. All rows are then binned.
_BINNING_SAMPLE_ROWS = 10_000
_SUBTREES_PER_TASK = 8

_PART_SCHEMA = "tree long, node long, part binary"

_Rows = list[np.ndarray]


@dataclass
class _UpperTree:
    """The nodes of a tree that have too many rows for a single task."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    leaves: set[int] = field(default_factory=set)
    undecided: set[int] = field(default_factory=set)


def train_distributed_forest(
    counts_df: DataFrame,
    classes: int,
    settings: TrainingSettings,
    reserved_cores: int = 0,
) -> Forest:
    """Train a forest on materialized, distinct (``point``, ``label``) rows weighted by ``count``.

    If the data fits in one block, ``reserved_cores`` are left free for other jobs. This does not
    affect the resulting trees.
    """
    spark = counts_df.sparkSession
    num_distinct, total_count = counts_df.agg(F.count("*"), F.sum("count")).first()
    builder = _ForestBuilder(
        [_UpperTree() for _ in range(settings.trees)],
        _compute_bin_edges(counts_df, settings.seed),
        classes,
        settings.max_depth,
        settings.min_leaf_share * total_count,
        settings.seed % 2**64,
    )
    num_blocks = math.ceil(num_distinct / MAX_TASK_ROWS)
    keyed_df = counts_df.withColumn(
        "block", pmod(xxhash64("point", "label"), num_blocks)
    )
    blocks_df = materialize(
        _apply_per_group(builder.bin_block, keyed_df.groupBy("block"), "rows binary")
    )

    def group_by_node(parts_of: Callable) -> GroupedData:
        pack_parts = partial(_pack_node_parts, parts_of)
        parts_df = _for_each_tree(
            blocks_df, num_blocks, settings.trees, pack_parts, _PART_SCHEMA
        )
        num_tasks = max(
            get_parallelism(spark), settings.trees * num_blocks // _SUBTREES_PER_TASK
        )
        return parts_df.repartition(num_tasks, "tree", "node").groupBy("tree", "node")

    def register_if_large(upper_tree: _UpperTree, node: int, rows: int) -> None:
        if rows > MAX_TASK_ROWS:
            (
                upper_tree.undecided if builder.depth_left(node) else upper_tree.leaves
            ).add(node)

    for upper_tree in builder.crowns:
        register_if_large(upper_tree, 1, num_distinct)
    while any(upper_tree.undecided for upper_tree in builder.crowns):
        split_schema = (
            "tree long, node long, feature long, cut long, left long, right long"
        )
        splits = _apply_per_group(
            builder.choose_split, group_by_node(builder.histograms), split_schema
        ).collect()
        for tree, node, feature, split_bin, left_count, right_count in splits:
            upper_tree = builder.crowns[tree]
            upper_tree.splits[node] = feature, split_bin
            register_if_large(upper_tree, 2 * node, left_count)
            register_if_large(upper_tree, 2 * node + 1, right_count)
        builder.close_level()

    if num_blocks == 1:
        nodes_df = _for_each_tree(
            blocks_df, 1, settings.trees, builder.grow_tree, NODE_SCHEMA, reserved_cores
        )
    else:
        nodes_df = _apply_per_group(
            builder.grow_branch, group_by_node(builder.branches), NODE_SCHEMA
        )
        nodes_df = nodes_df.union(
            spark.createDataFrame(builder.crown_nodes(), NODE_SCHEMA)
        )
    materialized_df = materialize(nodes_df)
    discard(blocks_df)
    return Forest(materialized_df)


def _compute_bin_edges(df: DataFrame, seed: int) -> np.ndarray:
    """Return the upper bin edges per feature. Low-cardinality features get one bin per value."""
    sample_df = (
        df.select("point")
        .orderBy(xxhash64("point", lit(seed)))
        .limit(_BINNING_SAMPLE_ROWS)
    )
    columns = to_matrix(sample_df.toArrow()["point"]).T
    bin_edges = np.full((len(columns), MAX_BINS), np.inf)
    for feature_edges, column in zip(bin_edges, columns, strict=True):
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > MAX_BINS:
            quantiles = np.arange(1, MAX_BINS) * len(column) / MAX_BINS
            midpoints = np.unique(
                midpoints.take(
                    np.searchsorted(np.cumsum(counts), quantiles), mode="clip"
                )
            )
        feature_edges[: len(midpoints)] = midpoints
    return bin_edges


def _for_each_tree(
    blocks_df: DataFrame,
    count: int,
    trees: int,
    step: Callable,
    schema: str,
    reserved_cores: int = 0,
) -> DataFrame:
    """Apply ``step`` to every tree on each of the ``count`` blocks and return its output rows."""
    num_cores = blocks_df.sparkSession.sparkContext.defaultParallelism - reserved_cores
    num_groups = min(trees, math.ceil(num_cores / count))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, group_id in zip(
                batch["rows"], batch["grove"].to_pylist(), strict=True
            ):
                block_id, *rows = deserialize_arrays(block.as_py())
                for tree in range(group_id, trees, num_groups):
                    yield from step(tree, int(block_id), rows)

    replicated_df = blocks_df.withColumn("grove", each_of(num_groups)).repartition(
        count * num_groups
    )
    return replicated_df.mapInArrow(process_partition, schema)


def _pack_node_parts(
    parts_of: Callable, tree: int, block: int, rows: _Rows
) -> Iterator[pa.RecordBatch]:
    """Serialize a block's partial result (``part``) for each ``node`` of a ``tree``."""
    for node, part in parts_of(tree, block, rows):
        yield pa.record_batch(
            {"tree": [tree], "node": [node], "part": [serialize_arrays(*part)]}
        )


def _apply_per_group(
    step: Callable[[pa.Table], pa.Table], groups: GroupedData, schema: str
) -> DataFrame:
    # Wrap in a lambda: Spark would count a method's ``self`` and pass it the grouping key too.
    return groups.applyInArrow(lambda _, rows: step(rows), schema)


def _gathered(parts: pa.Table) -> tuple[int, int, _Rows]:
    arrays = zip(
        *(deserialize_arrays(part.as_py()) for part in parts["part"]), strict=True
    )
    return (
        parts["tree"][0].as_py(),
        parts["node"][0].as_py(),
        list(map(np.concatenate, arrays)),
    )


@dataclass
class _ForestBuilder:
    """Training state and the steps that tasks run. Random draws do not depend on the task."""

    crowns: list[_UpperTree]
    borders: np.ndarray
    classes: int
    max_depth: int
    min_leaf: float
    seed: int
    levels: int = 0

    def depth_left(self, node: int) -> int:
        """Return the remaining depth allowed below a node."""
        return self.max_depth + 1 - node.bit_length()

    def close_level(self) -> None:
        """Finish the current level, marking nodes without a valid split as leaves."""
        self.levels += 1
        for upper_tree in self.crowns:
            evaluated = {
                node
                for node in upper_tree.undecided
                if node.bit_length() == self.levels
            }
            upper_tree.undecided -= evaluated
            upper_tree.leaves |= evaluated - upper_tree.splits.keys()

    def crown_nodes(self) -> pa.Table:
        """Return the splits of the upper trees as a node table."""
        splits = [
            (tree, node, self.classes, feature, self.borders[feature, split_bin], None)
            for tree, upper_tree in enumerate(self.crowns)
            for node, (feature, split_bin) in upper_tree.splits.items()
        ]
        return build_node_table(splits)

    def bin_block(self, rows: pa.Table) -> pa.Table:
        """Bin a block and serialize its ID, bins, labels and counts in deterministic row order."""
        columns = to_matrix(rows["point"]).T
        bins = narrow(
            np.column_stack(list(map(np.searchsorted, self.borders, columns)))
        )
        labels, counts = (narrow(rows[name].to_numpy()) for name in ("label", "count"))
        block_id = rows["block"].to_numpy()[0]
        order = np.lexsort([counts, labels, *bins.T])
        serialized = serialize_arrays(
            block_id, bins[order], labels[order], counts[order]
        )
        return pa.table({"rows": [serialized]})

    def histograms(
        self, tree: int, block: int, rows: _Rows
    ) -> Iterator[tuple[int, _Rows]]:
        """Yield the block's total weight and row count per histogram key for each pending node."""
        if not (pending := self.crowns[tree].undecided):
            return
        for node, (bins, labels, weights) in self._bootstrap_by_node(tree, block, rows):
            if node in pending:
                features = self._features_of(tree, node)
                node_idx = np.zeros(len(bins), np.intp)
                keys = histogram_keys(node_idx, bins.T[features], labels, self.classes)
                sums = sum_by_key(
                    keys, np.tile(weights, len(features)), np.ones(len(keys))
                )
                yield node, list(map(narrow, sums))

    def choose_split(self, histograms: pa.Table) -> pa.Table:
        """Return a node's best split, if any, with the row counts of its two children."""
        tree, node, (keys, *sums) = _gathered(histograms)
        keys, weights, counts = sum_by_key(keys.astype(np.intp), *sums)
        features = self._features_of(tree, node)
        _, best, split_bin = find_best_splits(
            keys, weights, len(features), self.classes, self.min_leaf
        )
        counts = counts.astype(int) * (
            keys // (self.classes * MAX_BINS) == best[:, None]
        )
        left_count = (counts * (keys % MAX_BINS <= split_bin[:, None])).sum(axis=1)
        key_cols = {
            "tree": np.full(len(split_bin), tree),
            "node": np.full(len(split_bin), node),
        }
        child_counts = {"left": left_count, "right": counts.sum(axis=1) - left_count}
        return pa.table(
            key_cols | {"feature": features[best], "cut": split_bin} | child_counts
        )

    def branches(
        self, tree: int, block: int, rows: _Rows
    ) -> Iterator[tuple[int, _Rows]]:
        """Yield the block's rows per subtree. Large leaves are aggregated to one row per class."""
        for node, (bins, labels, weights) in self._bootstrap_by_node(tree, block, rows):
            if node in self.crowns[tree].leaves:
                labels, weights = sum_by_key(labels.astype(np.intp), weights)
                bins = np.zeros_like(bins[: len(labels)])
            yield node, [bins, labels, narrow(weights)]

    def grow_branch(self, parts: pa.Table) -> pa.Table:
        """Train a node's subtree on the ``branches`` output of all blocks."""
        return self._subtree(*_gathered(parts))

    def grow_tree(self, tree: int, block: int, rows: _Rows) -> Iterator[pa.RecordBatch]:
        """Train a whole tree when the data fits in one block and no upper tree is needed."""
        for node, node_rows in self.branches(tree, block, rows):
            yield from self._subtree(tree, node, node_rows).to_batches()

    def _subtree(self, tree: int, node: int, rows: _Rows) -> pa.Table:
        depth = self.depth_left(node)
        rng = self._random(tree, node)
        subtree = grow_subtree(
            rows, self.borders, self.classes, depth, self.min_leaf, rng
        )
        return build_node_table([(tree, node, self.classes, None, None, subtree)])

    def _random(self, *spawn_key: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed, spawn_key=spawn_key)
        )

    def _features_of(self, tree: int, node: int) -> np.ndarray:
        return sample_features(self._random(tree, node), 1, len(self.borders))[0]

    def _bootstrap_by_node(
        self, tree: int, block: int, rows: _Rows
    ) -> Iterator[tuple[int, _Rows]]:
        bins, labels, counts = rows
        # One Poisson(n) draw is equivalent to summing a Poisson(1) draw for each of n duplicates.
        weights = self._random(tree, 0, block).poisson(counts)
        splits = self.crowns[tree].splits
        stack = [(1, np.flatnonzero(weights))]
        while stack:
            node, idx = stack.pop()
            if node in splits:
                feature, split_bin = splits[node]
                is_left = bins[idx, feature] <= split_bin
                stack += [(2 * node, idx[is_left]), (2 * node + 1, idx[~is_left])]
            elif len(idx):
                yield node, [bins.take(idx, axis=0), labels[idx], weights[idx]]
