"""A fitted random forest stored as a DataFrame of nodes.

MLlib ships its trees to every task as an object graph. For unpruned trees, deserializing that graph
takes longer than scoring thousands of rows. Here subtrees are serialized as arrays of a few bytes
per node, and a task deserializes one at a time. Small forests are broadcast. Larger ones are split
into tree groups (the ``grove`` column) and co-partitioned with the rows in a shuffle: each task
loads one tree group and streams its partition of the rows through it.
"""

import math
from collections.abc import Iterator
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    collect_list,
    explode,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.types import ArrayType, AtomicType, DoubleType, StructType

from listenlab.models.subtrees import add_votes, serialize_subtree
from listenlab.operators.joins import skew_join
from listenlab.session import pickle_module_by_value
from listenlab.sources.filesystem import materialize, create_scratch_folder

pickle_module_by_value(__name__)

# Approximate size limit of a task's tree group. A single tree may exceed it.
MAX_GROVE_BYTES = 128 * 2**20
# The driver holds several copies of a forest while it broadcasts it.
MAX_BROADCAST_BYTES = 16 * 2**20

NODE_SCHEMA = (
    "tree int, node long, classes int, feature int, threshold double, subtree binary"
)

# Approximate scoring batch size, reduced if the vote matrix would exceed the second limit.
_POINTS_PER_TASK = 200_000
_VOTES_PER_TASK = 2_000_000


class Forest:
    """A random forest with one row in ``nodes`` per ``tree`` and ``node``.

    The root is node 1. From node n, a sample moves to 2n if its ``feature`` is at most the
    ``threshold``, and otherwise to 2n + 1, until it reaches a node with a serialized ``subtree``.
    The leaves of that subtree vote with the class weights of their training rows. ``classes`` is
    the number of classes.
    """

    def __init__(self, nodes: DataFrame) -> None:
        self.nodes = nodes

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel) -> Self:
        """Convert an MLlib forest trained on continuous features."""
        model_path = f"{create_scratch_folder(spark)}/forest"
        model.save(model_path)
        nodes_df = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        return cls._of_single_nodes(
            nodes_df.selectExpr(
                "treeID AS tree",
                "id AS node",
                "split.featureIndex AS feature",
                "get(split.leftCategoriesOrThreshold, 0) AS threshold",
                "leftChild AS `left`",
                "rightChild AS `right`",
                "impurityStats AS weights",
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load saved ``nodes``. Also supports the legacy format with a row for every leaf."""
        nodes = spark.read.parquet(path)
        return cls(nodes) if "subtree" in nodes.columns else cls._of_single_nodes(nodes)

    @classmethod
    def _of_single_nodes(cls, nodes: DataFrame) -> Self:
        return cls(nodes.groupBy("tree").applyInArrow(_pack_tree, NODE_SCHEMA))

    def with_probabilities(
        self, rows: DataFrame, features: Column, name: str
    ) -> DataFrame:
        """Add the column ``name`` with each row's class probabilities, averaged over the trees."""
        size_bytes, num_trees, _ = self._extent
        if size_bytes <= min(MAX_BROADCAST_BYTES, MAX_GROVE_BYTES):
            return self._with_shares_by_broadcast(rows, features, name)
        rows = rows.withColumn("_point", features)
        num_groups = min(num_trees, math.ceil(size_bytes / MAX_GROVE_BYTES))
        if num_groups == 1:
            probs = _normalize_votes(F.col("votes")).alias(name)
            return (
                self._votes_by_grove(rows, num_groups)
                .select("row.*", probs)
                .drop("_point")
            )
        rows = materialize(rows)
        probs = self._shares_by_grove(rows.select("_point").distinct(), num_groups)
        return skew_join(rows, probs.toDF("_point", name), ["_point"]).drop("_point")

    @cached_property
    def _extent(self) -> tuple[int, int, int]:
        """The serialized size in bytes, the number of trees and the number of classes."""
        size_bytes = F.sum(F.length("subtree"))
        return tuple(
            self.nodes.agg(size_bytes, F.max("tree") + 1, F.max("classes")).first()
        )

    @property
    def _points_at_once(self) -> int:
        *_, num_classes = self._extent
        return min(_POINTS_PER_TASK, _VOTES_PER_TASK // num_classes)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.nodes.sparkSession.sparkContext.broadcast(self.nodes.toArrow())

    def _with_shares_by_broadcast(
        self, rows: DataFrame, features: Column, name: str
    ) -> DataFrame:
        broadcast_nodes = self._broadcast
        batch_size = self._points_at_once

        @arrow_udf("array<double>")
        def forest_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in _gathered(batches, batch_size):
                votes = _compute_votes(broadcast_nodes.value, to_matrix(vectors))
                yield _to_list_array(votes / sum(votes.T)[:, None])

        # Repartition because tree traversal costs far more per row than reading. Use only one
        # partition per core, since every task has to deserialize all trees.
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(num_cores).withColumn(
            name, forest_probabilities(features)
        )

    def _votes_by_grove(self, rows: DataFrame, num_groups: int) -> DataFrame:
        """Return each ``row`` once per tree group, with that group's ``votes`` for its ``_point``.

        The replication factor of a tree group depends on the core count, not on the row count.
        """
        num_blocks = max(
            1, rows.sparkSession.sparkContext.defaultParallelism // num_groups
        )
        # Also hash the atomic columns to avoid skew when many rows share a feature vector.
        salt_cols = [
            f"`{col.name}`"
            for col in rows.schema
            if isinstance(col.dataType, AtomicType)
        ]
        replicated_rows = rows.select(
            struct("*").alias("row"),
            each_of(num_groups).alias("grove"),
            pmod(F.hash("_point", *salt_cols), num_blocks).alias("block"),
        )
        replicated_nodes = self.nodes.select(
            struct("*").alias("node"),
            (F.col("tree") % num_groups).alias("grove"),
            each_of(num_blocks).alias("block"),
        )
        output_schema = (
            StructType().add("row", rows.schema).add("votes", ArrayType(DoubleType()))
        )
        return (
            replicated_rows.unionByName(replicated_nodes, allowMissingColumns=True)
            .repartitionById(
                num_groups * num_blocks, F.col("grove") * num_blocks + F.col("block")
            )
            .select("node", "row")
            .sortWithinPartitions(isnull("node"))
            .mapInArrow(partial(_predict_batches, self._points_at_once), output_schema)
        )

    def _shares_by_grove(self, vectors_df: DataFrame, num_groups: int) -> DataFrame:
        """Sum and normalize the votes of all tree groups for each distinct feature vector."""
        votes_df = self._votes_by_grove(vectors_df, num_groups).select(
            "row._point", "votes"
        )
        # Sort the votes so that the floating-point sum does not depend on shuffle order.
        agg_df = votes_df.groupBy("_point").agg(
            sort_array(collect_list("votes")).alias("votes")
        )
        rest = F.slice("votes", 2, num_groups)
        first = get("votes", 0)
        probs = aggregate(
            rest, first, lambda a, b: zip_with(a, b, _add), _normalize_votes
        )
        return agg_df.select("_point", probs)


def each_of(count: int) -> Column:
    """Explode each row into ``count`` copies, numbered from 0 to ``count - 1``."""
    return explode(sequence(lit(0), lit(count - 1)))


def build_node_table(nodes: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples that match ``NODE_SCHEMA``."""
    metadata_fields = {"tree": pa.int32(), "node": pa.int64(), "classes": pa.int32()}
    data_fields = {
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "subtree": pa.binary(),
    }
    return pa.Table.from_struct_array(
        pa.array(nodes, pa.struct(metadata_fields | data_fields))
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _add(a: Column, b: Column) -> Column:
    return a + b


def _normalize_votes(votes: Column) -> Column:
    totals = array_repeat(aggregate(votes, lit(0.0), _add), size(votes))
    return zip_with(votes, totals, lambda vote, total: vote / total)


def _gathered(batches: Iterator[pa.Array], length: int) -> Iterator[pa.Array]:
    """Concatenate batches until they reach ``length``, since each batch deserializes all trees."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= length:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def _predict_batches(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer a tree group's ``node`` records, which must come first, then score each ``row``."""
    node_batches = []

    def extract_rows(batch: pa.RecordBatch) -> pa.Array:
        if len(nodes := batch["node"].drop_null()):
            node_batches.append(pa.RecordBatch.from_struct_array(nodes))
        return batch["row"].drop_null()

    for rows in _gathered(map(extract_rows, batches), at_once):
        if node_batches:
            votes = _compute_votes(
                pa.Table.from_batches(node_batches), to_matrix(rows.field("_point"))
            )
            yield pa.record_batch({"row": rows, "votes": _to_list_array(votes)})


def _pack_tree(nodes: pa.Table) -> pa.Table:
    """Serialize a tree into one root row. ``left`` and ``right`` are child IDs, or -1 in leaves."""
    nodes = nodes.sort_by("node")
    children = np.column_stack([nodes["left"].to_numpy(), nodes["right"].to_numpy()])
    levels = [np.zeros(1, np.intp)]
    while len(child_ids := children[levels[-1]].ravel()):
        levels.append(child_ids[child_ids >= 0])
    nodes = nodes.take(np.concatenate(levels))
    is_leaf = nodes["left"].to_numpy() < 0
    weights = to_matrix(nodes["weights"])
    feature = np.where(is_leaf, -1, nodes["feature"].to_numpy())
    nonzero = np.nonzero(weights * is_leaf[:, None])
    subtree = serialize_subtree(
        feature, nodes["threshold"].to_numpy(), *nonzero, weights[nonzero]
    )
    return build_node_table(
        [(nodes["tree"][0].as_py(), 1, weights.shape[1], None, None, subtree)]
    )


def _compute_votes(nodes: pa.Table, vectors: np.ndarray) -> np.ndarray:
    votes = np.zeros((len(vectors), nodes["classes"][0].as_py()))
    indices_by_node = {}
    for pos in pc.sort_indices(
        nodes, [("tree", "ascending"), ("node", "ascending")]
    ).to_pylist():
        [row] = nodes.slice(pos, 1).to_pylist()
        node = row["node"]
        idx = np.arange(len(vectors)) if node == 1 else indices_by_node.pop(node)
        if row["subtree"] is None:
            is_left = vectors[idx, row["feature"]] <= row["threshold"]
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                idx[is_left],
                idx[~is_left],
            )
        elif len(idx):
            add_votes(votes, row["subtree"], vectors, idx)
    return votes


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
