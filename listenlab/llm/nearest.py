"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Follows Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Queries and data are assigned to the cell of their nearest pivot. Per-cell statistics give
an upper bound on the distance from a cell's queries to their k nearest neighbours. Query cells are
then grouped, and data is replicated only to the groups whose bounds cannot prune it.

Inner products do not satisfy the triangle inequality, so all vectors are first lifted onto a unit
sphere with one extra dimension, where the nearest points have the highest inner products. The
lifted space is used only for the bounds. Scores are exact integers.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
)

from listenlab.llm.arrays import lengths_to_offsets
from listenlab.operators.ranking import top_k
from listenlab.sources.filesystem import materialize, replace_checkpoint
from listenlab.validation import require_at_least, require_columns

MAX_PIVOTS = 1_024

_SCORE_SCHEMA = "query_id long, vec_id long, score long"
# Widen the bounds by more than the floating-point error of a distance.
_TOLERANCE = 1e-6
_QUERIES_PER_BATCH = 128
_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class _PivotSpace:
    """Lifted pivots, the maximum data vector norm, and whether all scores are exact in float64."""

    dimensions: int
    radius: float
    pivots: np.ndarray
    floats_suffice: bool


@dataclass(frozen=True)
class _CellStats:
    """Per-cell row count, maximum distance to the pivot, and smallest distances to the pivot."""

    counts: np.ndarray
    radii: np.ndarray
    nearest: np.ndarray


@dataclass(frozen=True)
class _RoutingPlan:
    """The group of each query cell, and each group's replication bounds and block counts."""

    group_of_cell: list[int]
    bounds: np.ndarray
    query_blocks: list[int]
    data_blocks: list[int]


def quantize(embeddings: DataFrame, scale: int = 1_024) -> DataFrame:
    """Return each ``vec_id`` with ``floor(scale * embedding)`` as an integer ``vector``.

    Embeddings that are null or have a null, NaN or infinite component are dropped.
    """
    require_columns(embeddings, ["vec_id", "embedding"])
    values = col("embedding").cast("array<double>")
    finite_df = embeddings.filter(forall(values, lambda x: F.abs(x) < math.inf))
    vector = transform(values, lambda x: floor(scale * x))
    return finite_df.select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    queries_per_task: int = 4_096,
    rows_per_task: int = 16_384,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` data rows per ``query_id``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties are broken by the smaller id. Skewed cells are split across tasks, so that each task
    compares at most roughly ``queries_per_task`` queries with ``rows_per_task`` rows.

    Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated by keeping
    the greatest vector. Short vectors are zero-padded. A score that overflows 64 bits raises an
    error. Other columns are ignored, and an empty input returns no rows.
    """
    require_at_least("k", k, 1)
    queries = _clean_vectors(queries)
    data = _clean_vectors(data)
    if queries.isEmpty() or data.isEmpty():
        scored_df = data.sparkSession.createDataFrame([], _SCORE_SCHEMA)
    else:
        space = _build_pivot_space(queries, data)
        queries = replace_checkpoint(
            queries, _assign_cells(queries, space, radius=None)
        )
        data = replace_checkpoint(data, _assign_cells(data, space, space.radius))
        query_stats = _summarize(queries, space, 1)
        data_stats = _summarize(data, space, k + 1)
        bounds = replication_bounds(space.pivots, query_stats.radii, data_stats.nearest)
        groups = _group_query_cells(space.pivots, query_stats.counts, queries_per_task)
        plan = _plan_routes(
            groups, bounds, query_stats, data_stats, queries_per_task, rows_per_task
        )
        scored_df = _join_blocks(
            queries, data, plan, _make_local_search(space, bounds, k)
        )
    top_k_df = top_k(scored_df, k, [desc("score"), "vec_id"], ["query_id"], "rank")
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    require_columns(df, ["vec_id", "vector"])
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float | None) -> np.ndarray:
    """Lift vectors onto the unit sphere. ``radius`` bounds data norms, and is None for queries."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if radius is None:
        return np.hstack([vectors / np.maximum(norms, 1), np.zeros_like(norms)])
    return np.hstack([vectors, np.sqrt(np.maximum(0, radius**2 - norms**2))]) / radius


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(0, sq_distances))


def _build_pivot_space(queries: DataFrame, data: DataFrame) -> _PivotSpace:
    """Compute vector statistics and sample sqrt(n) data rows as pivots, up to ``MAX_PIVOTS``."""
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    agg_exprs = F.count("*"), F.max(size("vector")), sqrt(F.max(sq_norm))
    _, query_dims, max_query_norm = queries.agg(*agg_exprs).first()
    count, data_dims, max_data_norm = data.agg(*agg_exprs).first()
    max_score = max_query_norm * max_data_norm * (1 + _TOLERANCE)
    dimensions = max(query_dims, data_dims)
    radius = max(max_data_norm, 1)
    sample = (
        data.orderBy(xxhash64("vec_id"))
        .limit(min(MAX_PIVOTS, math.isqrt(count)))
        .toArrow()
    )
    pivots = np.unique(
        _lift_to_unit_sphere(_to_matrix(sample["vector"], dimensions), radius), axis=0
    )
    return _PivotSpace(dimensions, radius, pivots, floats_suffice=max_score < 2**53)


def _assign_cells(df: DataFrame, space: _PivotSpace, radius: float | None) -> DataFrame:
    """Add the ``cell`` of each row's nearest pivot and the ``distance`` to that pivot."""

    @arrow_udf("cell long, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            _lift_to_unit_sphere(_to_matrix(vectors, space.dimensions), radius),
            space.pivots,
        )
        columns = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(columns, ["cell", "distance"])

    return df.withColumn("place", find_nearest_pivot("vector")).select(
        "vec_id", "vector", "place.*"
    )


def _summarize(df: DataFrame, space: _PivotSpace, num_nearest: int) -> _CellStats:
    num_cells = len(space.pivots)
    stats = _CellStats(
        np.zeros(num_cells, int),
        np.zeros(num_cells),
        np.full((num_cells, num_nearest), np.inf),
    )
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats.counts[cell], stats.radii[cell] = count, radius
    nearest_df = top_k(
        df.select("cell", "distance"), num_nearest, ["distance"], ["cell"]
    )
    for cell, distance, rank in nearest_df.collect():
        stats.nearest[cell, rank - 1] = distance
    return stats


def replication_bounds(
    pivots: np.ndarray, radii: np.ndarray, nearest: np.ndarray
) -> np.ndarray:
    """Return, at [i, j], the minimum pivot distance for a cell j row to be a candidate for cell i.

    ``radii`` holds the query cell radii. ``nearest`` holds the k + 1 smallest pivot distances in
    each data cell, with one extra because a query may match itself. The triangle inequality
    through both pivots gives a distance within which every query of a cell has that many rows, so
    rows guaranteed to be farther away can be pruned.
    """
    pivot_distances = _pairwise_distances(pivots, pivots)
    kth = nearest.shape[1] - 1
    pivot_knn_bounds = [
        np.partition(row[:, None] + nearest, kth, axis=None)[kth]
        for row in pivot_distances
    ]
    knn_bounds = radii + pivot_knn_bounds
    return pivot_distances - (radii + knn_bounds)[:, None] - _TOLERANCE


def _group_query_cells(
    pivots: np.ndarray, counts: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Group non-empty query cells by proximity, since nearby cells share most candidate rows."""
    pivot_distances = _pairwise_distances(pivots, pivots)
    remaining = np.flatnonzero(counts)
    groups = []
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[-1], remaining], kind="stable")
        ]
        group_size = max(
            1, np.searchsorted(np.cumsum(counts[remaining]), capacity, side="right")
        )
        groups.append(remaining[:group_size])
        remaining = remaining[group_size:]
    return groups


def _plan_routes(
    groups: list[np.ndarray],
    bounds: np.ndarray,
    query_stats: _CellStats,
    data_stats: _CellStats,
    queries_per_task: int,
    rows_per_task: int,
) -> _RoutingPlan:
    group_of_cell = np.zeros(len(bounds), int)
    for group_id, cells in enumerate(groups):
        group_of_cell[cells] = group_id
    group_bounds = np.array([bounds[cells].min(axis=0) for cells in groups])
    query_blocks = [
        math.ceil(query_stats.counts[cells].sum() / queries_per_task)
        for cells in groups
    ]
    data_blocks = [
        math.ceil(n / rows_per_task)
        for n in (data_stats.radii >= group_bounds) @ data_stats.counts
    ]
    return _RoutingPlan(group_of_cell.tolist(), group_bounds, query_blocks, data_blocks)


def _join_blocks(
    queries: DataFrame, data: DataFrame, plan: _RoutingPlan, search_fn: Callable
) -> DataFrame:
    """Cogroup each query block with each candidate data block of its group and search the pair."""

    @arrow_udf("array<int>")
    def find_target_groups(cells: pa.Array, distances: pa.Array) -> pa.Array:
        is_candidate = distances.to_numpy()[:, None] >= plan.bounds.T[cells.to_numpy()]
        offsets = lengths_to_offsets(is_candidate.sum(axis=1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.nonzero(is_candidate)[1].astype(np.int32)
        )

    def hash_to_block(block_counts: list[int]) -> Column:
        return pmod(xxhash64("vec_id"), lit(block_counts)[col("group")]).cast("int")

    def explode_blocks(block_counts: list[int]) -> Column:
        return explode(sequence(lit(0), lit(block_counts)[col("group")] - 1))

    task_keys = ["group", "query_block", "data_block"]
    routed_queries = (
        queries.withColumn("group", lit(plan.group_of_cell)[col("cell")])
        .withColumn("query_block", hash_to_block(plan.query_blocks))
        .withColumn("data_block", explode_blocks(plan.data_blocks))
    )
    routed_data = (
        data.withColumn("group", explode(find_target_groups("cell", "distance")))
        .withColumn("query_block", explode_blocks(plan.query_blocks))
        .withColumn("data_block", hash_to_block(plan.data_blocks))
    )
    return (
        routed_queries.groupBy(*task_keys)
        .cogroup(routed_data.groupBy(*task_keys))
        .applyInArrow(search_fn, _SCORE_SCHEMA)
    )


def _make_local_search(space: _PivotSpace, bounds: np.ndarray, k: int) -> Callable:
    """Return a function that finds the top ``k`` rows of a data block for each query in a block."""
    dtype = np.float64 if space.floats_suffice else np.int64

    def search(queries: pa.Table, data: pa.Table) -> pa.Table:
        queries, data = queries.sort_by("cell"), data.sort_by("vec_id")
        ids, cells, distances = (
            data[name].to_numpy() for name in ("vec_id", "cell", "distance")
        )
        vectors = _to_matrix(data["vector"], space.dimensions).astype(dtype)
        results = [np.empty((3, 0), np.int64)]
        for batch in queries.to_batches(_QUERIES_PER_BATCH):
            is_candidate = (
                distances
                >= bounds[batch["cell"].to_numpy()].min(axis=0, initial=np.inf)[cells]
            )
            query_ids = batch["vec_id"].to_numpy()
            candidate_ids = ids[is_candidate]
            query_vectors = _to_matrix(batch["vector"], space.dimensions).astype(dtype)
            scores = (query_vectors @ vectors[is_candidate].T).astype(np.int64)
            is_self_match = query_ids[:, None] == candidate_ids
            if not space.floats_suffice:
                _check_overflow(
                    (query_vectors.astype(float) @ vectors[is_candidate].T)[
                        ~is_self_match
                    ]
                )
            scores[is_self_match] = _NO_SCORE
            rows, columns = np.nonzero(_top_k_mask(scores, k) & (scores != _NO_SCORE))
            results.append(
                np.stack(
                    [query_ids[rows], candidate_ids[columns], scores[rows, columns]]
                )
            )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    return search


def _check_overflow(approx_scores: np.ndarray) -> None:
    if (np.abs(approx_scores) * (1 + _TOLERANCE) >= 2**63).any():
        raise ValueError(
            "the vectors are too long for their inner products to fit 64 bits"
        )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
