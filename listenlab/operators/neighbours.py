"""Approximate k-nearest-neighbour search by Euclidean distance, using an inverted file (IVF) index.

Items are assigned to Voronoi cells of a target size around sampled centroids, and cells are grouped
into regions. A query first probes its home cell, which gives an upper bound (the radius) on the
distance to its neighbours. If that cell yields fewer than k, the query probes a growing number of
nearest cells (``ring``) until it has a radius, so it gets k results whenever that many exist. It
then probes the other cells of the nearest regions whose boundary is within ``reach`` times the
radius. This prunes the cells that the radius barely overlaps, which are the majority. A reach of 1
considers all regions and is exact.

Neighbouring regions form a district, the unit of partitioning. A query is shuffled once per
district, however many cells it probes there, and only its nearest items there are shuffled back.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from listenlab.operators.joins import skew_join
from listenlab.operators.ranking import top_k
from listenlab.session import get_parallelism, pickle_module_by_value
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_at_least

pickle_module_by_value(__name__)

DEFAULT_REACH = 0.4

# The centroids and one row per cell are broadcast, so the number of cells is capped.
MAX_CELLS = 262_144
_CELLS_PER_REGION = 64
# A query considers this factor times the square root of the region count, so at most 256 regions.
_NEAR_REGIONS = 4
_RING_GROWTH = 8
_REGIONS_PER_DISTRICT = 4
# Approximate per-task limits: queries and items per block, and distances held in memory at once.
_BLOCK_ROWS = 160_000
_MAX_DISTANCE_MATRIX_SIZE = 2_048**2


def nearest(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    reach: float = DEFAULT_REACH,
    cell_size: int = 512,
) -> DataFrame:
    """Return each query's ``k`` nearest items as ``query``, ``position``, ``item``, ``distance``.

    ``queries`` has the columns ``query`` and ``vector``, and ``items`` has ``item`` and ``vector``.
    ``excluded`` lists the distinct pairs of ``query`` and ``item`` that must not be returned. All
    three are read more than once.
    """
    require_at_least("the number of neighbours", k, 1)
    centroids = items.sparkSession.sparkContext.broadcast(
        _sample_centroids(items, cell_size)
    )
    num_regions, cells_per_region, _ = centroids.value.shape
    num_probe_regions = (
        num_regions if reach >= 1 else _NEAR_REGIONS * math.isqrt(num_regions)
    )
    district_size = _REGIONS_PER_DISTRICT * cells_per_region
    home_cell = get(
        _make_probe_udf(centroids, num_probe_regions, ring=1)("vector", lit(math.inf)),
        0,
    )
    indexed_items = materialize(
        _prune_duplicate_vectors(items, excluded, k).withColumn("cell", home_cell)
    )

    home_probes = materialize(
        queries.withColumns({"cell": home_cell, "radius": lit(math.inf)})
    )
    current_top_k = materialize(
        _top_k_nearest(
            _search_cells(home_probes, indexed_items, excluded, k, district_size), k
        )
    )
    candidate_dfs = [current_top_k.drop("position")]
    pending = home_probes.select("query", "vector", array("cell").alias("searched"))
    ring = 1
    while True:
        ring *= _RING_GROWTH
        radii = current_top_k.filter(col("position") == k).selectExpr(
            "query", "distance AS radius"
        )
        with_radius = pending.join(radii, "query", "left").fillna({"radius": math.inf})
        probe_udf = _make_probe_udf(
            centroids, max(num_probe_regions, 2 * ring // cells_per_region), ring
        )
        new_cells = array_except(probe_udf("vector", col("radius") * reach), "searched")
        routed = materialize(with_radius.withColumn("cells", sort_array(new_cells)))
        probes = routed.select(
            "query", "vector", "radius", explode("cells").alias("cell")
        )
        candidate_dfs.append(
            _search_cells(probes, indexed_items, excluded, k, district_size)
        )

        pending = routed.filter(col("radius") == math.inf)
        pending = pending.select(
            "query", "vector", concat("searched", "cells").alias("searched")
        )
        if ring >= num_regions * cells_per_region or pending.isEmpty():
            neighbours = _top_k_nearest(reduce(DataFrame.union, candidate_dfs), k)
            return neighbours.select("query", "position", "item", "distance")
        candidate_dfs[-1] = materialize(candidate_dfs[-1])
        current_top_k = _top_k_nearest(
            reduce(DataFrame.union, candidate_dfs).join(pending, "query", "left_semi"),
            k,
        )


def _top_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, k, ["distance", "item"], ["query"])


def _prune_duplicate_vectors(
    items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Among items with identical vectors, keep only those that some query could return.

    Ties are broken by ascending item, so this keeps the first ``k`` plus the largest number of
    duplicates that any one query excludes.
    """
    exclusion_counts = (
        skew_join(excluded, items, ["item"], "inner").groupBy("query", "vector").count()
    )
    max_excluded = exclusion_counts.agg(F.max("count")).first()[0] or 0
    return top_k(items, k + max_excluded, ["item"], ["vector"]).drop("position")


def _sample_centroids(items: DataFrame, cell_size: int) -> np.ndarray:
    """Sample the cell centroids as an array of shape (regions, cells per region, dimensions)."""
    num_cells = min(math.ceil(items.count() / cell_size), MAX_CELLS)
    sample = (
        items.select("vector")
        .distinct()
        .orderBy(xxhash64("vector"))
        .limit(num_cells)
        .toArrow()
    )
    return (
        _partition_into_regions(_to_matrix(sample["vector"]))
        if num_cells
        else np.empty((0, 1, 0))
    )


def _partition_into_regions(centroids: np.ndarray) -> np.ndarray:
    """Recursively bisect centroids along their principal axis until each part fits in a region.

    When the count is odd, the median centroid is dropped so that all regions have the same size.
    """
    if len(centroids) <= _CELLS_PER_REGION:
        return centroids[None]
    principal_axis = np.linalg.svd(
        centroids - centroids.mean(axis=0), full_matrices=False
    ).Vh[0]
    ordered = centroids[np.argsort(centroids @ principal_axis, kind="stable")]
    half = len(centroids) // 2
    return np.concatenate(
        [
            _partition_into_regions(ordered[:half]),
            _partition_into_regions(ordered[-half:]),
        ]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    sq_dists = (-2 * a) @ b.T
    sq_dists += (a * a).sum(axis=1)[:, None]
    sq_dists += (b * b).sum(axis=1)
    return sq_dists


def _make_probe_udf(
    centroids: Broadcast, num_probe_regions: int, ring: int
) -> Callable[..., Column]:
    @arrow_udf("array<int>")
    def cells_to_search(vectors: pa.Array, limits: pa.Array) -> pa.Array:
        if not len(centroids.value):
            return pa.nulls(len(vectors), pa.list_(pa.int32()))
        cells = _select_probe_cells(
            _to_matrix(vectors),
            np.asarray(limits),
            centroids.value,
            num_probe_regions,
            ring,
        )
        return pa.array(cells, pa.list_(pa.int32()))

    return cells_to_search


def _select_probe_cells(
    points: np.ndarray,
    limits: np.ndarray,
    centroids: np.ndarray,
    num_probe_regions: int,
    ring: int,
) -> Iterator[np.ndarray]:
    """Yield, per point, the IDs of the cells whose boundary is within its distance limit.

    A point with an infinite limit gets its ``ring`` nearest cells instead.
    """
    num_regions, cells_per_region, num_dims = centroids.shape
    num_probe_regions = min(num_probe_regions, num_regions)
    region_centroids = centroids.mean(axis=1)
    cell_ids = np.arange(num_regions * cells_per_region, dtype=np.int32).reshape(
        num_regions, -1
    )
    batch_size = max(
        1,
        _MAX_DISTANCE_MATRIX_SIZE
        // (num_regions + num_probe_regions * cells_per_region * num_dims),
    )
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        limit = limits[start : start + batch_size, None]
        region_idx = np.argpartition(
            _squared_distances(batch, region_centroids), num_probe_regions - 1
        )[:, :num_probe_regions]
        offsets = (
            centroids[region_idx].reshape(len(batch), -1, num_dims) - batch[:, None]
        )
        sq_dists = np.einsum("pcd,pcd->pc", offsets, offsets)
        # No point in a cell is closer than the hyperplane bisecting its centroid and the home cell's.
        offsets -= offsets[np.arange(len(batch)), sq_dists.argmin(axis=1)][:, None]
        centroid_dists = np.sqrt(np.einsum("pcd,pcd->pc", offsets, offsets).clip(1e-12))
        boundary_dists = (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
            2 * centroid_dists
        )
        kth = min(ring, sq_dists.shape[1]) - 1
        in_ring = sq_dists <= np.partition(sq_dists, kth)[:, [kth]]
        probe_mask = np.where(np.isfinite(limit), boundary_dists <= limit, in_ring)
        yield from map(np.extract, probe_mask, cell_ids[region_idx])


def _search_cells(
    probes: DataFrame, filed: DataFrame, excluded: DataFrame, k: int, district_size: int
) -> DataFrame:
    """Return, per query and district, the nearest items within the radius in the probed cells.

    ``filed`` holds the items with their assigned ``cell``. A district with many queries or items is
    split into a grid of blocks, each processed as one cogroup.
    """

    def count_blocks(df: DataFrame, row_count: Column, alias: str) -> DataFrame:
        return df.groupBy("district").agg(
            (floor(row_count / _BLOCK_ROWS) + 1).alias(alias)
        )

    def assign_block(key_col: str, num_blocks_col: str) -> Column:
        return pmod(xxhash64(key_col), col(num_blocks_col))

    def explode_blocks(num_blocks_col: str) -> Column:
        return explode(sequence(lit(0), col(num_blocks_col) - 1))

    district = floor(col("cell") / district_size)
    probes = probes.withColumn("district", district)
    filed = filed.withColumn("district", district)
    grid = count_blocks(probes, approx_count_distinct("query"), "query_blocks")
    grid = broadcast(
        grid.join(count_blocks(filed, count("*"), "item_blocks"), "district")
    )
    left = (
        _group_probes_by_district(probes)
        .join(grid, "district")
        .withColumn("row", assign_block("query", "query_blocks"))
    )
    right = filed.join(grid, "district").withColumn(
        "column", assign_block("item", "item_blocks")
    )

    exclusions = (
        skew_join(
            excluded, right.select("item", "district", "column"), ["item"], "inner"
        )
        .groupBy("query", "district", "column")
        .agg(collect_list("item").alias("skip"))
    )
    left = left.withColumn("column", explode_blocks("item_blocks"))
    left = left.join(exclusions, ["query", "district", "column"], "left")
    right = right.withColumn("row", explode_blocks("query_blocks"))

    def group_by_block(df: DataFrame, *columns: str):
        block = concat_ws(" ", "district", "row", "column").alias("block")
        num_partitions = get_parallelism(df.sparkSession)
        return (
            df.select(block, *columns)
            .repartition(num_partitions, "block")
            .groupBy("block")
        )

    query_type = dict(probes.dtypes)["query"]
    item_type = dict(filed.dtypes)["item"]
    return (
        group_by_block(left, "query", "vector", "radius", "cells", "skip")
        .cogroup(group_by_block(right, "item", "vector", "cell"))
        .applyInArrow(
            lambda block_queries, block_items: _search_block(
                block_queries, block_items, k
            ),
            f"query {query_type}, item {item_type}, distance double",
        )
    )


def _group_probes_by_district(probes: DataFrame) -> DataFrame:
    """Collapse a query's probes of a district into one row with a ``cells`` array, with no shuffle.

    Only consecutive probes are merged. Others stay in separate rows, which find the same items.
    """
    key_columns = ["query", "vector", "radius", "district"]

    def merge_consecutive(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            query_codes = pc.dictionary_encode(
                batch["query"], null_encoding="encode"
            ).indices
            keys = np.column_stack(
                [
                    query_codes,
                    _to_matrix(batch["vector"]),
                    *batch.select(key_columns[2:]),
                ]
            )
            run_starts = np.flatnonzero(
                np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
            )
            cells = pa.ListArray.from_arrays(
                np.append(run_starts, len(batch)), batch["cell"]
            )
            yield batch.select(key_columns).take(run_starts).append_column(
                "cells", cells
            )

    types = dict(probes.dtypes)
    schema = ", ".join(
        [*(f"{name} {types[name]}" for name in key_columns), "cells array<int>"]
    )
    return (
        probes.select(*key_columns, "cell")
        .dropna(subset="cell")
        .mapInArrow(merge_consecutive, schema)
    )


def _search_block(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    empty_result = np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0)
    pairs = (
        _iter_nearest_pairs(queries, items, k) if len(queries) and len(items) else ()
    )
    query_idx, item_idx, distances = map(
        np.concatenate, zip(empty_result, *pairs, strict=True)
    )
    order = np.lexsort([distances, query_idx])
    query_idx = query_idx[order]
    item_idx = item_idx[order]
    distances = distances[order]
    kth = (
        np.minimum(
            np.searchsorted(query_idx, query_idx) + k,
            np.searchsorted(query_idx, query_idx, "right"),
        )
        - 1
    )
    in_top_k = distances <= distances[kth]
    return pa.table(
        {
            "query": queries["query"].take(query_idx[in_top_k]),
            "item": items["item"].take(item_idx[in_top_k]),
            "distance": distances[in_top_k],
        }
    )


def _iter_nearest_pairs(
    queries: pa.Table, items: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query indices, item indices and distances of the nearest pairs, cell by cell."""
    query_vectors = _to_matrix(queries["vector"])
    item_vectors = _to_matrix(items["vector"])
    radii = np.asarray(queries["radius"])
    item_cells = np.asarray(items["cell"])
    probe_cells = np.asarray(pc.list_flatten(queries["cells"]))
    probe_queries = np.asarray(pc.list_parent_indices(queries["cells"]))
    skip_items = np.asarray(
        pc.index_in(pc.list_flatten(queries["skip"]), items["item"])
    )
    skip_queries = np.asarray(pc.list_parent_indices(queries["skip"]))
    skip_cells = item_cells[skip_items]
    for cell in np.unique(item_cells):
        cell_queries = probe_queries[probe_cells == cell]
        cell_items = np.flatnonzero(item_cells == cell)
        cell_skips = np.flatnonzero(skip_cells == cell)
        batch_size = max(1, _MAX_DISTANCE_MATRIX_SIZE // len(cell_items))
        for start in range(0, len(cell_queries), batch_size):
            batch = cell_queries[start : start + batch_size]
            sq_dists = _squared_distances(
                query_vectors[batch], item_vectors[cell_items]
            )
            batch_skips = cell_skips[np.isin(skip_queries[cell_skips], batch)]
            sq_dists[
                batch.searchsorted(skip_queries[batch_skips]),
                cell_items.searchsorted(skip_items[batch_skips]),
            ] = np.inf

            # The fast distances have rounding error, so keep near ties and recompute them exactly.
            kth = min(k, len(cell_items)) - 1
            threshold = np.minimum(
                np.partition(sq_dists, kth)[:, kth], radii[batch] ** 2
            )
            query_idx, item_idx = np.nonzero(
                sq_dists < threshold[:, None] * (1 + 1e-9) + 1e-9
            )
            query_idx = batch[query_idx]
            item_idx = cell_items[item_idx]
            yield query_idx, item_idx, np.linalg.norm(
                query_vectors[query_idx] - item_vectors[item_idx], axis=1
            )
