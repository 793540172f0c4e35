"""Skew-tolerant joins for data where one key, such as a hit track or a shared account, dominates.

Spark broadcasts the lookup table when its estimated size is small enough. These functions handle
the case where it is too large to broadcast.
"""

import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from listenlab.session import get_parallelism
from listenlab.sources.filesystem import materialize

MAX_HOT_KEYS = 1_000
MAX_IN_LIST_KEYS = 200
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_KEY_BYTES = 128 * 2**20

# Key counts come from a sample. A key below the minimum count fits in any task and is never hot.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4
_MIN_SALTS = 256


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition rows across all tasks by a unique key, ahead of an expensive per-row step."""
    return rows.repartition(get_parallelism(rows.sparkSession), key)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the input, to avoid a broadcast.

    Spark estimates stored data by its compressed size and ignores any later explode. To broadcast
    it, the driver may have to build a table that is dozens of times larger than the estimate.
    """
    return rows.hint("merge")


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, letting Spark split the hot keys of ``rows``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A table that was just grouped or joined by the same key would skip its shuffle, which
    disables the optimization. Adding a hash of the key to the join keeps that shuffle in the plan.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched := [
        name for name in on if left_types.get(name) != right_types.get(name)
    ]:
        raise ValueError(
            f"the join columns {mismatched} must have the same type on both sides"
        )
    key_hash = xxhash64(*on)
    left = rows.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def find_hot_keys(rows: DataFrame, key: str) -> list[tuple[Any, float]]:
    """Return the keys that would fill over a tenth of an average task, with their share of rows.

    The shares are estimates. They only affect how work is distributed, never the join result.
    """
    counts = rows.select(key).sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
    frequent = counts.filter(col("count") >= _MIN_SAMPLED_ROWS).orderBy(desc("count"))
    top_counts = frequent.take(MAX_HOT_KEYS)
    total = max((count for _, count in top_counts), default=0)
    threshold = total / get_parallelism(rows.sparkSession) / 10
    return [
        (value, n / total)
        for value, n in top_counts
        if value is not None and n > threshold
    ]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    hot_keys: Sequence[tuple[Any, float]] | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a table with one row per key, salting hot keys to reduce skew.

    Rows with a hot key are salted by a hash of the ``spread_by`` column, and the matching lookup
    row is replicated once per salt. A key's salt count is proportional to its share of the rows,
    so replication is bounded by the number of tasks. Without ``hot_keys``, ``rows`` is read twice.
    """
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    total_salts = max(_MIN_SALTS, _SALTS_PER_TASK * get_parallelism(rows.sparkSession))
    num_salts = when(col(key).isNull(), total_salts)
    if hot_keys:
        key_values = [value for value, _ in hot_keys]
        salt_counts = [math.ceil(share * total_salts) for _, share in hot_keys]
        salt_count_by_key = map_from_arrays(lit(key_values), lit(salt_counts))
        num_salts = num_salts.when(
            col(key).isin(key_values), salt_count_by_key[col(key)]
        )
    num_salts = num_salts.otherwise(1)

    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = lookup_df.filter(col(key).isNotNull()).withColumn(
        "_salt", exploded_salts
    )
    return skew_join(salted, replicated, [key, "_salt"]).drop("_salt")


def build_key_filter(
    keys: DataFrame, at_most: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a large table to ``keys``, to reduce a later shuffle.

    The keys are materialized and measured unless ``at_most`` gives an upper bound on their count.
    A small measured set becomes an IN filter that is pushed down to the Parquet scan. Otherwise,
    up to ``MAX_BROADCAST_KEYS`` are broadcast for a semi join. Above the count or byte limit the
    function is a no-op, so downstream steps must not rely on it for correctness.
    """
    total_bytes, should_measure = 0, at_most is None
    if should_measure:
        keys = materialize(keys.distinct())
        key_bytes = octet_length(concat_ws(" ", *keys.columns))
        at_most, total_bytes = keys.agg(
            F.count("*"), coalesce(F.sum(key_bytes), lit(0))
        ).first()
    if at_most > MAX_BROADCAST_KEYS or total_bytes > MAX_BROADCAST_KEY_BYTES:
        return lambda df: df
    if should_measure and at_most <= MAX_IN_LIST_KEYS and len(keys.columns) == 1:
        in_filter = col(*keys.columns).isin([key for (key,) in keys.dropna().collect()])
        return lambda df: df.filter(in_filter)
    return lambda df: df.join(broadcast(keys), keys.columns, "left_semi")


def with_group_totals(
    rows: DataFrame, aggregates: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add per-group aggregates to each row as the struct ``totals``. Null keys form a group too.

    A window function would move each group into a single task. This aggregates first and joins the
    result back, so it reads ``rows`` twice.
    """
    totals_struct = struct(*aggregates).alias("totals")
    if not by:
        return rows.withColumn("totals", rows.agg(totals_struct).scalar())
    keyed = rows.withColumn("_group", struct(*by))
    return skew_join(
        keyed, keyed.groupBy("_group").agg(totals_struct), ["_group"]
    ).drop("_group")
