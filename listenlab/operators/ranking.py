"""Skew-resistant ranking within groups that avoids shuffling a whole group to one task."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from listenlab.functions.randomness import RANDOM_BITS, random_bits
from listenlab.operators.joins import disable_broadcast
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_at_least

type Order = Sequence[Column | str]

# For k up to this threshold, Spark limits each group to k rows per task before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
# Groups that need at most this many rows are ranked separately from those that need more.
_SHALLOW_LIMIT = 64
# Up to this k, the combined top k rows from all tasks fit in one task.
_UNSALTED_LIMIT = 1_024
# Up to this k, the combined top k rows from all of a group's salts still fit in one task.
_SALTED_LIMIT = 20_000
_NUM_SALTS = 256
# A random ordering is split into 2 ** 14 slices by the leading bits of each row's random value.
_SLICE_BITS = 14


def top_k(
    df: DataFrame, k: int, order: Order, by: Sequence[str] = (), rank: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows per group, with 1-based row numbers in the ``rank`` column.

    ``order`` must be a total ordering.
    """
    require_at_least("the number of rows to keep", k, 0)

    def take_first_k(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank, row_number).filter(col(rank) <= k)

    if k > _SALTED_LIMIT:
        ranked = with_row_number(df, order, by, rank).filter(col(rank) <= k)
        return ranked.withColumn(rank, col(rank).cast("int"))
    if not by:
        return take_first_k(df.orderBy(*order).limit(k), by)
    # Spark reads this config lazily, at execution, so it is not restored. Results are unaffected.
    if 0 <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)) < k:
        df.sparkSession.conf.set(_WINDOW_GROUP_LIMIT_CONF, k)
    if k > _UNSALTED_LIMIT:
        df = take_first_k(df, [*by, pmod(xxhash64(*df.columns), _NUM_SALTS)])
    return take_first_k(df, by)


def top_k_by_group_depth(
    groups: DataFrame,
    depth: Column,
    get_candidates: Callable[[DataFrame], DataFrame],
    order: Order,
    by: Sequence[str],
) -> DataFrame:
    """Run ``top_k`` on each group's candidates, with k at least the group's ``depth``.

    ``groups`` should be materialized. They are split into three tiers by depth, which are ranked
    separately. Otherwise one group with a large depth would make every task shuffle that many rows
    for all other groups.
    """
    tier = sum(
        (depth > limit).cast("int") for limit in (_SHALLOW_LIMIT, _UNSALTED_LIMIT)
    )
    max_depths = groups.groupBy(tier).agg(F.max(depth)).collect() or [(0, 0)]
    ranked = (
        top_k(get_candidates(groups.filter(tier == tier_id)), k, order, by)
        for tier_id, k in max_depths
    )
    return reduce(DataFrame.unionByName, ranked)


def with_row_number(
    df: DataFrame, order: Order, by: Sequence[str] = (), rank: str = "position"
) -> DataFrame:
    """Add 1-based row numbers within groups of any size. ``order`` must be a total ordering.

    Rows are range-partitioned into slices of similar size. The boundaries are sampled and could
    change on recomputation, so the slices are materialized before they are counted.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_slice", spark_partition_id()
    )
    return _number_rows_by_slice(materialize(partitioned), order, by, rank)


def with_random_row_number(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    purpose: str,
    by: Sequence[str] = (),
    rank: str = "position",
) -> DataFrame:
    """Add 1-based row numbers per group in a deterministic random order based on ``key_cols``."""
    randomized = df.withColumn("_draw", random_bits(seed, purpose, [*by, *key_cols]))
    sliced = randomized.withColumn(
        "_slice", shiftright("_draw", RANDOM_BITS - _SLICE_BITS)
    )
    # The rows are shuffled by slice anyway, so broadcasting the many offsets would save nothing.
    return _number_rows_by_slice(
        disable_broadcast(sliced), ["_draw", *key_cols], by, rank
    ).drop("_draw")


def _number_rows_by_slice(
    df: DataFrame, order: Order, by: Sequence[str], rank: str
) -> DataFrame:
    """Number rows within each ``_slice`` of a group, offset by the size of all preceding slices."""
    slice_key = struct(*by, "_slice").alias("_part")
    running_count = F.sum("count").over(Window.partitionBy(*by).orderBy("_slice"))
    slice_sizes = df.groupBy(*by, "_slice").count()
    offsets = slice_sizes.select(
        slice_key, (running_count - col("count")).alias("_offset")
    )

    row_number = col("_offset") + F.row_number().over(
        Window.partitionBy("_part").orderBy(*order)
    )
    ranked = (
        df.select("*", slice_key).join(offsets, "_part").withColumn(rank, row_number)
    )
    return ranked.drop("_part", "_slice", "_offset")
