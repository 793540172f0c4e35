"""Approximate aggregations using mergeable sketches: audiences, frequent tracks and quantiles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from listenlab.features import PROFILE_FEATURES
from listenlab.operators.joins import skew_join
from listenlab.operators.plays import (
    count_plays,
    filter_dated_plays,
    filter_keyed_plays,
    filter_named_plays,
)
from listenlab.session import get_parallelism
from listenlab.validation import require_columns

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# The error of a frequent-items sketch with m counters over n rows is at most this factor * n / m.
_COUNTER_ERROR = 3.5
# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 512


def build_audience_sketches(plays: DataFrame) -> DataFrame:
    """Compute exact ``plays`` and HLL sketches of listeners and track names per artist and year."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the value first: the sketch ignores empty strings, which are valid titles.
        return hll_sketch_agg(xxhash64(column), _HLL_BITS)

    return (
        filter_dated_plays(filter_keyed_plays(plays))
        .groupBy("artist_name", "year")
        .agg(
            count("*").alias("plays"),
            build_hll_sketch("listener_id").alias("listener_sketch"),
            build_hll_sketch("track_name").alias("track_sketch"),
        )
    )


def estimate_audience(
    sketches: DataFrame, by: Sequence[str] = ("artist_name",)
) -> DataFrame:
    """Merge the output of ``build_audience_sketches`` to estimate distinct listeners and tracks.

    To estimate over a range of years, filter the sketches by ``year`` first.
    """
    return sketches.groupBy(*by).agg(
        F.sum("plays").alias("plays"),
        hll_sketch_estimate(hll_union_agg("listener_sketch")).alias("listeners"),
        hll_sketch_estimate(hll_union_agg("track_sketch")).alias("tracks"),
    )


def find_frequent_tracks(plays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all tracks with at least ``min_share`` of total plays (heavy hitters) in one pass.

    No track below ``min_share / 2`` is returned, and the count error is at most ``min_share / 4``
    of total plays. Only fixed-size sketches are shuffled, not per-track counts.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    max_error = min_share / 4
    num_counters = math.ceil(_COUNTER_ERROR / max_error)
    sketch = expr(f"approx_top_k_accumulate(track_artist, {num_counters})").alias(
        "sketch"
    )
    merged_sketch = expr(f"approx_top_k_combine(sketch, {num_counters})").alias(
        "sketch"
    )
    frequent_items = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        filter_keyed_plays(plays)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch, count("*").alias("plays"))
        # Without a group key, tasks with no rows would emit an empty sketch, which Spark rejects.
        .groupBy(lit("all"))
        .agg(merged_sketch, F.sum("plays").alias("total_plays"))
        .select(
            inline(frequent_items).alias("track_artist", "estimated_count"),
            "total_plays",
        )
        .filter(col("estimated_count") >= col("total_plays") * (min_share - max_error))
    )


def weighted_quantiles(
    df: DataFrame,
    by: Sequence[str],
    shard_by: str,
    quantiles: Sequence[float] = QUANTILES,
    rank_error: float = 0.005,
) -> DataFrame:
    """Compute each group's total ``weight`` and approximate ``value`` quantiles, such as ``p50``.

    Spark's built-in quantile sketches do not support weights. Instead, each shard of a group is
    sorted and split into bins of roughly equal weight, each represented by its maximum value.
    Binning misranks less than ``rank_error`` of each shard's weight, so the overall rank error of
    any value stays within that bound.
    """
    shard = pmod(F.hash(shard_by), get_parallelism(df.sparkSession))

    def get_cumulative_share(
        partition_cols: Sequence[str], include_current: bool
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("value")
        running_frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return coalesce(F.sum("weight").over(running_frame), lit(0)) / F.sum(
            "weight"
        ).over(full_frame)

    bins = (
        df.select(*by, "value", "weight", shard.alias("shard"))
        .withColumn(
            "bin",
            floor(
                get_cumulative_share([*by, "shard"], include_current=False) / rank_error
            ),
        )
        .groupBy(*by, "shard", "bin")
        .agg(F.max("value").alias("value"), F.sum("weight").alias("weight"))
    )
    estimates = [
        F.min(when(col("share") >= q, col("value"))).alias(f"p{q * 100:02.0f}")
        for q in quantiles
    ]
    ranked = bins.withColumn("share", get_cumulative_share(by, include_current=True))
    return ranked.groupBy(*by).agg(F.sum("weight").alias("weight"), *estimates)


def yearly_feature_quantiles(
    plays: DataFrame, profiles: DataFrame, features: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Compute yearly quantiles of each feature, using one row per track weighted by play count."""
    require_columns(profiles, features)
    counts = count_plays(
        filter_dated_plays(filter_named_plays(plays)), ["year", "track_uri"]
    )
    tracks = skew_join(counts, profiles, ["track_uri"], "inner")
    weight = col("track_listen_count").alias("weight")
    unpivoted = tracks.unpivot(
        ["year", "track_uri", weight], list(features), "feature", "value"
    )
    quantiles = weighted_quantiles(
        unpivoted.dropna(), ["year", "feature"], shard_by="track_uri"
    )
    return quantiles.withColumnRenamed("weight", "plays")
