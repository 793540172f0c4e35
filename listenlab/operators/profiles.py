"""Audio feature statistics: scaling, mean and standard deviation, correlation and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    inline,
    lag,
    lit,
    signum,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from listenlab.features import PROFILE_FEATURES, AUDIO_SCORES
from listenlab.functions.literals import create_literal_df, quoted
from listenlab.operators.joins import skew_join, with_group_totals
from listenlab.operators.plays import (
    count_plays,
    filter_dated_plays,
    filter_named_plays,
)
from listenlab.validation import require_columns

# Drift below this threshold is treated as floating-point error.
_MIN_DRIFT = 1e-9


def _nan_to_null_sql(column: str) -> str:
    """Return a SQL expression that casts a column to double and replaces NaN with null."""
    return f"nanvl(double(`{column}`), null)"


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so empty input still yields results. Statistics are unaffected."""
    return df.union(create_literal_df(df.sparkSession, [[None] * len(df.columns)]))


def min_max_scale(
    df: DataFrame,
    features: Sequence[str] = PROFILE_FEATURES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Scale features to [0, 1] within each group. A constant feature becomes null."""
    require_columns(df, [*features, *within])
    bound_aggs, scaled = [], {}
    for name in features:
        x = _nan_to_null_sql(name)
        bounds = f"totals.`{name}`"
        bound_aggs.append(
            expr(f"struct(min({x}) AS low, max({x}) - min({x}) AS span) AS `{name}`")
        )
        scaled[name] = expr(f"try_divide({x} - {bounds}.low, {bounds}.span)")
    return with_group_totals(df, bound_aggs, within).withColumns(scaled).drop("totals")


def compute_feature_stats(
    df: DataFrame,
    features: Sequence[str] = PROFILE_FEATURES,
    by: Sequence[str] = (),
    count_col: str = "tracks",
) -> DataFrame:
    """Compute the count (``count_col``), ``mean`` and sample ``std`` per group and ``feature``.

    Missing values are skipped per feature, and rows with a null group key are dropped. If all
    values are equal, the mean is exactly that value and the standard deviation is exactly 0.
    """
    require_columns(df, [*features, *by])
    input_df = df.dropna(subset=list(by)) if by else _append_null_row(df)
    unpivoted = input_df.unpivot(list(by), list(features), "feature", "value")
    value = expr(_nan_to_null_sql("value"))
    all_equal = (F.min(value) == F.max(value)) & (count(value) > 1)
    return unpivoted.groupBy(*by, "feature").agg(
        count(value).alias(count_col),
        when(all_equal, F.min(value)).otherwise(avg(value)).alias("mean"),
        when(all_equal, 0.0).otherwise(stddev_samp(value)).alias("std"),
    )


def describe_features(
    df: DataFrame,
    features: Sequence[str] = PROFILE_FEATURES,
    by: Sequence[str] = (),
    normalize: bool = True,
) -> DataFrame:
    """Run ``compute_feature_stats``, by default after min-max scaling over all rows.

    Scaling makes the statistics comparable across groups and features.
    """
    return compute_feature_stats(
        min_max_scale(df, features) if normalize else df, features, by
    )


def merge_feature_stats(
    new_stats: DataFrame,
    old_stats: DataFrame,
    by: Sequence[str] = (),
    count_col: str = "tracks",
) -> DataFrame:
    """Merge each row of ``new_stats`` with the matching row of ``old_stats``, if any.

    Both inputs come from ``compute_feature_stats``. Uses the pairwise update of Chan, Golub and
    LeVeque, which, unlike a naive sum of squares, is numerically stable when the standard
    deviation is small relative to the mean.
    """
    join_keys = [*by, "feature"]

    def get_moments(stats: DataFrame, prefix: str) -> DataFrame:
        sum_sq_dev = col("std") ** 2 * (col(count_col) - 1)
        return stats.select(
            *join_keys,
            col(count_col).alias(f"{prefix}_count"),
            col("mean").alias(f"{prefix}_mean"),
            sum_sq_dev.alias(f"{prefix}_squares"),
        )

    joined = (
        get_moments(new_stats, "new")
        .join(get_moments(old_stats, "old"), join_keys, "left")
        .fillna(0)
    )
    total_count = col("old_count") + col("new_count")
    new_fraction = try_divide("new_count", total_count)
    delta = col("new_mean") - col("old_mean")
    correction = delta**2 * col("old_count") * new_fraction
    sum_sq_dev = col("old_squares") + col("new_squares") + correction
    return joined.select(
        *join_keys,
        total_count.alias(count_col),
        (col("old_mean") + delta * new_fraction).alias("mean"),
        when(total_count > 1, sqrt(sum_sq_dev / (total_count - 1))).alias("std"),
    )


def compute_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of ``variables``.

    Rows missing any variable are dropped. The correlation is null if either variable is constant.
    Every pair has an output row, even if the input is empty.
    """
    require_columns(df, variables)
    names = sorted(variables)
    values = _append_null_row(df.select(*names).dropna())
    stddev_exprs = (
        f"if(min({x}) < max({x}), stddev_pop({x}), null)" for x in map(quoted, names)
    )
    covariance_exprs = (
        f"named_struct('a', {i}, 'b', {j}, 'covariance', covar_pop({quoted(x)}, {quoted(y)}))"
        for (i, x), (j, y) in combinations(enumerate(names), 2)
    )
    moments = values.selectExpr(
        "count(*) - 1 AS pairs",
        f"array({', '.join(stddev_exprs)}) AS spreads",
        f"array({', '.join(covariance_exprs)}) AS covariances",
    )
    pearson = try_divide("covariance", get("spreads", "a") * get("spreads", "b"))
    return moments.select("*", inline("covariances")).select(
        get(lit(names), "a").alias("variable_a"),
        get(lit(names), "b").alias("variable_b"),
        "pairs",
        when(F.abs(pearson) > 1, signum(pearson))
        .otherwise(pearson)
        .alias("correlation"),
    )


def compute_yearly_drift(
    plays: DataFrame, profiles: DataFrame, features: Sequence[str] = AUDIO_SCORES
) -> DataFrame:
    """Compute play-weighted feature means and their drift per listener and year.

    Drift is the Euclidean distance from the means of the listener's previous year with data.
    """
    require_columns(profiles, features)
    counts = count_plays(
        filter_dated_plays(filter_named_plays(plays)),
        ["listener_id", "year", "track_uri"],
    )
    complete_profiles = profiles.select("track_uri", *features).dropna()
    weight = col("track_listen_count")
    means = [
        (F.sum(weight * col(name)) / F.sum(weight)).alias(name) for name in features
    ]
    yearly_means = (
        skew_join(counts, complete_profiles, ["track_uri"], "inner")
        .groupBy("listener_id", "year")
        .agg(F.sum(weight).alias("plays"), *means)
    )

    # Window partitions stay small, with only one row per year.
    window = Window.partitionBy("listener_id").orderBy("year")
    distance = sqrt(sum((col(name) - lag(name).over(window)) ** 2 for name in features))
    drift_df = yearly_means.withColumns(
        {"previous_year": lag("year").over(window), "drift": distance}
    )
    drift = col("drift")
    return drift_df.withColumn("drift", when(drift < _MIN_DRIFT, 0.0).otherwise(drift))
