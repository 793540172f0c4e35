import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from listenlab.operators import leaderboards, profiles, sketches
from listenlab.plans import charts, inputs_sql, sound, sound_sql
from tests.support import assert_rows_equal, make_df, records, run_sql, collect_tuples


def test_min_max_scale_returns_null_for_missing_values_and_constant_columns(spark):
    df = make_df(
        spark, "x double, c int", [(2.0, 5), (4.0, 5), (6.0, None), (math.nan, 5)]
    )
    scaled_df = profiles.min_max_scale(df, ["x", "c"])
    assert_rows_equal(scaled_df, [(0.0, None), (0.5, None), (1.0, None), (None, None)])


def test_describe_features_scales_before_grouping(spark):
    df = make_df(spark, "g int, x double", [(0, 2.0), (0, 4.0), (1, 6.0), (None, 10.0)])
    assert_rows_equal(
        profiles.describe_features(df, ["x"], ["g"]),
        [(0, "x", 2, 0.125, 0.25 / math.sqrt(2)), (1, "x", 1, 0.5, None)],
    )


def test_describe_features_returns_one_row_per_feature_for_empty_input(spark):
    summary_df = profiles.describe_features(make_df(spark, "x double", []), ["x"])
    assert_rows_equal(summary_df, [("x", 0, None, None)])


def test_merged_stats_match_full_recomputation(spark):
    features = ["far", "flat", "early", "late", "never"]
    schema = ", ".join(f"{name} double" for name in features)
    existing_rows = [(1e6 + n, 0.1, 1.0, None, None) for n in range(3)]
    new_rows = [(1e6 - n, 0.1, None, 2.0 * n, None) for n in range(7)]

    def compute_stats(rows):
        return profiles.compute_feature_stats(make_df(spark, schema, rows), features)

    merged_df = profiles.merge_feature_stats(
        compute_stats(new_rows), compute_stats(existing_rows)
    )
    assert_rows_equal(
        merged_df, collect_tuples(compute_stats(existing_rows + new_rows))
    )
    assert collect_tuples(merged_df.filter("feature = 'flat'"), "mean", "std") == [
        (0.1, 0.0)
    ]


def test_correlation_is_null_for_constant_column_or_empty_input(spark):
    df = make_df(
        spark,
        "b int, a double, c double",
        [(1, 6.0, 0.1), (2, 4.0, 0.1), (3, 2.0, 0.1)],
    )
    assert_rows_equal(
        profiles.compute_correlations(df, ["c", "b", "a"]),
        [("a", "b", 3, -1.0), ("a", "c", 3, None), ("b", "c", 3, None)],
    )
    assert_rows_equal(
        profiles.compute_correlations(df.filter("b > 3"), ["a", "b"]),
        [("a", "b", 0, None)],
    )


def test_unknown_columns_raise_value_error(spark, data_dir):
    df = make_df(spark, "x double", [])
    with pytest.raises(ValueError, match="tempo"):
        profiles.describe_features(df, ["tempo"])
    with pytest.raises(ValueError, match="mood"):
        profiles.describe_features(df, ["x"], by=["mood"])
    with pytest.raises(ValueError, match="weather"):
        charts.listens_by_dimension(spark, data_dir, dimensions=["genre", "weather"])


def test_chart_limit_is_applied_before_aggregating_by_title(spark):
    counts = [("same", "x", 9), ("same", "y", 4), ("b", "x", 3), ("same", "z", 3)]
    tracks_df = make_df(
        spark,
        "track_artist string, track_name string, artist_name string, track_listen_count long",
        [
            (f"{title} - {artist}", title, artist, plays)
            for title, artist, plays in counts
        ],
    )
    chart_df = leaderboards.build_track_chart(tracks_df, top_n=1)
    assert_rows_equal(
        leaderboards.aggregate_by_title(chart_df), [("same", 2, 6.5), ("b", 1, 3.0)]
    )
    assert (
        leaderboards.build_track_chart(tracks_df, top_n=1, extra_tracks=0).count() == 1
    )


@pytest.fixture
def long_tail(spark):
    """Return 400,000 plays with track and listener cardinalities far above the sketch size."""
    return spark.range(400_000, numPartitions=5).selectExpr(
        "id % 90000 AS listener_id",
        "2020 + int(id % 7 = 0) AS year",
        "timestamp'2020-01-01' AS ts",
        "if(id % 2 = 0, string(id), repeat('x', int(log(1.02, id % 4999 + 1)))) AS track_name",
        "'X' AS artist_name",
        "concat(track_name, ' - X') AS track_artist",
    )


def test_frequent_track_error_bounds_hold_with_empty_partitions(long_tail, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exact_counts = Counter(
        name for (name,) in collect_tuples(long_tail, "track_artist")
    )
    total = exact_counts.total()
    results = collect_tuples(sketches.find_frequent_tracks(long_tail))
    heavy_hitters = {
        name for name, count in exact_counts.items() if count >= total / 1000
    }
    assert heavy_hitters and heavy_hitters <= {name for name, _, _ in results}
    for name, estimate, total_plays in results:
        assert total_plays == total
        assert exact_counts[name] >= total / 2000
        assert abs(estimate - exact_counts[name]) <= total / 2000


def test_yearly_sketches_merge_without_double_counting(long_tail):
    (merged,) = records(
        sketches.estimate_audience(sketches.build_audience_sketches(long_tail))
    )
    assert merged["plays"] == 400_000
    assert merged["listeners"] == pytest.approx(90_000, rel=0.03)
    title_count = long_tail.select("track_name").distinct().count()
    assert merged["tracks"] == pytest.approx(title_count, rel=0.03)


def test_audience_estimates_are_close_to_exact_counts(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT artist_name, coalesce(year::varchar, 'all'), count(*),
                   count(DISTINCT listener_id), count(DISTINCT track_name)
            FROM ({inputs_sql.DATED_PLAYS}) GROUP BY artist_name, ROLLUP (year)""",
    )
    estimated_rows = collect_tuples(charts.approx_audience(spark, data_dir))
    for estimate, exact in zip(sorted(estimated_rows), sorted(exact_rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=1)


def assert_quantiles(values, weights, estimates):
    for q, estimate in zip(sketches.QUANTILES, estimates, strict=True):
        assert estimate in values
        assert np.average(values < estimate, weights=weights) <= q + 0.005
        assert np.average(values <= estimate, weights=weights) >= q


def test_weighted_quantiles_stay_within_rank_error_with_skewed_weights(spark):
    df = spark.range(50_000).selectExpr(
        "id",
        "0 AS g",
        "double(hash(id) % 9999) AS value",
        "if(id = 7, 99999, 1 + id % 9) AS weight",
    )
    values, weights = np.array(collect_tuples(df, "value", "weight")).T
    ((_, total_weight, *estimates),) = collect_tuples(
        sketches.weighted_quantiles(df, ["g"], shard_by="id")
    )
    assert total_weight == weights.sum()
    assert_quantiles(values, weights, estimates)


def test_feature_quantiles_are_weighted_by_play_count(spark, data_dir):
    plays_sql = f"FROM ({inputs_sql.NAMED_PLAYS}) JOIN ({inputs_sql.AUDIO_PROFILES}) USING (track_uri)"
    unpivoted_sql = (
        f"SELECT year, feature, value FROM ({sound_sql.unpivot_features(plays_sql)})"
    )
    groups = defaultdict(list)
    for year, feature, value in run_sql(
        data_dir, inputs_sql.select_complete_rows(unpivoted_sql)
    )[1]:
        groups[year, feature].append(value)

    result = collect_tuples(sound.approx_feature_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for year, feature, count, *estimates in result:
        assert count == len(groups[year, feature])
        assert_quantiles(np.array(groups[year, feature]), None, estimates)
