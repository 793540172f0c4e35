"""Test jobs on the ``worked_tables`` dataset against hand-computed results."""

import math

import pytest

from listenlab.plans import charts, enrichment, labels, lookups, sound
from tests.support import assert_rows_equal
from tests.worked_tables import append_rows, write_example_tables


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")
    items = [
        ("track", 1, ["X", "Y"]),
        ("track", 2, []),
        ("album", 3, ["Y"]),
        ("track", 4, ["Z"]),
    ]
    catalog = [
        {
            "uri": f"svc:{item_type}:{item_id}",
            "item_type": item_type,
            "artists": [{"name": n} for n in artists],
        }
        for item_type, item_id, artists in items
    ]
    append_rows(spark, base_dir, "music_catalog", catalog)
    data_dir = write_example_tables(spark, base_dir)
    return lambda job, **options: job(spark, data_dir, **options)


def test_label_agreement_with_opposite_listener_preferences(run):
    expected = [("a - X", 1, 1, 0.5, 0, 2), ("b - X", 1, 1, 0.5, 0, 2)]
    assert_rows_equal(run(labels.label_agreement, top_n=1), expected)


def test_listener_is_trainable_only_with_fully_enriched_tracks_in_both_classes(run):
    expected = [
        (1, 4, 3, 3, 2, 1, True),
        (2, 3, 2, 2, 2, 0, False),
        (3, 0, 0, 0, 0, 0, False),
    ]
    assert_rows_equal(run(enrichment.enrichment_coverage, top_n=2), expected)


def test_lookup_lists_report_missing_data(run):
    assert_rows_equal(
        run(lookups.artist_lookup_list),
        [
            ("X", 7, 2, "pop", "found"),
            ("Y", 2, 1, "rock", "found"),
            ("Z", 1, 1, None, "no_genre"),
            ("W", 1, 1, None, "unsearched"),
        ],
    )
    assert_rows_equal(
        run(lookups.failed_lookups), [("4", "analysis", 1, 1), ("5", "features", 1, 1)]
    )


def test_upsert_inserts_new_analysis_and_ignores_stale_update(run):
    columns = ["track_uri", "bar_count", "tatum_count", "segment_count", "mean_timbre"]
    expected = [(track_id, 2, 4, 1, float(track_id)) for track_id in "12345"]
    assert_rows_equal(run(lookups.upsert_audio_analysis).select(*columns), expected)


def test_plays_with_track_name_are_enriched_with_genre_and_features(run):
    plays_df = run(enrichment.enrich_plays).filter("play_seq IN (3, 5, 7, 11, 12)")
    assert_rows_equal(
        plays_df.select("play_seq", "year", "genre", "energy", "mean_tatums"),
        [
            (3, 2022, "pop", 0.6, 2.0),
            (5, 2023, "rock", 1.0, 3.0),
            (7, 2023, None, None, None),
            (11, 2023, None, None, None),
        ],
    )


def test_candidates_are_tracks_with_an_artist_and_all_features(run):
    candidates_df = run(enrichment.playlist_candidates)
    assert_rows_equal(
        candidates_df.select("uri", "artist", "energy", "mean_pitches"),
        [("1", "X", 0.2, 1)],
    )


def test_year_review_aggregates_by_listener_and_year(run):
    assert_rows_equal(
        run(charts.listener_year_review),
        [
            (1, 2022, 3, 2, 1, 2, "a - X", "X", "pop"),
            (1, 2023, 4, 3, 3, 2, "c - Y", "Y", "rock"),
            (2, 2023, 4, 3, 2, 3, "b - X", "X", "pop"),
        ],
    )


def test_listens_by_dimension_excludes_null_values(run):
    assert_rows_equal(
        run(charts.listens_by_dimension),
        [
            (1, "genre", "pop", 4, 4 / 6),
            (1, "genre", "rock", 2, 2 / 6),
            (1, "time_signature", "4", 5, 5 / 6),
            (1, "time_signature", "3", 1, 1 / 6),
            (1, "platform", "web", 3, 3 / 7),
            (1, "platform", "car", 4, 4 / 7),
            (2, "genre", "pop", 3, 1.0),
            (2, "time_signature", "4", 1, 1 / 3),
            (2, "time_signature", "3", 2, 2 / 3),
        ],
    )


def test_yearly_charts_break_ties_by_name(run):
    assert_rows_equal(
        run(charts.top_streamed_by_year, top_n=1).filter("year = 2023").drop("year"),
        [
            ("track", 1, "a - X", 2),
            ("track", 2, "b - X", 2),
            ("track", 3, "c - Y", 2),
            ("artist", 1, "X", 4),
            ("genre", 1, "pop", 4),
        ],
    )
    assert_rows_equal(
        run(charts.top_artists_of_year, top_n=2),
        [(1, 1, "Y", 2), (1, 2, "X", 1), (2, 1, "X", 3), (2, 2, "W", 1)],
    )
    assert_rows_equal(
        run(charts.top_streamed_of_year).drop("dimension"),
        [(1, "X", 4), (2, "Y", 2), (1, "pop", 4), (2, "rock", 2)],
    )


def test_taste_drift_is_distance_between_yearly_means(run):
    assert_rows_equal(
        run(sound.taste_drift).select(
            "listener_id", "year", "energy", "previous_year", "drift"
        ),
        [
            (1, 2022, 1 / 3, None, None),
            (1, 2023, 11 / 15, 2022, 0.4 * math.sqrt(7)),
            (2, 2023, 7 / 15, None, None),
        ],
    )


def test_feature_profile_is_min_max_scaled_per_listener(run):
    assert_rows_equal(
        run(sound.listener_feature_profile)
        .filter("feature = 'energy'")
        .drop("feature"),
        [(1, 1, 3, 0.5, 0.5), (2, 1, 2, 0.5, math.sqrt(0.5))],
    )
