"""Check that tables that grow with the input are not broadcast via the driver. Data is synthetic."""

import pytest

from listenlab.features import AUDIO_SCORES
from listenlab.operators import discovery, enrichment, merging, playlists
from tests.catalog_support import get_item_id, make_catalog, make_playlist_requests
from tests.support import get_broadcast_join_keys, make_df, play, make_plays_df, table


@pytest.fixture
def catalog(spark):
    return table(spark, "music_catalog", make_catalog(60))


@pytest.fixture
def scores(catalog):
    track_exprs = (
        "substring_index(uri, ':', -1) AS uri",
        "name AS track",
        "'X' AS artist",
    )
    tracks_df = catalog.filter("item_type = 'track'")
    return tracks_df.selectExpr(
        *track_exprs, "array('pop') AS genres", "0.9d AS score", "1 AS prediction"
    )


def test_playlist_sampling_does_not_broadcast_searches_or_tracks(
    spark, catalog, scores
):
    requests_df = table(spark, "playlist_requests", make_playlist_requests(10))
    sampled_df = playlists.sample_playlists(requests_df, catalog, scores)
    assert not get_broadcast_join_keys(sampled_df) & {"wildcard", "uri"}
    assert sampled_df.collect()


def test_unplayed_recommendations_do_not_broadcast_ranked_tracks(spark, scores):
    plays_df = make_plays_df(spark, [play("a", "X", scores.first()["uri"])])
    genres_df = make_df(spark, "artist_name string, genre string", [("X", "pop")])
    recommendations_df = discovery.recommend_unplayed_tracks(
        plays_df, genres_df, scores, num_songs=2
    )
    assert not get_broadcast_join_keys(recommendations_df) & {"identity", "rank"}
    assert len(recommendations_df.collect()) == 2


def test_scorable_tracks_do_not_broadcast_catalog_or_audio_profiles(spark, catalog):
    tracks_with_artists_df = catalog.filter("item_type = 'track' AND size(artists) > 0")
    track = {"track_uri": get_item_id(tracks_with_artists_df.first())}
    segment = {"loudness_max": 1.0, "pitches": [1.0], "timbre": [1.0]}
    analysis_fields = {
        "bars": [{"duration": 1.0}],
        "tatums": [{"duration": 1.0}],
        "segments": [segment],
    }
    feature_fields = {
        "audio_features": dict.fromkeys(AUDIO_SCORES, 0.5) | {"time_signature": 4}
    }
    features_df = table(spark, "audio_features", [track | feature_fields])
    profiles_df = enrichment.build_audio_profiles(
        features_df, table(spark, "audio_analysis", [track | analysis_fields])
    )
    candidates_df = enrichment.get_scorable_tracks(catalog, profiles_df)
    assert not get_broadcast_join_keys(candidates_df)
    assert [row["uri"] for row in candidates_df.collect()] == [track["track_uri"]]


def test_find_new_records_does_not_broadcast_plays(spark):
    incoming_df = make_plays_df(spark, [play("old"), play("new")])
    position_exprs = "1 AS file_id", "play_seq AS record_index"
    exported_df = incoming_df.selectExpr("*", *position_exprs).drop("play_seq")
    exported_df = exported_df.selectExpr(
        "*", "struct(file_id, record_index) AS play_seq"
    )
    new_records_df = merging.find_new_records(
        exported_df, make_plays_df(spark, [play("old")])
    )
    assert not get_broadcast_join_keys(new_records_df)
    assert [row["track_name"] for row in new_records_df.collect()] == ["new"]


def test_recommendation_evaluation_does_not_broadcast_feedback(scores, monkeypatch):
    monkeypatch.setattr(playlists, "materialize", lambda df: df)
    feedback_df = scores.selectExpr("1 AS listener_id", "uri", "true AS enjoyed")
    metrics_df = playlists.evaluate_recommendations(feedback_df, scores, 2)
    assert not get_broadcast_join_keys(metrics_df)
    assert [row["hits"] for row in metrics_df.collect()] == [2]
