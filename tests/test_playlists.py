import random

import pytest

from listenlab.functions.wildcards import WILDCARDS
from listenlab.operators import discovery, playlists
from listenlab.operators.playlists import PlaylistRequest
from tests.catalog_support import (
    get_item_id,
    filter_catalog,
    make_catalog,
    make_playlist_requests,
    matching,
    matches_filters,
    get_playlist_size,
)
from tests.support import (
    make_df,
    group_by_key,
    collect_ordered_lists,
    play,
    make_plays_df,
    records,
    table,
    collect_tuples,
)

SCORE_SCHEMA = """
    uri string, track string, artist string, genres array<string>, markets array<string>,
    is_hipster boolean, is_new boolean, score double, prediction int"""

CATALOG = make_catalog(500)
REQUESTS = make_playlist_requests(60)


def make_scores():
    rng = random.Random(4)
    for item in filter_catalog(CATALOG, {}):
        score = rng.choice([0.1, 0.5, 0.6, 0.6, 0.9])
        artist = rng.choice(["X", "Y", None])
        song = {"uri": get_item_id(item), "track": item["name"], "artist": artist}
        if rng.random() < 0.9:
            yield item | song | {"score": score, "prediction": int(score > 0.5)}


SCORES = list(make_scores())
LIKED_TRACKS = sorted(
    (s for s in SCORES if s["prediction"]), key=lambda s: (-s["score"], s["uri"])
)


@pytest.fixture
def scores(spark):
    return make_df(spark, SCORE_SCHEMA, SCORES)


@pytest.mark.parametrize(
    "wish",
    [
        PlaylistRequest(),
        PlaylistRequest(2, "pop", "DE"),
        PlaylistRequest(500, tag_hipster=True, tag_new=True),
        PlaylistRequest(genre="unknown"),
    ],
)
def test_playlist_contains_top_liked_tracks_matching_filters(scores, wish):
    playlist_df = playlists.top_liked_tracks(
        scores.filter(wish.admits()), wish.num_songs
    )
    expected = [
        song["uri"] for song in LIKED_TRACKS if matches_filters(song, vars(wish))
    ][: wish.num_songs]
    assert sorted(collect_tuples(playlist_df, "position", "uri")) == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("longest", [64, 2**31 - 1])
def test_each_request_gets_its_top_ranked_tracks(spark, scores, longest):
    requests = [*REQUESTS, {"request_id": -1, "num_songs": longest}]
    playlists_df = playlists.build_requested_playlists(
        table(spark, "playlist_requests", requests), scores
    )
    uris_by_request = collect_ordered_lists(records(playlists_df), "request_id", "uri")
    for request in requests:
        expected = [
            song["uri"] for song in LIKED_TRACKS if matches_filters(song, request)
        ][: get_playlist_size(request)]
        assert uris_by_request.get(request["request_id"], []) == expected


def test_sampled_playlists_are_filled_with_reachable_liked_tracks(spark, scores):
    identical_requests = [
        {"request_id": request_id, "num_songs": 20} for request_id in (-1, -2)
    ]
    requests_df = table(spark, "playlist_requests", REQUESTS + identical_requests)
    catalog_df = table(spark, "music_catalog", CATALOG)
    rows = records(playlists.sample_playlists(requests_df, catalog_df, scores))
    uris_by_request = collect_ordered_lists(rows, "request_id", "uri")
    rows_by_request = group_by_key(rows, "request_id")

    liked_uris = {song["uri"] for song in LIKED_TRACKS}
    for request in REQUESTS + identical_requests:
        candidates = filter_catalog(CATALOG, request)
        hits = {
            w: [get_item_id(item) for item in matching(candidates, w)[:21]]
            for w in WILDCARDS
        }
        reachable = liked_uris & set().union(*hits.values())
        uris = uris_by_request.get(request["request_id"], [])
        assert (
            len(set(uris) & reachable)
            == len(uris)
            == min(get_playlist_size(request), len(reachable))
        )
        for row in rows_by_request[request["request_id"]]:
            assert hits[row["wildcard"]][row["hit_offset"]] == row["uri"]

    assert uris_by_request[-1] != uris_by_request[-2]
    rerun_df = playlists.sample_playlists(
        requests_df.repartition(3), catalog_df.repartition(5), scores
    )
    assert (
        collect_ordered_lists(records(rerun_df), "request_id", "uri") == uris_by_request
    )


def test_recommendations_backfill_with_unplayed_tracks_for_any_history_size(
    spark, scores
):
    pop_songs = [song for song in LIKED_TRACKS if "pop" in (song["genres"] or [])]
    id_matches = {
        1: [],
        2: pop_songs[:-2],
        3: pop_songs[::2],
        4: pop_songs,
        5: pop_songs[3:6] + pop_songs[7:20],
    }
    history = [
        play("hit", "Popper", listener=listener) for listener in (*id_matches, 6)
    ]
    history += [
        play("renamed", None, f"svc:track:{song['uri']}", listener)
        for listener, songs in id_matches.items()
        for song in songs
    ]
    history += [play("hit", "Rocker", listener=6), play("hit", "Nobody", listener=7)]
    history += [play(song["track"], "X", listener=6) for song in pop_songs]
    artists = [("Popper", "pop"), ("Rocker", "rock")]
    genres_df = make_df(spark, "artist_name string, genre string", artists)

    played_by_listener = id_matches | {
        6: [s for s in pop_songs if s["artist"] == "X" and s["track"] is not None]
    }
    expected = {
        listener: [song["uri"] for song in pop_songs if song not in songs][:5]
        for listener, songs in played_by_listener.items()
        if songs != pop_songs
    }
    actual_df = discovery.recommend_unplayed_tracks(
        make_plays_df(spark, history), genres_df, scores, num_songs=5
    )
    assert collect_ordered_lists(records(actual_df), "listener_id", "uri") == expected


def test_reissues_are_recommended_unless_their_title_was_played(spark):
    reissue = {
        "track": "Intro",
        "artist": "X",
        "genres": ["pop"],
        "score": 0.9,
        "prediction": 1,
    }
    songs = [reissue | {"uri": f"r{i:03}"} for i in range(200)]
    songs.append(reissue | {"uri": "other", "track": "Outro", "score": 0.6})
    history = [
        play("Intro", "X", "r150", listener=1),
        play("Something", "X", listener=2),
    ]
    history += [play("Intro (old name)", "X", f"r{i:03}", listener=3) for i in range(3)]

    genres_df = make_df(spark, "artist_name string, genre string", [("X", "pop")])
    scores_df = make_df(spark, SCORE_SCHEMA, songs)
    actual_df = discovery.recommend_unplayed_tracks(
        make_plays_df(spark, history), genres_df, scores_df, num_songs=2
    )
    expected = {1: ["other"], 2: ["r000", "r001"], 3: ["r003", "r004"]}
    assert collect_ordered_lists(records(actual_df), "listener_id", "uri") == expected


def test_evaluation_treats_replays_without_skips_as_relevant(spark):
    events = [
        (1, "best", None),
        (1, "best", False),
        (1, "good", False),
        (1, "good", True),
    ]
    events += [
        (1, uri, False) for uri in ("tied", "poor", "unscored") for _ in range(2)
    ]
    events.append((2, "poor", True))
    plays = [
        play("a", uri=uri, listener=listener, skipped=skipped)
        for listener, uri, skipped in events
    ]
    feedback_df = playlists.derive_implicit_feedback(make_plays_df(spark, plays))
    scores = [("best", 0.9, 1), ("good", 0.6, 1), ("tied", 0.6, 1), ("poor", 0.5, 0)]
    scores = make_df(spark, "uri string, score double, prediction int", scores)
    metrics_df = playlists.with_precision_recall(
        playlists.evaluate_recommendations(feedback_df, scores, 2)
    )
    expected = [(1, 4, 3, 2, 1, 1 / 2, 1 / 3, 3 / 4), (2, 1, 0, 0, 0, None, None, 0.0)]
    assert sorted(collect_tuples(metrics_df)) == expected
