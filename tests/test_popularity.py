import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listenlab.operators import identity, popularity
from listenlab.plans import labels
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    play,
    make_plays_df,
    utc,
)

NINE_PLAYS = [
    play("A", "X", "a1"),
    play("B", "X", "b"),
    play("A", "X", "a2"),
    play(None, None),
    play("C", "Y", None),
    play("A", "X", "a2"),
    play("B", "X", "b"),
    play("D", "Y", "d"),
    play("E", None, "e"),
]


@pytest.mark.parametrize(
    ("top_n", "expected"),
    [
        (1, {"A": 1, "C": 0}),
        (2, {"A": 1, "B": 1, "C": 0, "D": 0}),
        (3, {"A": 1, "B": 1, "C": 1, "D": 0}),
        (4, {"A": 1, "B": 1, "C": 1, "D": 1}),
    ],
)
def test_ties_break_by_first_play_and_top_label_takes_precedence(
    spark, top_n, expected
):
    labelled_df = popularity.label_plays(make_plays_df(spark, NINE_PLAYS), top_n)
    assert_rows_equal(labelled_df.select("track_name", "popularity"), expected.items())


def test_track_metadata_comes_from_first_play_even_with_null_uri(spark):
    plays = [
        play("A - B", "C", None),
        play("A", "B - C", "later"),
        play("A", "B - C", "later"),
    ]
    counts_df = popularity.count_tracks(make_plays_df(spark, plays).repartition(3))
    assert_rows_equal(counts_df, [("A - B - C", "A - B", "C", None, 3, 1)])


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from("abcdefgh")), min_size=60))
def test_labels_match_independent_ranking_per_listener(spark, history):
    expected = []
    for listener in {listener_id for listener_id, _ in history}:
        counts = Counter(
            name for listener_id, name in history if listener_id == listener
        )
        track_labels = dict.fromkeys(sorted(counts, key=counts.get)[:3], 0)
        track_labels |= {name: 1 for name, _ in counts.most_common(3)}
        expected += [
            (listener, name, counts[name], label)
            for name, label in track_labels.items()
        ]

    plays_df = make_plays_df(
        spark, [play(name, listener=listener_id) for listener_id, name in history]
    )
    labelled_df = popularity.label_plays(plays_df, 3, ["listener_id"])
    columns = ["listener_id", "track_name", "track_listen_count", "popularity"]
    assert_rows_equal(labelled_df.select(*columns), expected)


def test_listen_count_is_null_when_artist_is_null(spark):
    plays_df = make_plays_df(
        spark, [play("A"), play("A"), play("E", None), play("F", None)]
    )
    counts_df = popularity.with_listen_count(plays_df).select(
        "play_seq", "track_listen_count"
    )
    assert_rows_equal(counts_df, [(1, 2), (2, 2), (3, None), (4, None)])


def test_yearly_transitions_require_consecutive_years(spark):
    tracks_by_year = {2020: "aaabbc", 2021: "ccd", 2023: "a"}
    plays = [
        play(name, ts=utc(year))
        for year, names in tracks_by_year.items()
        for name in names
    ]
    actual_df = popularity.count_yearly_transitions(
        make_plays_df(spark, plays), top_n=1
    )
    transitions = [
        ("top", "unplayed"),
        ("middle", "unplayed"),
        ("bottom", "top"),
        ("unplayed", "bottom"),
    ]
    assert_rows_equal(
        actual_df, [(2021, *transition, 1, 1) for transition in transitions]
    )


def test_yearly_transitions_use_integer_track_keys(spark):
    plays = [play(name, ts=utc(year)) for year in (2020, 2021) for name in "aab"]
    plan = get_executed_plan(
        popularity.count_yearly_transitions(make_plays_df(spark, plays), top_n=1)
    )
    assert "track_artist:bigint" in plan
    assert "track_artist:string" not in plan


def test_yearly_transitions_distinguish_tracks_despite_nulls_and_duplicate_play_seq(
    spark,
):
    # Use more tracks than buckets; 200 of the tracks are played in both years.
    tracks_by_year = {2020: range(300), 2021: range(100, 350)}
    plays = [
        play(str(track_id), ts=utc(year), play_seq=track_id % 2 or None)
        for year, track_ids in tracks_by_year.items()
        for track_id in track_ids
    ]
    for year in tracks_by_year:
        plays += [play("", "", ts=utc(year)), play("a", listener=None, ts=utc(year))]
        plays += [play(None, ts=utc(year)), play("a", None, ts=utc(year)), play("a")]
    actual_df = popularity.count_yearly_transitions(
        make_plays_df(spark, plays * 2), top_n=0
    )
    transitions = [
        ("middle", "middle", 201),
        ("middle", "unplayed", 100),
        ("unplayed", "middle", 50),
    ]
    assert_rows_equal(actual_df, [(2021, *transition, 1) for transition in transitions])
    assert_rows_equal(popularity.count_yearly_transitions(make_plays_df(spark, [])), [])


def test_labelling_scans_history_once_with_column_pruning_and_pushdown(spark, data_dir):
    plan = get_executed_plan(labels.label_popularity_by_listener(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "ms_played" not in plan
    assert "PushedFilters: [IsNotNull(master_metadata_track_name)" in plan


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(5_000, leaf) for leaf in range(1_000, 2_000)]
    expected = [(node, 0) for node in range(1, 100)]
    expected += [(node, 1_000) for node in (*range(1_001, 2_000), 5_000)]
    assert_rows_equal(
        identity.connected_components(make_df(spark, "high int, low int", edges)),
        expected,
    )


def test_null_and_empty_ids_do_not_link_tracks(spark):
    name_uri_pairs = [
        ("c", "1"),
        ("b", "s:1"),
        ("b", "2"),
        ("a", "2"),
        ("a", "s:"),
        ("z", "s:"),
        ("z", None),
    ]
    groups_df = identity.resolve_song_groups(
        make_plays_df(spark, [play(name, uri=uri) for name, uri in name_uri_pairs])
    )
    assert_rows_equal(
        groups_df,
        [
            ("a - X", 2, "a - X", 3, 2, 5),
            ("b - X", 2, "a - X", 3, 2, 5),
            ("c - X", 1, "a - X", 3, 2, 5),
            ("z - X", 2, "z - X", 1, 0, 2),
        ],
    )


def test_play_counts_aggregate_before_sorting(spark, data_dir):
    plan = get_executed_plan(labels.play_counts(spark, data_dir))
    assert "Sort" not in plan[plan.index("HashAggregate") :]
