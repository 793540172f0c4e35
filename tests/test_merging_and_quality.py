"""Merge and data quality tests on synthetic API responses and exports, some intentionally malformed."""

import json
import random

from listenlab.operators import merging, quality
from listenlab.sources import exports, responses
from tests.support import (
    assert_rows_equal,
    add_play_seq,
    play,
    make_plays_df,
    table,
    utc,
)


def serialize_body(body):
    return body if isinstance(body, str) else json.dumps(body)


def make_parsed_responses(spark, endpoint, *log_entries):
    rows = [
        (response_id, endpoint, key, utc(year), 200, None, serialize_body(body))
        for response_id, (key, year, body) in enumerate(log_entries)
    ]
    return responses.parse_responses(
        table(spark, "lookup_responses", rows + rows), endpoint
    )


def test_newer_search_replaces_all_hits_for_the_artist(spark):
    def make_search_body(*items):
        return {"artists": {"items": list(items)}}

    existing_rows = [
        ("replaced", 0, "old", None, utc(2020)),
        ("replaced", 5, "old", None, utc(2020)),
        ("emptied", 0, "old", None, utc(2020)),
        ("kept", 0, "old", None, utc(2020)),
        ("kept", 1, "old", None, utc(2022)),
    ]
    parsed_df = make_parsed_responses(
        spark,
        responses.ARTIST_SEARCH,
        ("replaced", 2021, make_search_body({"name": "logged earlier"})),
        ("replaced", 2021, make_search_body({"name": "new", "genres": ["pop"]}, None)),
        ("replaced", 2022, {"artists": {}}),
        ("replaced", 2023, '{"artists": {"items": ['),
        ("emptied", 2021, make_search_body()),
        ("kept", 2022, make_search_body({"name": "not strictly later"})),
    )
    expected = [
        ("replaced", 0, "new", ["pop"], utc(2021)),
        ("replaced", 1, None, None, utc(2021)),
        *existing_rows[3:],
    ]
    merged_df = merging.merge_artist_hits(
        table(spark, "artist_hits", existing_rows), parsed_df
    )
    assert_rows_equal(merged_df, expected)
    assert_rows_equal(merging.merge_artist_hits(merged_df, parsed_df), expected)
    assert_rows_equal(
        responses.unparsable_responses(parsed_df).select("response_id").distinct(),
        [(3,)],
    )


def test_null_feature_record_overwrites_but_empty_list_does_not(spark):
    existing_rows = [(key, {"energy": 0.5}, utc(2020)) for key in ("nulled", "kept")]
    parsed_df = make_parsed_responses(
        spark,
        responses.AUDIO_FEATURES,
        ("nulled", 2021, {"audio_features": [None]}),
        ("kept", 2021, {"audio_features": []}),
        ("new", 2019, {"audio_features": [{"energy": 1, "tempo": 120}]}),
    )
    merged_df = merging.merge_audio_features(
        table(spark, "audio_features", existing_rows), parsed_df
    )
    assert_rows_equal(
        merged_df.select("track_uri", "audio_features.energy"),
        [("nulled", None), ("kept", 0.5), ("new", 1.0)],
    )


def test_merge_catalog_keeps_first_duplicate_within_a_page(spark):
    page = {
        "albums": {"items": [{"uri": "u", "name": "as album"}, {"uri": "v"}]},
        "tracks": {
            "items": [
                None,
                {"name": "none"},
                {"uri": "u", "name": "first"},
                {"uri": "u"},
            ]
        },
    }
    parsed_df = make_parsed_responses(
        spark, responses.CATALOG_SEARCH, ("a%", 2021, page)
    )
    merged_df = merging.merge_catalog(table(spark, "music_catalog", []), parsed_df)
    assert_rows_equal(
        merged_df.select("uri", "item_type", "name"),
        [("u", "track", "first"), ("v", "album", None)],
    )


def test_lookups_are_retried_only_if_latest_response_is_rate_limited(spark):
    response_rows = [
        (1, "e", "open", utc(2020), 200, None, None),
        (2, "e", "open", utc(2022), 429, 30, None),
        (2, "e", "open", utc(2022), 429, 30, None),
        (3, "e", "open", utc(2021), 429, 5, None),
        (4, "e", "no wait named", utc(2021), 429, None, None),
        (5, "e", "closed", utc(2021), 429, None, None),
        (6, "e", "closed", utc(2021), None, None, None),
    ]
    assert_rows_equal(
        merging.find_rate_limited_lookups(
            table(spark, "lookup_responses", response_rows)
        ),
        [
            ("e", "open", 2, utc(2022, second=31), 2),
            ("e", "no wait named", 4, utc(2021, second=2), 1),
        ],
    )


def export_files(spark, *files):
    rows = [
        (file_id, listener, name, None, content)
        for file_id, (listener, name, content) in enumerate(files, 1)
    ]
    return table(spark, "export_files", rows)


def test_merging_export_files_is_idempotent(spark):
    content = json.dumps(
        [{"master_metadata_track_name": name} for name in ("old", "new", "new")]
    )
    files_df = export_files(
        spark, *[(listener, "Audio.json", content) for listener in (1, 1, 2)]
    )
    exported_df = exports.exported_plays(exports.parse_exports(files_df))
    existing_df = merging.history_to_merged_rows(
        make_plays_df(spark, [play("old", None)] * 2)
    )

    new_plays_df = merging.find_new_plays(exported_df, existing_df)
    assert_rows_equal(
        new_plays_df.select("origin_id", "record_index", "track_name"),
        [(1, 1, "new"), (3, 0, "old"), (3, 1, "new")],
    )
    assert_rows_equal(
        merging.find_new_plays(exported_df, existing_df.unionByName(new_plays_df)), []
    )


def test_audit_assigns_first_matching_status_to_each_file(spark):
    title_field = "master_metadata_track_name"
    plays = [
        {},
        {title_field: "", "ts": "2024-01-01T00:00:00Z"},
        {title_field: "a", "ts": "soon"},
    ]
    content = json.dumps(plays)
    files_df = export_files(
        spark,
        (1, "Video.json", content),
        (1, "Audio.json", content),
        (1, "Audio (1).json", content),
        (2, "Audio.json", content),
        (2, "Audio.json", "[]"),
        (2, "Audio.json", "{}"),
        (2, "Audio.json", "{}"),
    )
    name_filter = exports.name_matches()
    stats = (3, 1, 2, 1, utc(2024), utc(2024))
    null_stats = (None,) * 6
    assert_rows_equal(
        quality.audit_files(
            exports.parse_exports(files_df.filter(name_filter)),
            files_df.filter(~name_filter),
        ),
        [
            (1, 1, "skipped", *null_stats),
            (2, 1, "ok", *stats),
            (3, 1, "resent", *stats),
            (4, 2, "ok", *stats),
            (5, 2, "ok", 0, 0, 0, 0, None, None),
            (6, 2, "unreadable", *null_stats),
            (7, 2, "unreadable", *null_stats),
        ],
    )


def test_late_plays_are_older_than_running_max_timestamp_per_listener(spark):
    rng = random.Random(0)
    history = add_play_seq(
        play(
            "a",
            listener=rng.choice([1, 1, 1, 2, 3]),
            ts=rng.choice(
                [
                    None,
                    *(utc(2000 + seq // 20 + year_offset) for year_offset in range(3)),
                ]
            ),
            play_seq=seq**5,
        )
        for seq in range(-50, 400)
    )
    max_ts, expected = {}, []
    for row in (row for row in history if row["ts"]):
        max_ts[row["listener_id"]] = max(
            row["ts"], max_ts.get(row["listener_id"], row["ts"])
        )
        if row["ts"] < max_ts[row["listener_id"]]:
            expected.append((row["play_seq"],))
    assert_rows_equal(
        quality.find_late_plays(make_plays_df(spark, history)).select("play_seq"),
        expected,
    )


def test_history_checks_ignore_unnamed_plays_and_span_files(spark):
    history = [
        play(None, ts=utc(2030)),
        play("a", None),
        play("b", uri="", ts=utc(2021)),
        play("a", None, source_file="second.json"),
        play("c", uri="u", ts=utc(2020), source_file="second.json"),
        play(None, source_file="podcasts.json"),
    ]
    assert_rows_equal(
        quality.count_history_issues(make_plays_df(spark, history)),
        [
            (1, "first.json", 3, 1, 1, 1, 1, 0, 0),
            (1, "second.json", 2, 0, 1, 1, 1, 1, 1),
            (1, "podcasts.json", 1, 1, 0, 0, 0, 0, 0),
        ],
    )
