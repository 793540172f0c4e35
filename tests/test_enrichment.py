import math
from unicodedata import normalize

from listenlab.operators import artist_matching, enrichment
from listenlab.plans import charts, lookups
from listenlab.plans import enrichment as jobs
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    play,
    make_plays_df,
    run_sql,
    table,
    collect_tuples,
)


def make_artist_hits_df(spark, *rows):
    return table(spark, "artist_hits", [(*row, None) for row in rows])


def test_uses_only_first_genre_of_top_ranked_hit(spark):
    hits_df = make_artist_hits_df(
        spark,
        ("A", 0, "someone else", ["rock", "pop"]),
        ("B", 0, "B", []),
        ("B", 1, "B", ["jazz"]),
        ("C", 0, "C", [None, "folk"]),
    )
    names = ["A", "A", "a", "B", "C", None]
    tracks_df = make_df(spark, "artist_name string", [(name,) for name in names])
    assert_rows_equal(
        enrichment.with_genre(tracks_df, enrichment.get_artist_genres(hits_df)),
        [(name, "rock" if name == "A" else None) for name in names],
    )


def test_audio_enrichment_requires_both_tables_and_keeps_unmatched_tracks(spark):
    energies = {"both": 0.5, "nan": math.nan, "half": 0.5}
    features = [
        {"track_uri": k, "audio_features": {"energy": v}} for k, v in energies.items()
    ]
    analyses = [
        {"track_uri": k, "bars": [{"duration": 2.0}]} for k in ("both", "nan", "other")
    ]
    profiles_df = enrichment.build_audio_profiles(
        table(spark, "audio_features", features),
        table(spark, "audio_analysis", analyses),
    )
    tracks_df = make_df(
        spark, "uri string", [("s:t:both",), ("nan",), ("s:half",), ("other",), (None,)]
    )
    enriched_df = enrichment.with_audio_features(tracks_df, profiles_df)
    assert_rows_equal(
        enriched_df.select("track_uri", "energy", "mean_bar_duration"),
        [
            ("both", 0.5, 2.0),
            ("nan", None, 2.0),
            ("half", None, None),
            ("other", None, None),
            (None, None, None),
        ],
    )
    assert_rows_equal(
        enrichment.find_ids_without_profile(enriched_df), [("half",), ("other",)]
    )


def test_extra_audio_feature_fields_are_passed_through(spark):
    schema = "track_uri string, audio_features struct<tempo double, key int>"
    features_df = make_df(spark, schema, [("a", {"tempo": math.nan, "key": 7})])
    analyses_df = table(spark, "audio_analysis", [{"track_uri": "a"}])
    tracks_df = make_df(spark, "uri string", [("a",)])
    enriched_df = enrichment.with_audio_features(
        tracks_df, enrichment.build_audio_profiles(features_df, analyses_df)
    )
    assert collect_tuples(enriched_df, "tempo", "key") == [(None, 7)]


def test_existing_track_id_is_preserved(spark):
    tracks_df = make_df(
        spark, "uri string, track_uri string", [("svc:track:a", "chosen")]
    )
    assert_rows_equal(enrichment.with_track_id(tracks_df), [("svc:track:a", "chosen")])


def test_summaries_read_saved_feature_table_without_rewriting_it(
    spark, data_dir, workspace
):
    saved_df = jobs.export_enriched_tracks(
        spark, data_dir, output_dir=workspace.root, top_n=2
    )
    top_tracks_df = charts.top_streamed(
        spark, data_dir, output_dir=workspace.root, dimensions=["track"]
    )
    expected = collect_tuples(saved_df.dropna(), "track_artist", "track_listen_count")
    assert_rows_equal(top_tracks_df.select("name", "total_listen_count"), expected)
    assert len(workspace.output(jobs.ENRICHED_TRACKS).versions()) == 1


def test_fuzzy_matching_accepts_spelling_variants_and_rejects_other_artists(spark):
    hits_df = make_artist_hits_df(
        spark,
        ("The Möthlight Band", 0, "The Möthlight Band", ["folk"]),
        ("The Möthlight Band", 1, "Quarry Echo", ["dub"]),
        ("Salt & Slate", 0, "Salt and Slate", ["rap"]),
        ("Ona", 0, "Ona", ["pop"]),
        ("???", 0, "???", ["noise"]),
        ("Nameless Hum", 0, "Nameless Hum", []),
    )
    expected = {
        "MOTHLIGHT  band ": ("The Möthlight Band", "same_spelling", "folk"),
        normalize("NFD", "The Möthlight Band"): (
            "The Möthlight Band",
            "same_spelling",
            "folk",
        ),
        "salt and slate": ("Salt & Slate", "same_spelling", "rap"),
        "Ｏｎａ": ("Ona", "same_spelling", "pop"),
        "??? ": ("???", "same_spelling", "noise"),
        "Quarry Echo": ("Quarry Echo", "same_spelling", "dub"),
        "nameless hum": ("Nameless Hum", "same_spelling", None),
        "Ona (feat. Quarry Echo)": ("Ona", "lead_artist", "pop"),
        "Mothlight Bond": ("The Möthlight Band", "one_typo", "folk"),
        "Mothligt Band": ("The Möthlight Band", "one_typo", "folk"),
        "Quarry Echos": ("Quarry Echo", "one_typo", "dub"),
        "Mathlight Bond": (None, None, None),
        "Ina": (None, None, None),
        "!!!": (None, None, None),
        "": (None, None, None),
    }
    plays_df = make_plays_df(
        spark, [play("song", name) for name in (*expected, "Ona", None)]
    )
    assert_rows_equal(
        artist_matching.match_unsearched_artists(plays_df, hits_df),
        [(name, 1, *match) for name, match in expected.items()],
    )


def test_fuzzy_matching_does_not_broadcast_exploded_join_keys(spark, workspace):
    hits_df = workspace.publish(
        "hits", make_artist_hits_df(spark, ("Quarry Echo", 0, "Quarry Echo", ["dub"]))
    )
    plays_df = make_plays_df(spark, [play("song", "Quarry Echos")])
    matches_df = artist_matching.match_unsearched_artists(plays_df, hits_df)
    assert matches_df.collect() == [
        ("Quarry Echos", 1, "Quarry Echo", "one_typo", "dub")
    ]
    assert "Broadcast" not in get_physical_plan(matches_df)


def test_imported_artist_matches_mostly_agree_with_known_title_artist_pairs(
    spark, data_dir
):
    columns = "master_metadata_track_name, master_metadata_album_artist_name"
    known_pairs = set(run_sql(data_dir, f"SELECT {columns} FROM play_history")[1])
    known_titles = {title for title, _ in known_pairs}
    matches = lookups.match_imported_artists(spark, data_dir)
    matches = dict(collect_tuples(matches, "artist_name", "matched_name"))
    _, imported_pairs = run_sql(data_dir, f"SELECT {columns} FROM imported_plays")
    candidate_pairs = [
        (title, matches[name]) for title, name in imported_pairs if name in matches
    ]
    matched_pairs = [
        pair
        for pair in candidate_pairs
        if pair[1] is not None and pair[0] in known_titles
    ]
    assert len(matched_pairs) > 0.5 * len(candidate_pairs)
    assert sum(pair in known_pairs for pair in matched_pairs) > 0.9 * len(matched_pairs)
