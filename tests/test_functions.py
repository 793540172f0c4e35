import math
from collections import Counter
from datetime import date

from pyspark.sql.functions import col

from listenlab.functions import audio, dates, randomness, tracks, wildcards
from listenlab.functions.documents import parse_json_strict
from tests.support import assert_rows_equal, make_df, table, collect_tuples, utc


def evaluate(spark, column, values, value_type="string"):
    df = make_df(spark, f"x {value_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df, column)]


def test_track_key_concatenates_names_and_propagates_nulls(spark):
    names = [("A - B", "C"), ("A", "B - C"), ("A", None), ("", "")]
    keys = collect_tuples(
        make_df(spark, "t string, a string", names), tracks.track_key("t", "a")
    )
    assert keys == [("A - B - C",), ("A - B - C",), (None,), (" - ",)]


def test_track_id_is_the_text_after_the_last_colon(spark):
    uris = ["a:b:c", "abc", "svc:track:", None]
    assert evaluate(spark, tracks.track_id("x"), uris) == ["c", "abc", "", None]


def test_primary_artist_does_not_fall_back_to_later_credits(spark):
    credits = [
        [{"name": "A"}, {"name": "B"}],
        [{"name": None}, {"name": "B"}],
        [None],
        [],
        None,
    ]
    names = evaluate(
        spark, tracks.primary_artist("x"), credits, "array<struct<name string>>"
    )
    assert names == ["A", None, None, None, None]


def test_parse_export_timestamp_returns_null_for_invalid_input(spark):
    invalid = [
        "2023-02-30T10:00:00Z",
        "2023-01-01T24:00:00Z",
        "2023-01-01T23:59:60Z",
        "0000-01-01T00:00:00Z",
        "2023-01-01 10:00:00",
        "2023-01-01T10:00:00+01:00",
        "2023-01-01T10:00:00.5Z",
        "2023-01-01T10:00:00Z\n",
        "2023-1-1T10:00:00Z",
        "",
        None,
    ]
    parse_expr = dates.parse_export_timestamp(col("x"))
    parsed = evaluate(spark, parse_expr, ["2024-02-29T23:59:59Z", *invalid])
    assert parsed == [utc(2024, 2, 29, 23, 59, 59)] + [None] * len(invalid)


def test_years_and_months_are_utc(spark):
    timestamps = [utc(2023, 12, 31, 23, 59, 59), utc(2024), utc(1969, 12, 31, 12), None]
    df = make_df(spark, "ts timestamp", [(ts,) for ts in timestamps])
    columns = dates.utc_year("ts"), dates.utc_month("ts"), dates.in_utc_year("ts", 2023)
    assert collect_tuples(df, *columns) == [
        (2023, date(2023, 12, 1), True),
        (2024, date(2024, 1, 1), False),
        (1969, date(1969, 12, 1), False),
        (None, None, None),
    ]


def test_missing_value_nulls_only_the_affected_mean(spark):
    def make_segment(pitches, loudness=-6.0):
        return {"loudness_max": loudness, "pitches": pitches, "timbre": [2.0]}

    short, long = {"duration": 1.0}, {"duration": 2.0}
    analyses = [
        {
            "bars": [short, long],
            "tatums": [long],
            "segments": [make_segment([0.0]), make_segment([1.0] * 3)],
        },
        {
            "bars": [],
            "tatums": [short, None],
            "segments": [make_segment([1.0]), make_segment(None)],
        },
        {
            "tatums": [{"duration": None}],
            "segments": [make_segment([], math.nan), make_segment([0.5])],
        },
        {"bars": [short], "segments": [make_segment([1.0]), None]},
    ]
    assert_rows_equal(
        table(spark, "audio_analysis", analyses).select(*audio.analysis_mean_columns()),
        [
            (1.5, 0.75, -6.0, 2.0, 2.0),
            (None, None, -6.0, 2.0, None),
            (None, 0.5, None, 2.0, None),
            (1.0, None, None, None, None),
        ],
    )


def test_parse_json_strict_requires_one_complete_document_of_expected_type(spark):
    # These inputs are intentionally invalid.
    invalid = [
        '[{"a": 1}',
        '[{"a": 1}, {"a"',
        '[{"a": 1}] and more',
        '[{"a": 1}][{"a": 2}]',
        '[{"a": 1}], [{"a": 2}]',
        '[{"a": 1}]]',
        '[{"a": 1},]',
        '[{"a": 1, "b": tru}, {"a": 2}]',
        "[{'a': 1}]",
        '{"a": 1}',
        "null",
        '""',
        " ",
        None,
    ]
    json_strings = ['\n[{"b": {"c": []}, "a": 1}, {}] ', "[]", *invalid]
    parsed = evaluate(
        spark, parse_json_strict("x", "array<struct<a int>>"), json_strings
    )
    assert parsed == [[{"a": 1}, {"a": None}], []] + [None] * len(invalid)

    objects = evaluate(
        spark, parse_json_strict("x", "struct<a int>"), ["{}", '[{"a": 1}]', "[]"]
    )
    assert objects == [{"a": None}, None, None]


def test_wildcard_matching_ignores_only_ascii_case(spark):
    names = ["Ab", " a\n", "\N{KELVIN SIGN}é", None]
    folded_df = make_df(spark, "name string", [(name,) for name in names]).select(
        wildcards.fold_ascii_case("name").alias("folded")
    )
    matched_patterns = [
        {
            pattern
            for pattern, is_match in zip(
                (*wildcards.WILDCARDS, None), flags, strict=True
            )
            if is_match
        }
        for (flags,) in collect_tuples(folded_df, wildcards.match_wildcards("folded"))
    ]
    assert matched_patterns == [
        {"a%", "%b", "%a%", "%b%", None},
        {"%a%", None},
        {None},
        {None},
    ]


def test_wildcard_encoding_round_trips(spark):
    patterns = [*wildcards.WILDCARDS, None]
    round_trip = wildcards.decode_wildcard(wildcards.encode_wildcard(col("x")))
    assert len(set(wildcards.WILDCARDS)) == 78
    assert evaluate(spark, round_trip, patterns) == patterns


def test_random_below_is_uniform_and_independent_across_salts(spark):
    random_columns = [
        randomness.random_below(4, 42, salt, ["id"]) for salt in ("one", "other")
    ]
    counts = Counter(collect_tuples(spark.range(16_000), *random_columns))
    assert len(counts) == 16
    assert all(abs(count - 1_000) < 150 for count in counts.values())
