"""A synthetic dataset small enough to compute expected results by hand.

Track  Artist        Id  Scores  Means  Listener 1 in 2022, 2023  Listener 2 in 2023
a      X (pop)       1   0.2     1      2, 1                      1
b      X (pop)       2   0.6     2      1, 0                      2
c      Y (rock)      3   1.0     3      0, 2
d      Z (no genre)  4   0.4     none   0, 1
e      W (unknown)   5   none    5                                1

Listener 3 only played a podcast. ``lookup_responses`` provides the audio analysis for track d and
the genre for artist W.
"""

import json
import uuid

import pyarrow.parquet as pq

from listenlab.features import AUDIO_SCORES
from tests.support import add_play_seq, play, table, utc

ARTISTS = dict(zip("abcde", "XXYZW", strict=True))


def make_play(title, listener_id, year, **extra_fields):
    uri = f"svc:track:{'abcde'.index(title) + 1}"
    return play(title, ARTISTS[title], uri, listener_id, utc(year), **extra_fields)


def make_export_record(title, day, **overrides):
    """Build a play record in the export file format."""
    track_fields = {
        name: value
        for name, value in make_play(title, 0, 2024).items()
        if "_track_" in name
    }
    artist_fields = {"master_metadata_album_artist_name": ARTISTS[title]}
    return (
        track_fields
        | artist_fields
        | {"ts": f"2024-01-{day:02d}T00:00:00Z"}
        | overrides
    )


def features(score, time_signature=4):
    return dict.fromkeys(AUDIO_SCORES, score) | {"time_signature": time_signature}


def analysis(mean):
    intervals = [{"duration": mean - 1.0}, {"duration": mean + 1.0}]
    segment = {"loudness_max": mean, "pitches": [mean], "timbre": [0.0, 2.0 * mean]}
    return {"bars": intervals, "tatums": intervals * 2, "segments": [segment]}


def make_response(response_id, endpoint, key, payload, year=2021):
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return response_id, endpoint, key, utc(year), 200, None, body


def add_fetched_at(rows):
    return [row | {"fetched_at": utc(2020)} for row in rows]


TABLES = {
    "play_history": add_play_seq(
        [
            *(make_play(title, 1, 2022, platform="web") for title in "aab"),
            *(make_play(title, 1, 2023, platform="car") for title in "accd"),
            *(make_play(title, 2, 2023) for title in "bbae"),
            play(None, listener=3, ts=utc(2023)),
        ]
    ),
    "artist_hits": add_fetched_at(
        {"artist_name": name, "hit_rank": rank, "genres": genres}
        for name, hits in {
            "X": [["pop"]],
            "Y": [["rock"]],
            "Z": [[], ["unused"]],
        }.items()
        for rank, genres in enumerate(hits)
    ),
    "audio_features": add_fetched_at(
        {"track_uri": track_id, "audio_features": features(*values)}
        for track_id, values in {
            "1": [0.2],
            "2": [0.6, 3],
            "3": [1.0],
            "4": [0.4],
        }.items()
    ),
    "audio_analysis": add_fetched_at(
        {"track_uri": track_id} | analysis(int(track_id)) for track_id in "1235"
    ),
    "lookup_responses": [
        make_response(1, "audio_analysis", "4", analysis(4)),
        make_response(2, "audio_analysis", "1", analysis(9), year=2019),
        make_response(
            3, "artist_search", "W", {"artists": {"items": [{"genres": ["jazz"]}]}}
        ),
    ],
}


def append_rows(spark, data_dir, table_name, rows):
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    file_path = data_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(table(spark, table_name, rows).toArrow(), file_path)


def write_example_tables(spark, data_dir):
    for table_name, rows in TABLES.items():
        append_rows(spark, data_dir, table_name, rows)
    return str(data_dir)


def write_export_file(data_dir, file_name, content):
    (data_dir / "exports").mkdir(parents=True, exist_ok=True)
    text = content if isinstance(content, str) else json.dumps(content)
    (data_dir / "exports" / file_name).write_text(text, encoding="utf-8")
