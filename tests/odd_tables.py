"""Generate a small dataset in which almost every row is an edge case.

All data is synthetic, and the malformed files and API responses are intentional.
"""

import json
import math
import random

import pyarrow.parquet as pq

from listenlab.features import AUDIO_SCORES
from tests.catalog_support import (
    get_item_id,
    make_catalog,
    make_playlist_requests,
    make_search_requests,
)
from tests.support import play, table, utc

CATALOG = make_catalog(120)
IDS = [get_item_id(item) for item in CATALOG] + [""]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TITLES = ["A", "a", "A - B", "", " ", "NA", "null", 'q"q,\\', "l\r\nl", "Ａ", "🌙"]
ARTISTS = ["C", "B - C", "c", "C ", "", "Ona", "é", "Ａ", "🌙"]
GENRES = ["pop", "Pop", "", "🌙"]
TIMES = [
    utc(1969, 12, 31, 23, 59, 59),
    utc(2020, 2, 29),
    utc(2022, 12, 31, 23, 59, 59),
    utc(2023),
    utc(2023, 4, 1, 13, 30),
    utc(2023, 4, 1, 14, 30),
    utc(2023, 12, 31, 23, 59, 59),
    utc(2024),
]
LISTENERS = [0, 0, 0, -1, 1, 2, 2**62]
FILE_NAMES = [
    "Audio.json",
    "x Audio (1).json",
    "_Audio_.json",
    "audio.json",
    "Audio.json.txt",
]


class EdgeCaseRowGenerator(random.Random):
    def maybe(self, value, probability=0.9):
        return value if self.random() < probability else None

    def some(self, make_item, probability=0.97):
        size = self.choice([1, 2, 3]) if self.random() < probability else 0
        return self.maybe(
            [self.maybe(make_item(), probability) for _ in range(size)], probability
        )

    def number(self):
        return self.choice([0, 1, 0.5]) if self.random() < 0.3 else self.random()

    def damaged(self, payload):
        text = json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        malformed = [
            text[:-1],
            text + text,
            text + " x",
            "",
            "null",
            '"text"',
            "{}",
            "[]",
        ]
        return self.choice(malformed) if self.random() < 0.25 else text

    def play(self):
        title = self.choice(TITLES)
        artist = self.choice(ARTISTS)
        default_id = IDS[TITLES.index(title) * len(ARTISTS) + ARTISTS.index(artist)]
        track_id = default_id if self.random() < 0.95 else self.choice(IDS)
        return play(
            self.maybe(title),
            self.maybe(artist),
            self.maybe(self.choice(["svc:track:", "svc:track:", ""]) + track_id),
            self.choice(LISTENERS),
            self.maybe(self.choice(TIMES)),
            source_file=self.choice(["first.json", ""]),
            platform=self.choice(["web", "", None]),
            ms_played=self.choice([0, 2**40, None]),
            skipped=self.choice([True, False, None]),
        )

    def export(self, history):
        def to_export_record(row):
            formatted_ts = row["ts"] and f"{row['ts']:%Y-%m-%dT%H:%M:%SZ}"
            ts = self.choice(
                [formatted_ts] * 5 + ["2023-02-30T00:00:00Z", "2023-01-01", ""]
            )
            return {
                name: value
                for name, value in (row | {"ts": ts}).items()
                if value is not None
            }

        rows = [
            self.choice([self.play(), self.choice(history)])
            for _ in range(self.randrange(40))
        ]
        return self.damaged(list(map(to_export_record, rows + rows[:2])))

    def genres(self):
        return self.some(lambda: self.choice(GENRES), 0.9)

    def features(self):
        scores = {name: self.maybe(self.number(), 0.99) for name in AUDIO_SCORES}
        return scores | {
            "liveness": 0.1,
            "time_signature": self.maybe(self.choice([3, 4]), 0.97),
        }

    def analysis(self):
        def make_segment():
            array_fields = {
                name: self.some(self.number, 0.99) for name in ("pitches", "timbre")
            }
            return array_fields | {"loudness_max": -self.number()}

        intervals = {
            key: self.some(lambda: {"duration": self.number()})
            for key in ("bars", "tatums")
        }
        return intervals | {"segments": self.some(make_segment)}

    def page(self):
        def make_item():
            uri_override = self.choice(
                [None, "svc:track:new", self.choice(CATALOG)["uri"]]
            )
            return self.choice(CATALOG) | {"uri": uri_override}

        return {
            item_type: self.maybe({"items": self.some(make_item, 0.8)})
            for item_type in ("tracks", "artists")
        }

    def response(self, response_id):
        hits = self.some(
            lambda: {"name": self.maybe("found"), "genres": self.genres()}, 0.8
        )
        endpoint, key, payload = self.choice(
            [
                ("artist_search", self.choice(ARTISTS), {"artists": {"items": hits}}),
                (
                    "audio_features",
                    self.choice(IDS),
                    {"audio_features": self.some(self.features)},
                ),
                ("audio_analysis", self.choice(IDS), self.analysis()),
                ("catalog_search", "a%", self.page()),
            ]
        )
        status = self.choice([200] * 5 + [404, 429, None])
        retry_after = self.choice([None, 0, 2**31 - 1])
        return (
            response_id,
            endpoint,
            key,
            self.choice(TIMES),
            status,
            retry_after,
            self.damaged(payload),
        )


def write_edge_case_tables(spark, data_dir):
    generator = EdgeCaseRowGenerator(7)
    history = [generator.play() for _ in range(900)]
    history += [play("A", "C", f"svc:track:{IDS[0]}", ts=TIMES[3])] * 450
    history.append(play(None, listener=99))
    play_seqs = generator.sample(range(-(2**61), 2**61), len(history))
    export_contents = [generator.export(history) for _ in range(25)]
    responses = [generator.response(response_id) for response_id in range(600)]
    nan_record = generator.features() | {"energy": math.nan}

    def sample_with_fetched_at(rows):
        return [
            row | {"fetched_at": generator.choice(TIMES)}
            for row in rows
            if generator.random() < 0.9
        ]

    tables = {
        "play_history": [
            row | {"play_seq": seq} for row, seq in zip(history, play_seqs, strict=True)
        ],
        "export_files": [
            (
                file_id,
                generator.choice(LISTENERS),
                generator.choice(FILE_NAMES),
                TIMES[-1],
                generator.choice(export_contents),
            )
            for file_id in range(-10, 70)
        ],
        "artist_hits": sample_with_fetched_at(
            {"artist_name": name, "hit_rank": rank, "genres": generator.genres()}
            for name in ARTISTS[:-1]
            for rank in (0, 1)
        ),
        "audio_features": sample_with_fetched_at(
            {
                "track_uri": key,
                "audio_features": generator.maybe(generator.features())
                or generator.maybe(nan_record),
            }
            for key in IDS
        ),
        "audio_analysis": sample_with_fetched_at(
            generator.analysis() | {"track_uri": key} for key in IDS
        ),
        "music_catalog": sample_with_fetched_at(CATALOG),
        "lookup_responses": responses + responses[:50],
        "search_requests": make_search_requests(80),
        "playlist_requests": make_playlist_requests(20),
    }
    for name, rows in tables.items():
        pq.write_table(table(spark, name, rows).toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
