"""Test that streaming jobs match batch results despite out-of-order data and mid-batch failures.

The API responses and export files in these tests are synthetic, and some intentionally malformed.
"""

import json
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from listenlab import schemas
from listenlab.operators import profiles
from listenlab.plans.labels import play_counts
from listenlab.sources.tables import normalize_plays
from listenlab.streaming import lookups, serving
from tests.support import (
    SMALL_MODEL,
    assert_rows_equal,
    make_df,
    add_play_seq,
    play,
    records,
    table,
    collect_tuples,
    utc,
)


class StreamSource:
    """A Parquet streaming source for an input table that tests can append rows to."""

    def __init__(self, spark, tmp_path, name):
        self.spark = spark
        self.name = name
        self.folder = tmp_path / name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(schemas.TABLES[name]).parquet(
            str(self.folder)
        )

    def send(self, rows):
        df = table(self.spark, self.name, rows).coalesce(2)
        df.write.mode("append").parquet(str(self.folder))


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def history(spark, tmp_path):
    return StreamSource(spark, tmp_path, "play_history")


def crash_and_replay_batch(job):
    """Fail after a micro-batch is written but before Spark commits it, then restart to replay it."""

    def write_then_fail(batch_df, batch_id):
        job.store(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(job, on_batch=write_then_fail).catch_up()
    return job.catch_up()


def send_batches_with_replay(source, job, first_batch, second_batch):
    source.send(first_batch)
    job.catch_up()
    source.send(second_batch)
    return crash_and_replay_batch(job)


def make_history():
    rng = random.Random(5)
    return add_play_seq(
        play(
            rng.choice([*"aaabbcdefg", None]),
            rng.choice(["X", "X", "Y", None]),
            rng.choice(["s:1", "s:2", "s:3", "s:", None]),
            rng.randrange(3),
            rng.choice([utc(2019), utc(2024, 1, 31, 23), utc(2024, 2), None]),
            ms_played=rng.choice([None, 10]),
        )
        for _ in range(300)
    )


HISTORY = make_history()
OUT_OF_ORDER_BATCHES = HISTORY[150:], HISTORY[:150]


def test_lookups_are_enqueued_only_in_the_batch_where_first_seen(
    spark, history, workspace
):
    job = lookups.enqueue_new_lookups(
        normalize_plays(history.stream),
        table(spark, "artist_hits", [{"artist_name": "X"}]),
        table(spark, "audio_features", [{"track_uri": "1"}]),
        table(spark, "audio_analysis", []),
        workspace,
    )
    first_batch = [play("a", "X", "s:1"), play("a", "X", "s:"), play(None, "Z", "s:9")]
    queue_df = send_batches_with_replay(
        history,
        job,
        first_batch,
        [*first_batch, play("b", "Y", "2"), play("b", None, "2")],
    )
    new_lookups = [
        ("artist_search", "Y"),
        ("audio_features", "2"),
        ("audio_analysis", "2"),
    ]
    assert_rows_equal(queue_df, [("audio_analysis", "1"), *new_lookups])
    assert_rows_equal(workspace.read("lookup_queue"), new_lookups)


def test_model_is_retrained_only_on_label_drift_and_served_immediately(
    spark, tmp_path, history, workspace
):
    tracks_df = spark.range(20).selectExpr(
        "string(id) AS uri",
        "'song' AS track",
        "'X' AS artist",
        "array('pop') AS genres",
        "array('US') AS markets",
        "true AS is_hipster",
        "true AS is_new",
        "id / 20 AS energy",
    )
    genres_df = make_df(spark, "artist_name string, genre string", [("X", "pop")])
    audio_df = tracks_df.selectExpr("uri AS track_uri", "energy")
    model_output = workspace.output("model")
    settings = replace(SMALL_MODEL, features=["energy"])
    training_job = serving.retrain_on_label_drift(
        normalize_plays(history.stream),
        genres_df,
        audio_df,
        model_output,
        workspace,
        settings=settings,
    )
    requests = StreamSource(spark, tmp_path, "playlist_requests")
    serving_job = serving.serve_playlist_requests(
        requests.stream, tracks_df, model_output, workspace
    )

    def send_plays_and_get_versions(track_ids):
        history.send(add_play_seq(play(str(n), uri=str(n)) for n in track_ids))
        training_job.catch_up()
        return list(model_output.versions())

    low_energy_ids = list(range(10))
    high_energy_ids = list(range(10, 20))
    assert send_plays_and_get_versions(high_energy_ids * 2) == []
    assert send_plays_and_get_versions(low_energy_ids) == [1]
    requests.send([{"request_id": 1, "num_songs": 3}] * 2)
    serving_job.catch_up()
    assert send_plays_and_get_versions(high_energy_ids) == [1]
    assert send_plays_and_get_versions(low_energy_ids * 5) == [1, 3]
    requests.send([{"request_id": request_id, "num_songs": 3} for request_id in (1, 2)])

    responses = collect_tuples(
        crash_and_replay_batch(serving_job), "request_id", "model_version", "uri"
    )
    assert sorted(
        (request_id, version, int(uri) in high_energy_ids)
        for request_id, version, uri in responses
    ) == ([(1, 1, True)] * 3 + [(2, 3, False)] * 3)
