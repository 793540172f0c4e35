"""Streaming jobs for serving playlist requests and retraining the model that scores them.

The two jobs share only the model's output directory. The training job publishes each version
there atomically, and the serving job looks up the latest version at the start of each batch.
"""

import functools
import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit
from pyspark.sql.types import StructType

from listenlab.models import metrics
from listenlab.models.ensemble import Ensemble, SingleClassError
from listenlab.models.settings import DEFAULT_TRAINING, TrainingSettings
from listenlab.models.splitting import (
    filter_test_rows,
    train_test_split,
    filter_train_rows,
)
from listenlab.operators import playlists
from listenlab.operators.enrichment import drop_incomplete_rows, enrich_tracks
from listenlab.session import release_finished_jobs
from listenlab.sources.filesystem import materialize
from listenlab.sources.incremental import AppendTable, KeyedTable
from listenlab.sources.outputs import VersionedOutput, Workspace
from listenlab.streaming.jobs import StreamJob, first_arrivals
from listenlab.streaming.plays import listener_labels

logger = logging.getLogger(__name__)

_PLAYLIST_RESPONSE_SCHEMA = """
    request_id bigint, position int, uri string, track string, artist string, score double,
    model_version int"""


def serve_playlist_requests(
    requests: DataFrame,
    candidates: DataFrame,
    model_output: VersionedOutput,
    workspace: Workspace,
    version_selector: Callable[[], tuple[int, str]] | None = None,
) -> StreamJob:
    """Append a playlist for each new request, using the latest model in ``model_output``.

    Candidates are scored once per model version, not once per batch. Pass ``version_selector``
    to override the model version number and path used for each batch.
    """
    responses = AppendTable(
        workspace.output("playlist_answers"),
        StructType.fromDDL(_PLAYLIST_RESPONSE_SCHEMA),
    )

    @functools.lru_cache(maxsize=1)
    def get_liked_tracks(model_path: str) -> DataFrame:
        scores = Ensemble.load(model_output.spark, model_path).score(candidates)
        return workspace.publish("liked_tracks", playlists.filter_liked(scores))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version, model_path = (version_selector or model_output.latest_version)()
        playlists_df = playlists.build_requested_playlists(
            materialize(batch_df, model_output.spark), get_liked_tracks(model_path)
        )
        responses.write(
            playlists_df.withColumn("model_version", lit(version)), batch_id
        )
        release_finished_jobs(model_output.spark)

    return StreamJob(first_arrivals(requests), responses, process_batch)


def retrain_on_label_drift(
    plays: DataFrame,
    genres: DataFrame,
    profiles: DataFrame,
    model_output: VersionedOutput,
    workspace: Workspace,
    drift_threshold: float = 0.1,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> StreamJob:
    """Update listener labels and publish a new model when drift reaches ``drift_threshold``.

    A model's version is the ID of the batch it was trained at, so the job needs no extra state
    to measure drift. Each model's test set metrics are published as ``model_report``.
    """
    label_job = listener_labels(plays, workspace)
    labels = label_job.table

    def relabel_and_retrain(batch_df: DataFrame, batch_id: int) -> None:
        label_job.store(batch_df, batch_id)
        release_finished_jobs(model_output.spark)
        if (
            model_output.exists()
            and _compute_label_drift(labels, model_output.latest_version()[0])
            < drift_threshold
        ):
            return
        dataset = materialize(
            drop_incomplete_rows(enrich_tracks(labels.read(), genres, profiles))
        )
        dataset = train_test_split(
            dataset, labels.key, settings.train_share, settings.seed
        )
        try:
            model = Ensemble.fit(filter_train_rows(dataset), labels.key, settings)
        except SingleClassError as error:
            logger.warning("no new model after batch %d: %s", batch_id, error)
            return
        confusion = metrics.confusion_counts(
            model.score(filter_test_rows(dataset)), settings.target
        )
        workspace.publish("model_report", metrics.classification_report(confusion))
        with model_output.new_version(batch_id) as model_path:
            model.save(model_output.spark, model_path)

    return replace(label_job, on_batch=relabel_and_retrain)


def _compute_label_drift(labels: KeyedTable, since_batch: int) -> float:
    """Return the fraction of current labels that were added or flipped after ``since_batch``."""
    join_keys = [*labels.key, "popularity"]
    baseline_df = labels.read(before=since_batch + 1).select(
        *join_keys, lit(True).alias("learned")
    )
    is_changed = col("learned").isNull().cast("int")
    return (
        labels.read()
        .join(baseline_df, join_keys, "left")
        .agg(avg(is_changed))
        .first()[0]
        or 0.0
    )
