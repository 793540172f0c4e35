"""Resumable end-to-end pipeline from export files to a playlist."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from listenlab.models import metrics
from listenlab.models.ensemble import Ensemble
from listenlab.models.settings import DEFAULT_TRAINING, TrainingSettings
from listenlab.models.splitting import (
    filter_test_rows,
    train_test_split,
    filter_train_rows,
)
from listenlab.operators import (
    enrichment,
    leaderboards,
    playlists,
    popularity,
    profiles,
)
from listenlab.operators.playlists import PlaylistRequest
from listenlab.plans.enrichment import (
    ENRICHED_TRACKS,
    read_enriched_tracks,
    save_enriched_tracks,
)
from listenlab.plans.inputs import EXPORT_SOURCES, LOOKUP_TABLES, OVERALL_TOP_N, Inputs
from listenlab.plans.playlists import DEFAULT_PLAYLIST
from listenlab.session import run_concurrently
from listenlab.sources import filesystem
from listenlab.sources.exports import AUDIO_FILE_PATTERN, URI_FIELD
from listenlab.sources.outputs import Workspace

_MODEL_NAME = "history_model"
_TRACK_KEY = ("track_artist",)


def history_to_playlist(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pattern: str = AUDIO_FILE_PATTERN,
    uri_field: str = URI_FIELD,
    top_n: int = OVERALL_TOP_N,
    settings: TrainingSettings = DEFAULT_TRAINING,
    playlist: PlaylistRequest = DEFAULT_PLAYLIST,
) -> DataFrame:
    """Build labels, features, summaries, a saved model and a playlist from export files.

    Rerunning with the same ``output_dir`` skips completed stages and builds only missing outputs.
    Raises ``ValueError`` if the inputs or settings have changed since the previous run.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    return _PipelineRun(
        inputs, workspace, pattern, uri_field, top_n, settings, playlist
    ).finish()


@dataclass(frozen=True)
class _PipelineRun:
    """A pipeline run. Stages read only published outputs, so resumed and fresh runs behave alike."""

    inputs: Inputs
    workspace: Workspace
    pattern: str
    uri_field: str
    top_n: int
    settings: TrainingSettings
    playlist: PlaylistRequest

    def finish(self) -> DataFrame:
        self._claim_workspace()
        if not self._has(ENRICHED_TRACKS):
            self._label_and_enrich()
        run_concurrently(self.inputs.spark, self._summarize, self._train_and_recommend)
        return self.workspace.read("playlist")

    def _claim_workspace(self) -> None:
        """Record this run's inputs and settings, and raise if the workspace holds a different run."""
        input_fingerprints = self.inputs.stamps(
            *EXPORT_SOURCES, *LOOKUP_TABLES, "music_catalog"
        )
        options = self.pattern, self.uri_field, self.top_n
        run_signature = json.dumps(
            [input_fingerprints, options, asdict(self.settings), asdict(self.playlist)]
        )

        run_metadata = self.workspace.output("run_settings")
        if not run_metadata.exists() and not self._has(ENRICHED_TRACKS):
            run_metadata.add_notes(run=run_signature)
        if run_metadata.notes().get("run") != run_signature:
            raise ValueError(
                f"{self.workspace.root} holds a different run, with other inputs or settings; "
                "use a new output folder"
            )

    def _has(self, name: str) -> bool:
        return self.workspace.output(name).exists()

    def _stage(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        if not self._has(name):
            self.workspace.publish(name, build_df())

    def _label_and_enrich(self) -> None:
        """Write the feature CSV, capping ``top_n`` at half the tracks so both classes remain."""
        plays = self.inputs.exported_plays(self.workspace, self.pattern, self.uri_field)
        track_counts = filesystem.materialize(popularity.count_tracks(plays))
        top_n = min(self.top_n, track_counts.count() // 2)
        source_tables = (*EXPORT_SOURCES, *LOOKUP_TABLES)
        save_enriched_tracks(
            self.inputs, self.workspace, track_counts, top_n, source_tables
        )

    @cached_property
    def _tracks(self) -> DataFrame:
        return enrichment.drop_incomplete_rows(read_enriched_tracks(self.workspace))

    @cached_property
    def _split(self) -> DataFrame:
        return train_test_split(
            self._tracks, _TRACK_KEY, self.settings.train_share, self.settings.seed
        )

    @cached_property
    def _model(self) -> Ensemble:
        return Ensemble.load(
            self.inputs.spark, self.workspace.output(_MODEL_NAME).latest()
        )

    def _summarize(self) -> None:
        tracks = self._tracks
        self._stage(
            "leaderboards",
            lambda: leaderboards.build_leaderboards(tracks, ["artist", "genre"]),
        )
        self._stage("feature_profile", lambda: profiles.describe_features(tracks))
        self._stage(
            "feature_profile_by_popularity",
            lambda: profiles.describe_features(tracks, by=["popularity"]),
        )

    def _train_and_recommend(self) -> None:
        if not self._has(_MODEL_NAME):
            model = Ensemble.fit(
                filter_train_rows(self._split), _TRACK_KEY, self.settings
            )
            with self.workspace.output(_MODEL_NAME).new_version() as version_dir:
                model.save(self.inputs.spark, version_dir)
        self._stage("model_confusion", self._confusion)
        self._stage(
            "model_report",
            lambda: metrics.classification_report(
                self.workspace.read("model_confusion")
            ),
        )
        self._stage("playlist", self._songs)

    def _confusion(self) -> DataFrame:
        scored = self._model.score(filter_test_rows(self._split))
        return metrics.confusion_counts(
            scored, self.settings.target, classes=self._model.classes
        )

    def _songs(self) -> DataFrame:
        scores = self._model.score(
            self.inputs.candidates().filter(self.playlist.admits())
        )
        training_row_count = lit(filter_train_rows(self._split).count()).cast("long")
        songs = playlists.top_liked_tracks(scores, self.playlist.num_songs)
        return songs.withColumn("training_rows", training_row_count)
