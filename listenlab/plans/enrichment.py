"""Jobs that enrich tracks and plays with genre and audio features."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from listenlab import schemas
from listenlab.features import MODEL_FEATURES, PROFILE_FEATURES
from listenlab.operators import enrichment, popularity
from listenlab.operators.plays import filter_named_plays
from listenlab.plans.inputs import (
    GROUP_TOP_N,
    LISTENER_KEY,
    LISTENER_TRACK_KEY,
    OVERALL_TOP_N,
    TRAINING_TABLES,
    Inputs,
)
from listenlab.session import cached
from listenlab.sources.csv_files import read_csv
from listenlab.sources.filesystem import materialize
from listenlab.sources.outputs import Workspace

logger = logging.getLogger(__name__)

ENRICHED_TRACKS = "enriched_tracks"
TRAINING_COLUMNS = (
    *LISTENER_TRACK_KEY,
    "track_uri",
    "genre",
    "track_listen_count",
    "popularity",
    *MODEL_FEATURES,
)


def add_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the artist's primary genre to each played track."""
    inputs = Inputs(spark, data_dir)
    tracks = enrichment.with_genre(
        popularity.count_tracks(inputs.plays()), inputs.genres()
    )
    return tracks.select("track_artist", "artist_name", "track_listen_count", "genre")


def add_audio_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add the 13 audio features to each played track and report unmatched track IDs."""
    inputs = Inputs(spark, data_dir)
    tracks = popularity.count_tracks(inputs.plays()).select("track_artist", "uri")
    enriched = materialize(enrichment.with_audio_features(tracks, inputs.profiles()))
    _report_failed_lookups(Workspace.open(spark, output_dir), enriched)
    return enriched.select("track_artist", "track_uri", *PROFILE_FEATURES)


def export_enriched_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_n: int = OVERALL_TOP_N,
) -> DataFrame:
    """Write the most and least played tracks, with genre and audio features, to the feature CSV."""
    inputs = Inputs(spark, data_dir)
    track_counts = popularity.count_tracks(inputs.plays())
    return save_enriched_tracks(
        inputs, Workspace.open(spark, output_dir), track_counts, top_n
    )


def save_enriched_tracks(
    inputs: Inputs,
    workspace: Workspace,
    track_counts: DataFrame,
    top_n: int,
    source_tables: Sequence[str] = TRAINING_TABLES,
) -> DataFrame:
    """Label and enrich ``track_counts``, publish the result as CSV and read it back."""
    input_fingerprints = inputs.stamps(*source_tables)
    labels = popularity.label_top_and_bottom(track_counts, top_n)
    with cached(inputs.enrich_few(labels, at_most=2 * top_n)) as enriched:
        _report_failed_lookups(workspace, enriched)
        columns = [*popularity.LABEL_COLUMNS, "genre", "track_uri", *PROFILE_FEATURES]
        return workspace.publish_csv(
            ENRICHED_TRACKS, enriched.select(*columns), inputs=input_fingerprints
        )


def read_enriched_tracks(workspace: Workspace) -> DataFrame:
    """Read the latest version of the feature CSV from the workspace."""
    version_dir = workspace.output(ENRICHED_TRACKS).latest()
    return read_csv(workspace.spark, version_dir, schemas.ENRICHED_TRACKS)


def complete_cases(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the feature CSV rows that have no nulls, exporting the CSV first if it is missing.

    Logs a warning if the source tables have changed since the CSV was written.
    """
    workspace = Workspace.open(spark, output_dir)
    output = workspace.output(ENRICHED_TRACKS)
    if not output.exists():
        export_enriched_tracks(spark, data_dir, output_dir=workspace.root)
    elif (saved_fingerprints := output.notes().get("inputs", {})) != Inputs(
        spark, data_dir
    ).stamps(*saved_fingerprints):
        logger.warning(
            "%s is older than its inputs; run export_enriched_tracks again", output.path
        )
    return enrichment.drop_incomplete_rows(read_enriched_tracks(workspace))


def _report_failed_lookups(workspace: Workspace, enriched: DataFrame) -> None:
    workspace.report("failed_lookups", enrichment.find_ids_without_profile(enriched))


def listener_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_n: int = GROUP_TOP_N,
) -> DataFrame:
    """Build the training set from each listener's labelled tracks, dropping rows with nulls."""
    workspace = Workspace.open(spark, output_dir)
    with cached(Inputs(spark, data_dir).enriched_labels(top_n)) as enriched:
        workspace.report(
            "dropped_training_rows",
            enriched.filter(enrichment.count_missing_values() > 0),
        )
        complete_rows = enrichment.drop_incomplete_rows(enriched).select(
            *TRAINING_COLUMNS
        )
        return workspace.publish("training_set", complete_rows)


def enrichment_coverage(
    spark: SparkSession, data_dir: str, *, top_n: int = GROUP_TOP_N
) -> DataFrame:
    """Count each listener's fully enriched labelled tracks and flag whether both classes remain."""
    inputs = Inputs(spark, data_dir)
    coverage = enrichment.compute_coverage(inputs.enriched_labels(top_n), LISTENER_KEY)
    listeners = inputs.plays().select("listener_id").distinct()
    return listeners.join(coverage, "listener_id", "left").fillna(0).fillna(False)


def enrich_plays(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add genre and audio features to plays with a track name; write them partitioned by year."""
    inputs = Inputs(spark, data_dir)
    plays = filter_named_plays(inputs.plays())
    enriched = enrichment.enrich_plays_salted(
        plays, inputs.genres(), inputs.profiles()
    ).select(
        "play_seq",
        "listener_id",
        "year",
        "track_artist",
        "genre",
        "track_uri",
        *PROFILE_FEATURES,
    )
    return Workspace.open(spark, output_dir).publish(
        "enriched_plays", enriched, ["year"]
    )


def audio_profiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten the nested audio data into a table of 13 features per track."""
    profiles = Inputs(spark, data_dir).profiles()
    return Workspace.open(spark, output_dir).publish("audio_profiles", profiles)


def playlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog tracks that a model can score, with their search fields and features."""
    return Inputs(spark, data_dir).candidates()
