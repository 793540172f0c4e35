"""Jobs that assign and analyze popularity labels (1 for most played, 0 for least played)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listenlab.operators import identity, merging, popularity
from listenlab.operators.plays import filter_dated_plays, filter_named_plays
from listenlab.plans.inputs import (
    EXPORT_SOURCES,
    GROUP_TOP_N,
    LISTENER_KEY,
    LISTENER_TRACK_KEY,
    LISTENER_YEAR_KEY,
    OVERALL_TOP_N,
    Inputs,
)
from listenlab.plans.progress import IncrementalUpdate
from listenlab.sources.exports import URI_FIELD
from listenlab.sources.filesystem import materialize
from listenlab.sources.incremental import KeyedTable
from listenlab.sources.outputs import Workspace
from listenlab.sources.tables import normalize_plays


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per track, keeping the names and URI from its first play."""
    return popularity.count_tracks(Inputs(spark, data_dir).plays())


def label_popularity(
    spark: SparkSession, data_dir: str, *, top_n: int = OVERALL_TOP_N
) -> DataFrame:
    """Label the most and least played tracks across all listeners."""
    return popularity.label_plays(Inputs(spark, data_dir).plays(), top_n)


def label_popularity_by_listener(
    spark: SparkSession, data_dir: str, *, top_n: int = GROUP_TOP_N
) -> DataFrame:
    """Label each listener's most and least played tracks."""
    return popularity.label_plays(Inputs(spark, data_dir).plays(), top_n, LISTENER_KEY)


def label_popularity_by_year(
    spark: SparkSession, data_dir: str, *, top_n: int = GROUP_TOP_N
) -> DataFrame:
    """Label the most and least played tracks per listener and year, across all files."""
    plays = filter_dated_plays(Inputs(spark, data_dir).plays())
    return popularity.label_plays(plays, top_n, LISTENER_YEAR_KEY)


def label_exports_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_n: int = GROUP_TOP_N,
    uri_field: str = URI_FIELD,
) -> DataFrame:
    """Read the raw exports and label the most and least played tracks per file and year."""
    workspace = Workspace.open(spark, output_dir)
    plays = Inputs(spark, data_dir).exported_plays(workspace, uri_field=uri_field)
    return popularity.label_plays(filter_dated_plays(plays), top_n, ["file_id", "year"])


def refresh_listener_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_n: int = GROUP_TOP_N,
    uri_field: str = URI_FIELD,
) -> DataFrame:
    """Incrementally update per-listener labels from delivered files and return the changes.

    The first run writes the play history's labels as batch 0 of the ``refreshed_labels`` table.
    Each delivery appends a batch that re-ranks only the listeners with new plays.
    Delivered plays are staged in ``unmerged_plays`` until they appear in the history.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    history = inputs.plays()
    initial_labels = popularity.label_plays(history, top_n, LISTENER_KEY)
    labels_table = KeyedTable(
        workspace.output("refreshed_labels"), initial_labels.schema, LISTENER_TRACK_KEY
    )
    if not labels_table.output.exists():
        labels_table.write(
            initial_labels,
            0,
            **IncrementalUpdate.of(labels_table.output, history, {}, top_n=top_n).notes,
        )
    fingerprints = inputs.stamps("play_history", *EXPORT_SOURCES)
    update = IncrementalUpdate.of(
        labels_table.output, history, fingerprints, top_n=top_n
    )

    stored_plays = merging.history_to_merged_rows(history)
    staging_output = workspace.output("unmerged_plays")
    staged_plays = stored_plays.limit(0)
    if path := staging_output.versions().get(update.batch - 1):
        staged_plays = materialize(
            merging.exclude_stored_plays(spark.read.parquet(path), stored_plays)
        )
    delivered_plays = inputs.delivered_plays(workspace, uri_field)
    new_plays = materialize(
        merging.find_new_plays(delivered_plays, stored_plays.unionByName(staged_plays))
    )
    with staging_output.new_version(update.batch) as path:
        staged_plays.unionByName(new_plays).write.parquet(path)

    listener_filter = update.listeners(history, new_plays)
    plays = listener_filter(stored_plays.unionByName(staged_plays)).unionByName(
        new_plays
    )
    new_labels = popularity.label_plays(
        normalize_plays(merging.with_arrival_order(plays)), top_n, LISTENER_KEY
    )
    changes = update.relabel(labels_table, new_labels, listener_filter)
    return changes.select(
        *LISTENER_TRACK_KEY,
        "change",
        col("old.track_listen_count").alias("old_count"),
        col("old.popularity").alias("old_popularity"),
        col("new.track_listen_count").alias("new_count"),
        col("new.popularity").alias("new_popularity"),
    )


def listen_count_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the track's total play count to each play."""
    plays_with_count = popularity.with_listen_count(
        filter_named_plays(Inputs(spark, data_dir).plays())
    )
    return plays_with_count.select(
        "play_seq", "listener_id", "track_artist", "track_listen_count"
    )


def label_changes_by_year(
    spark: SparkSession, data_dir: str, *, top_n: int = GROUP_TOP_N
) -> DataFrame:
    """Count year-over-year label transitions to measure label stability."""
    return popularity.count_yearly_transitions(Inputs(spark, data_dir).plays(), top_n)


def label_agreement(
    spark: SparkSession, data_dir: str, *, top_n: int = GROUP_TOP_N
) -> DataFrame:
    """Compute per-track label agreement to find conflicting labels that no global model can fit."""
    return popularity.compute_label_agreement(Inputs(spark, data_dir).plays(), top_n)


def track_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed and reissued tracks into songs, with their combined play counts."""
    return identity.resolve_song_groups(Inputs(spark, data_dir).plays())
