"""Periodic refresh of the training table from new export files and logged API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from listenlab.operators import enrichment, popularity
from listenlab.plans import history, lookups
from listenlab.plans.enrichment import TRAINING_COLUMNS
from listenlab.plans.inputs import (
    GROUP_TOP_N,
    LISTENER_KEY,
    LISTENER_TRACK_KEY,
    LOOKUP_TABLES,
    Inputs,
)
from listenlab.plans.progress import Extent, IncrementalUpdate
from listenlab.session import run_concurrently
from listenlab.sources.exports import AUDIO_FILE_PATTERN, URI_FIELD
from listenlab.sources.filesystem import materialize
from listenlab.sources.incremental import KeyedTable
from listenlab.sources.outputs import Workspace


def refresh_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    top_n: int = GROUP_TOP_N,
    pattern: str = AUDIO_FILE_PATTERN,
    uri_field: str = URI_FIELD,
) -> DataFrame:
    """Ingest new export files and logged responses, then update the training table.

    The history and lookup tables are published to the output directory, where the next run
    resumes from them. Only listeners with new plays are re-ranked, and only changed rows are
    written to the keyed table ``live_training_set``. Every step is idempotent.
    """
    workspace = Workspace.open(spark, output_dir)
    inputs = Inputs(spark, data_dir, updates_dir=workspace.root)
    (_, extent), *_ = run_concurrently(
        spark,
        partial(history.take_in_exports, inputs, workspace, pattern, uri_field),
        *(
            partial(lookups.take_in_answers, inputs, workspace, table)
            for table in LOOKUP_TABLES
        ),
    )

    enriched = materialize(
        inputs.enrich(_refresh_labels(inputs, workspace, extent, top_n))
    )
    complete_rows = enrichment.drop_incomplete_rows(enriched).select(*TRAINING_COLUMNS)
    training_table = KeyedTable(
        workspace.output("live_training_set"), complete_rows.schema, LISTENER_TRACK_KEY
    )
    dropped_rows = enriched.filter(enrichment.count_missing_values() > 0)
    run_concurrently(
        spark,
        lambda: workspace.report(
            "failed_lookups", enrichment.find_ids_without_profile(enriched)
        ),
        lambda: workspace.report("dropped_training_rows", dropped_rows),
        lambda: training_table.become(complete_rows),
    )
    return training_table.read()


def _refresh_labels(
    inputs: Inputs, workspace: Workspace, extent: Extent, top_n: int
) -> DataFrame:
    plays = inputs.plays()
    output = workspace.output("training_labels")
    update = IncrementalUpdate.of(
        output, plays, inputs.stamps("play_history"), extent, top_n=top_n
    )
    listener_filter = update.listeners(plays)
    new_labels = popularity.label_plays(listener_filter(plays), top_n, LISTENER_KEY)
    labels_table = KeyedTable(output, new_labels.schema, LISTENER_TRACK_KEY)
    if update.batch not in output.versions():
        update.relabel(labels_table, new_labels, listener_filter)
    return labels_table.read()
