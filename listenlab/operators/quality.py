"""Data quality metrics for delivered export files and the loaded play history."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    sha2,
    transform,
    when,
)

from listenlab.functions.dates import parse_export_timestamp
from listenlab.operators.joins import with_group_totals
from listenlab.operators.plays import (
    PLAY_KEY_COLUMNS,
    filter_dated_plays,
    filter_named_plays,
)
from listenlab.session import get_parallelism
from listenlab.sources.filesystem import materialize

_FILE_KEY_COLUMNS = ["listener_id", "source_file"]
_MAX_BLOCKS = 4_096


def audit_files(parsed: DataFrame, skipped: DataFrame) -> DataFrame:
    """Return each file's ``status``, with total and invalid record counts for readable files.

    The status is ``skipped``, ``unreadable``, ``resent`` (the listener already sent the same
    content) or ``ok``. Records are counted within the file's row, so only the counts and a content
    digest are shuffled.
    """

    def count_elements(values: Column | str) -> Column:
        return array_size(values).cast("long")

    def count_nulls(values: str) -> Column:
        return count_elements(F.filter(values, lambda value: value.isNull()))

    named_records = F.filter(
        "records", lambda record: record["master_metadata_track_name"].isNotNull()
    )
    summaries = (
        parsed.withColumn("named", named_records)
        .withColumn("times", transform("named.ts", parse_export_timestamp))
        .select(
            "file_id",
            "listener_id",
            sha2("content", 256).alias("digest"),
            count_elements("records").alias("records"),
            (count_elements("records") - count_elements("named")).alias("unnamed"),
            count_nulls("named.master_metadata_album_artist_name").alias("no_artist"),
            count_nulls("times").alias("bad_ts"),
            array_min("times").alias("first_ts"),
            array_max("times").alias("last_ts"),
        )
    )
    first_file_id = F.min("file_id").alias("first")
    with_first_id = with_group_totals(
        materialize(summaries), [first_file_id], ["listener_id", "digest"]
    )
    status = (
        when(col("records").isNull(), "unreadable")
        .when(col("file_id") > col("totals.first"), "resent")
        .otherwise("ok")
    )
    metric_cols = ["records", "unnamed", "no_artist", "bad_ts", "first_ts", "last_ts"]
    return with_first_id.select(
        "file_id", "listener_id", status.alias("status"), *metric_cols
    ).unionByName(
        skipped.select("file_id", "listener_id", lit("skipped").alias("status")),
        allowMissingColumns=True,
    )


def count_history_issues(plays: DataFrame) -> DataFrame:
    """Count incomplete, duplicate and late-arriving plays per listener and source file."""
    is_named = col("track_name").isNotNull()
    null_counts = plays.groupBy(*_FILE_KEY_COLUMNS).agg(
        count("*").alias("plays"),
        count_if(~is_named).alias("unnamed"),
        count_if(is_named & col("artist_name").isNull()).alias("no_artist"),
        count_if(is_named & col("uri").isNull()).alias("no_uri"),
        count_if(is_named & col("ts").isNull()).alias("no_ts"),
    )
    unique_counts = (
        filter_named_plays(plays)
        .groupBy(*PLAY_KEY_COLUMNS)
        .agg(min_by("source_file", "play_seq").alias("source_file"))
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(count("*").alias("originals"))
    )
    late_counts = (
        find_late_plays(filter_named_plays(plays))
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(count("*").alias("late"))
    )

    joined = null_counts.join(unique_counts, _FILE_KEY_COLUMNS, "left").join(
        late_counts, _FILE_KEY_COLUMNS, "left"
    )
    duplicate_count = col("plays") - col("unnamed") - col("originals")
    return joined.fillna(0).select(
        *null_counts.columns, duplicate_count.alias("repeats"), "late"
    )


def find_late_plays(plays: DataFrame) -> DataFrame:
    """Return plays that arrived after a play by the same listener with a later timestamp.

    A single running maximum per listener would send all plays of a large shared account to one
    task. To avoid this skew, ``play_seq`` is split into blocks at its quantiles. Each play is
    compared with the maximum of the preceding blocks and the running maximum within its block.
    """
    num_blocks = min(get_parallelism(plays.sparkSession), _MAX_BLOCKS)
    probabilities = [i / num_blocks for i in range(num_blocks)]
    quantiles = plays.approxQuantile(
        "play_seq", probabilities, relativeError=0.25 / num_blocks
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="play_seq", outputCol="_block")
    bucketed = bucketizer.transform(filter_dated_plays(plays)).withColumn(
        "_block", col("_block").cast("int")
    )

    block_keys = ["listener_id", "_block"]
    listener_window = Window.partitionBy("listener_id").orderBy("_block")
    preceding_blocks = listener_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_max = bucketed.groupBy(*block_keys).agg(
        F.max(F.max("ts")).over(preceding_blocks).alias("_latest")
    )
    running_max = F.max("ts").over(Window.partitionBy(*block_keys).orderBy("play_seq"))
    with_max_ts = bucketed.join(preceding_max, block_keys).withColumn(
        "_latest", greatest("_latest", running_max)
    )
    return with_max_ts.filter(col("ts") < col("_latest")).select(*plays.columns)
