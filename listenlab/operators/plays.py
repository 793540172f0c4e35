"""Filtering and counting plays, the first step of most jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from listenlab.validation import require_columns

# Deduplication key for plays. Nulls in these columns compare as equal.
PLAY_KEY_COLUMNS = ("listener_id", "ts", "track_name", "artist_name", "uri")


def filter_named_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a track name, which excludes podcasts and malformed records."""
    return plays.filter(col("track_name").isNotNull())


def filter_keyed_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a track name and an artist name, and therefore a ``track_artist`` key."""
    return filter_named_plays(plays).filter(col("artist_name").isNotNull())


def filter_dated_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a timestamp, and therefore a ``year``."""
    return plays.filter(col("ts").isNotNull())


def count_plays(plays: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count plays per group as ``track_listen_count``, to pre-aggregate them before any join."""
    require_columns(plays, by)
    return plays.groupBy(*dict.fromkeys(by)).agg(count("*").alias("track_listen_count"))
