"""Incremental merges of new exports and music service API responses into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    make_dt_interval,
    struct,
)

from listenlab.operators.joins import build_key_filter, disable_broadcast
from listenlab.operators.plays import PLAY_KEY_COLUMNS, filter_named_plays
from listenlab.operators.ranking import with_row_number, top_k
from listenlab.sources import responses
from listenlab.sources.filesystem import materialize

# In seconds: the delay for a rate limit without ``retry_after``, and a margin added to every delay.
_DEFAULT_RETRY_AFTER = 1
_RETRY_MARGIN = 1


def history_to_merged_rows(plays: DataFrame) -> DataFrame:
    """Convert the history plays that have a track name to the merged table's schema."""
    return filter_named_plays(plays).select(
        lit("history").alias("origin"),
        col("play_seq").alias("origin_id"),
        lit(0).alias("record_index"),
        *PLAY_KEY_COLUMNS,
    )


def find_new_plays(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first occurrence of each exported play not yet stored, in the merged schema.

    Stored plays are prefiltered to the listeners in the export, provided there are few enough.
    """
    play_key = struct(*PLAY_KEY_COLUMNS).alias("play")
    deduplicated = exported.groupBy(play_key).agg(F.min("play_seq").alias("first"))
    stored_keys = (
        stored.transform(build_key_filter(exported.select("listener_id")))
        .select(play_key)
        .distinct()
    )
    return deduplicated.join(
        disable_broadcast(stored_keys), "play", "left_anti"
    ).select(
        lit("export").alias("origin"),
        col("first.file_id").alias("origin_id"),
        "first.record_index",
        "play.*",
    )


def exclude_stored_plays(merged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of the merged table whose play key is not in ``stored``."""
    play_key = struct(*PLAY_KEY_COLUMNS).alias("play")
    stored_keys = (
        stored.transform(build_key_filter(merged.select("listener_id")))
        .select(play_key)
        .distinct()
    )
    return (
        merged.select("*", play_key).join(stored_keys, "play", "left_anti").drop("play")
    )


def find_new_records(exported: DataFrame, history: DataFrame) -> DataFrame:
    """Return the full exported records for the plays selected by ``find_new_plays``."""
    new_plays = find_new_plays(exported, history_to_merged_rows(history))
    record_keys = new_plays.select(col("origin_id").alias("file_id"), "record_index")
    return exported.join(
        disable_broadcast(record_keys), record_keys.columns, "left_semi"
    )


def assign_play_seq(records: DataFrame, last_seq: int | None) -> DataFrame:
    """Assign consecutive ``play_seq`` values to exported records, starting after ``last_seq``."""
    offset = last_seq or 0
    numbered = with_row_number(records, ["file_id", "record_index"], rank="play_seq")
    return numbered.withColumn("play_seq", col("play_seq") + offset).drop(
        "file_id", "record_index"
    )


def with_arrival_order(merged: DataFrame) -> DataFrame:
    """Add a ``play_seq`` to the merged table that sorts history plays before exported ones."""
    sort_key = struct(
        (col("origin") != "history").alias("added"), "origin_id", "record_index"
    )
    return merged.withColumn("play_seq", sort_key)


def get_latest_versions(versions: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    """Return the most recently fetched version of each key.

    Ties are broken by the highest ``response_id``, then by ``tiebreakers`` in ascending order.
    """
    order = [desc("fetched_at"), desc("response_id"), *tiebreakers]
    return top_k(versions, 1, order, [key]).drop("position")


def get_newer_versions(
    versions: DataFrame, stored: DataFrame, key: str, *tiebreakers: str
) -> DataFrame:
    """Return the latest version of each key if it is newer than every stored row with that key.

    The result is materialized so that the planner knows when it is small and can avoid shuffling
    the stored table.
    """
    latest = get_latest_versions(versions, key, *tiebreakers)
    stored_at = stored.groupBy(key).agg(F.max("fetched_at").alias("stored_at"))
    is_newer = col("stored_at").isNull() | (col("fetched_at") > col("stored_at"))
    return materialize(
        latest.join(stored_at, key, "left").filter(is_newer).drop("stored_at")
    )


def _replace(stored: DataFrame, keys: DataFrame, new_rows: DataFrame) -> DataFrame:
    unchanged = stored.join(keys, keys.columns, "left_anti")
    return unchanged.unionByName(new_rows.select(*stored.columns))


def merge_artist_hits(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed searches into ``artist_hits``. A newer search replaces all of a name's hits."""
    searches = get_newer_versions(
        responses.extract_artist_versions(parsed), stored, "artist_name"
    )
    return _replace(
        stored, searches.select("artist_name"), responses.explode_artist_hits(searches)
    )


def merge_audio_features(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed responses into ``audio_features``."""
    records = get_newer_versions(
        responses.extract_feature_versions(parsed), stored, "track_uri"
    )
    return _replace(stored, records.select("track_uri"), records)


def merge_audio_analysis(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed responses into ``audio_analysis``."""
    analyses = get_newer_versions(
        responses.extract_analysis_versions(parsed), stored, "track_uri"
    )
    return _replace(stored, analyses.select("track_uri"), analyses)


def merge_catalog(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed result pages into ``music_catalog``."""
    items = get_newer_versions(
        responses.extract_catalog_versions(parsed), stored, "uri", "place"
    )
    return _replace(stored, items.select("uri"), items)


def find_rate_limited_lookups(response_log: DataFrame) -> DataFrame:
    """Return the lookups whose latest response was a rate limit, with the retry time ``due_at``."""
    response_columns = ["fetched_at", "response_id", "status", "retry_after"]
    rate_limit_count = count_if(col("status") == responses.STATUS_RATE_LIMITED).alias(
        "limited"
    )
    retry_delay = (
        coalesce("last.retry_after", lit(_DEFAULT_RETRY_AFTER)).cast("long")
        + _RETRY_MARGIN
    )
    due_at = col("last.fetched_at") + make_dt_interval(secs=retry_delay)
    return (
        response_log.select("endpoint", "lookup_key", *response_columns)
        .distinct()
        .groupBy("endpoint", "lookup_key")
        .agg(F.max(struct(*response_columns)).alias("last"), rate_limit_count)
        .filter(col("last.status") == responses.STATUS_RATE_LIMITED)
        .select(
            "endpoint",
            "lookup_key",
            "last.response_id",
            due_at.alias("due_at"),
            "limited",
        )
    )
