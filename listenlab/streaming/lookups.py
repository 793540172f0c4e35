"""Streaming jobs that enqueue music service lookups and merge the responses."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, nullif, struct

from listenlab.features import ANALYSIS_MEANS, TRACK_AUDIO_FEATURES
from listenlab.functions.audio import analysis_mean_columns, audio_feature_columns
from listenlab.operators.joins import build_key_filter
from listenlab.operators.plays import filter_named_plays
from listenlab.session import cached
from listenlab.sources import responses
from listenlab.sources.filesystem import materialize
from listenlab.sources.incremental import AppendTable, KeyedTable
from listenlab.sources.outputs import Workspace
from listenlab.streaming.jobs import StreamJob, first_arrivals

# Sentinel response ID for stored rows, so they take precedence over responses on a timestamp tie.
_STORED_ROW_RANK = 2**63 - 1


def enqueue_new_lookups(
    plays_df: DataFrame,
    artist_hits_df: DataFrame,
    audio_features_df: DataFrame,
    audio_analysis_df: DataFrame,
    workspace: Workspace,
) -> StreamJob:
    """Enqueue each played artist and track ID missing from its lookup table, once per endpoint."""
    track_id = nullif(col("track_uri"), lit(""))
    endpoints = {
        responses.ARTIST_SEARCH: (
            col("artist_name"),
            artist_hits_df.select("artist_name"),
        ),
        responses.AUDIO_FEATURES: (track_id, audio_features_df.select("track_uri")),
        responses.AUDIO_ANALYSIS: (track_id, audio_analysis_df.select("track_uri")),
    }
    lookup_structs = [
        struct(lit(endpoint).alias("endpoint"), key.alias("lookup_key"))
        for endpoint, (key, _) in endpoints.items()
    ]
    lookups_df = first_arrivals(
        filter_named_plays(plays_df).select(inline(array(*lookup_structs))).dropna()
    )
    queue = AppendTable(workspace.output("lookup_queue"), lookups_df.schema)

    def enqueue_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, workspace.spark)
        key_filter = build_key_filter(batch_df.select("lookup_key"))
        existing_key_dfs = (
            key_filter(keys_df.toDF("lookup_key")).withColumn("endpoint", lit(endpoint))
            for endpoint, (_, keys_df) in endpoints.items()
        )
        queue.write(
            batch_df.join(
                reduce(DataFrame.union, existing_key_dfs), batch_df.columns, "left_anti"
            ),
            batch_id,
        )

    return StreamJob(lookups_df, queue, enqueue_batch)


def _to_profile_parts(features_df: DataFrame, analysis_df: DataFrame) -> DataFrame:
    """Union feature and analysis versions as structs that sort from oldest to newest."""

    def to_version_struct(value_cols: list[Column]) -> Column:
        return struct("fetched_at", "response_id", *value_cols)

    feature_parts_df = features_df.select(
        "track_uri",
        to_version_struct(audio_feature_columns(features_df)).alias("features"),
    )
    analysis_parts_df = analysis_df.select(
        "track_uri", to_version_struct(analysis_mean_columns()).alias("analysis")
    )
    return feature_parts_df.unionByName(analysis_parts_df, allowMissingColumns=True)


def _latest_part_aggregates() -> list[Column]:
    return [F.max(part).alias(part) for part in ("features", "analysis")]


def _flatten_complete_profiles(parts_df: DataFrame) -> DataFrame:
    return parts_df.dropna(subset=["features", "analysis"]).select(
        "track_uri",
        *(f"features.{name}" for name in TRACK_AUDIO_FEATURES),
        *(f"analysis.{name}" for name in ANALYSIS_MEANS),
        col("features.fetched_at").alias("features_at"),
        col("analysis.fetched_at").alias("analysis_at"),
    )


def upsert_audio_profiles(
    responses_df: DataFrame,
    audio_features_df: DataFrame,
    audio_analysis_df: DataFrame,
    workspace: Workspace,
) -> StreamJob:
    """Upsert flattened audio profiles from a response stream, seeded from the two stored tables.

    Each track's latest features and latest analysis are kept in a separate state table, so either
    part can arrive arbitrarily late. On the first run the stored tables are written as batch 0,
    and the stream's micro-batches are numbered from 1.
    """
    sentinel_id = lit(_STORED_ROW_RANK).alias("response_id")
    initial_df = _to_profile_parts(
        audio_features_df.select("*", sentinel_id),
        audio_analysis_df.select("*", sentinel_id),
    )
    initial_df = initial_df.groupBy("track_uri").agg(*_latest_part_aggregates())

    def parse_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            responses.parse_responses(batch_df, responses.AUDIO_FEATURES),
            responses.parse_responses(batch_df, responses.AUDIO_ANALYSIS),
        )

    key_cols = ["track_uri"]
    parts_table = KeyedTable(
        workspace.output("audio_halves"), initial_df.schema, key_cols
    )
    profile_schema = _flatten_complete_profiles(initial_df).schema
    profiles_table = KeyedTable(
        workspace.output("live_audio_profiles"), profile_schema, key_cols
    )
    reject_schema = responses.unparsable_responses(parse_batch(responses_df)[0]).schema
    rejects_table = AppendTable(workspace.output("rejected_responses"), reject_schema)
    if not profiles_table.output.exists():
        parts_table.write(initial_df, 0)
        profiles_table.write(_flatten_complete_profiles(parts_table.read()), 0)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df, analysis_df = parse_batch(batch_df)
        with cached(features_df), cached(analysis_df):
            unparsable_dfs = map(
                responses.unparsable_responses, (features_df, analysis_df)
            )
            rejects_table.write(reduce(DataFrame.union, unparsable_dfs), batch_id)
            updates_df = _to_profile_parts(
                responses.extract_feature_versions(features_df),
                responses.extract_analysis_versions(analysis_df),
            )
            existing_df = parts_table.read(
                before=batch_id + 1,
                narrow=build_key_filter(updates_df.select(*key_cols)),
            )
            merged_df = (
                updates_df.unionByName(existing_df)
                .groupBy(*key_cols)
                .agg(*_latest_part_aggregates())
            )
            with cached(merged_df):
                parts_table.write(merged_df, batch_id + 1)
                profiles_table.write(
                    _flatten_complete_profiles(merged_df), batch_id + 1
                )

    return StreamJob(responses_df, profiles_table, upsert_batch)
