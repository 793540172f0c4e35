"""Jobs that upsert API responses into the lookup tables and list pending lookups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from listenlab.functions.audio import analysis_mean_columns, audio_feature_columns
from listenlab.operators import artist_matching, enrichment, merging, popularity
from listenlab.operators.joins import build_key_filter
from listenlab.plans.inputs import LOOKUP_TABLES, TRAINING_TABLES, Inputs
from listenlab.plans.progress import IncrementalUpdate
from listenlab.session import cached, run_concurrently
from listenlab.sources import responses
from listenlab.sources.filesystem import materialize
from listenlab.sources.incremental import KeyedTable
from listenlab.sources.outputs import Workspace
from listenlab.sources.tables import normalize_plays

# Maps each lookup table to its source endpoint and merge function.
_UPSERT_SPECS = {
    "artist_hits": (responses.ARTIST_SEARCH, merging.merge_artist_hits),
    "audio_features": (responses.AUDIO_FEATURES, merging.merge_audio_features),
    "audio_analysis": (responses.AUDIO_ANALYSIS, merging.merge_audio_analysis),
    "music_catalog": (responses.CATALOG_SEARCH, merging.merge_catalog),
}


def _merge_responses(inputs: Inputs, workspace: Workspace, table: str) -> DataFrame:
    """Merge logged responses into a lookup table, quarantining any that fail to parse."""
    endpoint, merge_fn = _UPSERT_SPECS[table]
    with cached(
        responses.parse_responses(inputs.read("lookup_responses"), endpoint)
    ) as parsed:
        workspace.report(
            f"unparsable_{endpoint}", responses.unparsable_responses(parsed)
        )
        return merge_fn(inputs.read(table), parsed)


def take_in_answers(inputs: Inputs, workspace: Workspace, table: str) -> DataFrame:
    """Merge logged responses into a lookup table and publish the result."""
    return workspace.publish(table, _merge_responses(inputs, workspace, table))


def _upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    return take_in_answers(
        Inputs(spark, data_dir), Workspace.open(spark, output_dir), table
    )


def upsert_artist_hits(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse logged artist searches into ranked hits and upsert them into the artist table."""
    return _upsert(spark, data_dir, output_dir, "artist_hits")


def upsert_audio_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each track's latest logged feature record into the feature table."""
    merged = _upsert(spark, data_dir, output_dir, "audio_features")
    return merged.select("track_uri", *audio_feature_columns(merged), "fetched_at")


def upsert_audio_analysis(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each track's latest logged analysis into the analysis table and return a summary."""
    merged = _upsert(spark, data_dir, output_dir, "audio_analysis")
    interval_types = ("bar", "tatum", "segment")
    count_columns = [
        array_size(f"{interval}s").alias(f"{interval}_count")
        for interval in interval_types
    ]
    return merged.select(
        "track_uri", *count_columns, *analysis_mean_columns(), "fetched_at"
    )


def upsert_catalog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the tracks, albums and artists from logged search result pages into the catalog."""
    merged = _upsert(spark, data_dir, output_dir, "music_catalog")
    with_artist_names = merged.withColumn("artists", col("artists.name"))
    return with_artist_names.withColumnRenamed("artists", "artist_names")


def backfill_enriched_tracks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing genres and features of played tracks from newly logged responses.

    The first run writes the enriched tracks as batch 0 of the ``played_tracks`` table. Each input
    change appends a batch with the backfilled rows and any tracks played for the first time.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)

    def get_distinct_tracks(plays_df: DataFrame) -> DataFrame:
        return popularity.count_tracks(plays_df).drop("track_listen_count", "first_seq")

    plays = inputs.plays()
    key_columns = ["track_artist"]
    initial_tracks = inputs.enrich(get_distinct_tracks(plays))
    tracks_table = KeyedTable(
        workspace.output("played_tracks"), initial_tracks.schema, key_columns
    )
    if not tracks_table.output.exists():
        tracks_table.write(
            initial_tracks,
            0,
            **IncrementalUpdate.of(tracks_table.output, plays, {}).notes,
        )
    update = IncrementalUpdate.of(
        tracks_table.output, plays, inputs.stamps(*TRAINING_TABLES, "lookup_responses")
    )
    stored_tracks = tracks_table.read(before=update.batch)
    recent_tracks = get_distinct_tracks(
        plays if update.is_new is None else plays.filter(update.is_new)
    )
    new_tracks = materialize(
        recent_tracks.join(stored_tracks, key_columns, "left_anti")
    )
    new_tracks = materialize(inputs.enrich_few(new_tracks, new_tracks.count()))

    merge_tasks = (
        partial(_merge_responses, inputs, workspace, table) for table in LOOKUP_TABLES
    )
    artist_hits, *audio_tables = run_concurrently(spark, *merge_tasks)
    incomplete = materialize(
        stored_tracks.unionByName(new_tracks).filter(
            enrichment.count_missing_values() > 0
        )
    )
    profiles = enrichment.build_audio_profiles(
        *map(build_key_filter(incomplete.select("track_uri")), audio_tables)
    )
    backfilled = enrichment.backfill_tracks(
        incomplete, enrichment.get_artist_genres(artist_hits), profiles
    )
    backfilled = materialize(backfilled)
    complete_new_tracks = new_tracks.filter(enrichment.count_missing_values() == 0)
    tracks_table.write(
        backfilled.unionByName(complete_new_tracks, allowMissingColumns=True),
        update.batch,
        **update.notes,
    )
    return backfilled.select(
        "track_artist",
        "track_uri",
        "missing_before",
        "missing_after",
        *enrichment.ENRICHMENT_COLUMNS,
    )


def lookup_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending rate-limited lookups with their earliest retry time."""
    return merging.find_rate_limited_lookups(
        Inputs(spark, data_dir).read("lookup_responses")
    )


def artist_lookup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct played artists with their genre lookup status."""
    inputs = Inputs(spark, data_dir)
    return enrichment.get_artist_lookup_status(
        inputs.plays(), inputs.read("artist_hits")
    )


def failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played track IDs that cannot be enriched, with the number of affected plays."""
    inputs = Inputs(spark, data_dir)
    audio_tables = inputs.read("audio_features"), inputs.read("audio_analysis")
    return enrichment.find_missing_audio(inputs.plays(), *audio_tables)


def match_artists_loosely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres by fuzzy matching for played artists with no exact match among searched names."""
    inputs = Inputs(spark, data_dir)
    return artist_matching.match_unsearched_artists(
        inputs.plays(), inputs.read("artist_hits")
    )


def match_imported_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match manually entered artist names in imported plays to known artists and their genres."""
    inputs = Inputs(spark, data_dir)
    imported_plays = inputs.read("imported_plays").withColumn(
        "uri", lit(None).cast("string")
    )
    return artist_matching.match_unsearched_artists(
        normalize_plays(imported_plays), inputs.read("artist_hits")
    )
