"""Enrich tracks and plays with genres and audio features, and report failed lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    size,
    when,
)

from listenlab.features import MODEL_FEATURES, PROFILE_FEATURES
from listenlab.functions.audio import analysis_mean_columns, audio_feature_columns
from listenlab.functions.tracks import primary_artist, track_id
from listenlab.operators.joins import (
    find_hot_keys,
    skew_join,
    disable_broadcast,
    salted_join,
)
from listenlab.operators.plays import filter_keyed_plays, filter_named_plays

ENRICHMENT_COLUMNS = ("genre", *PROFILE_FEATURES)


def get_artist_genres(artist_hits: DataFrame) -> DataFrame:
    """Return the first ``genre`` of the top hit for each searched ``artist_name`` that has one."""
    top_hits = artist_hits.filter(col("hit_rank") == 0)
    genres = top_hits.select("artist_name", get("genres", 0).alias("genre"))
    return genres.filter(col("genre").isNotNull())


def build_audio_profiles(
    audio_features: DataFrame, audio_analysis: DataFrame
) -> DataFrame:
    """Build the 13-feature audio profile of each ``track_uri`` present in both tables.

    The nested analysis is reduced to five values during the scan, before any shuffle.
    """
    features = audio_features.select(
        "track_uri", *audio_feature_columns(audio_features)
    )
    means = audio_analysis.select("track_uri", *analysis_mean_columns())
    return disable_broadcast(features).join(means, "track_uri")


def with_genre(tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """Add the ``genre`` of each row's ``artist_name``, or null if it has none."""
    return skew_join(tracks, genres, ["artist_name"]).select(*tracks.columns, "genre")


def with_track_id(tracks: DataFrame) -> DataFrame:
    """Add ``track_uri``, the bare id parsed from ``uri``, unless the column already exists."""
    if "track_uri" in tracks.columns:
        return tracks
    return tracks.withColumn("track_uri", track_id("uri"))


def with_audio_features(tracks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``track_uri``, the audio features and a ``has_profile`` flag to each row."""
    tracks = with_track_id(tracks)
    feature_cols = [name for name in profiles.columns if name != "track_uri"]
    joined = skew_join(
        tracks, profiles.withColumn("has_profile", lit(True)), ["track_uri"]
    )
    has_profile = col("has_profile").isNotNull().alias("has_profile")
    return joined.select(*tracks.columns, *feature_cols, has_profile)


def enrich_tracks(
    tracks: DataFrame, genres: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add genre and audio features to counted or labelled tracks. No row is lost or duplicated."""
    return with_audio_features(with_genre(tracks, genres), profiles)


def enrich_plays_salted(
    plays: DataFrame, genres: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add genre and audio features to individual plays, salting hot track and artist keys."""
    enriched = plays
    for lookup, join_key in ((genres, "artist_name"), (profiles, "track_uri")):
        enriched = salted_join(
            enriched, lookup, join_key, "play_seq", find_hot_keys(plays, join_key)
        )
    return enriched


def count_missing_values() -> Column:
    """Count the nulls among an enriched row's genre and 13 features."""
    return expr(" + ".join(f"int({name} IS NULL)" for name in ENRICHMENT_COLUMNS))


def drop_incomplete_rows(enriched: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column, including columns that no model uses."""
    return enriched.dropna()


def find_ids_without_profile(enriched: DataFrame) -> DataFrame:
    """Return the distinct track ids for which ``with_audio_features`` found no profile."""
    return enriched.filter(~col("has_profile")).select("track_uri").dropna().distinct()


def get_scorable_tracks(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return catalog tracks with an artist and all model features. ``uri`` is the bare id."""
    tracks = catalog.filter(
        (col("item_type") == "track") & (size("artists") > 0)
    ).select(
        track_id("uri").alias("uri"),
        col("name").alias("track"),
        primary_artist("artists").alias("artist"),
        "genres",
        "markets",
        "is_hipster",
        "is_new",
    )
    features = profiles.select(col("track_uri").alias("uri"), *MODEL_FEATURES)
    return disable_broadcast(tracks).join(features.dropna(), "uri")


def _count_plays_and_listeners(plays: DataFrame, key: str) -> DataFrame:
    return plays.groupBy(key).agg(
        count("*").alias("plays"), count_distinct("listener_id").alias("listeners")
    )


def get_artist_lookup_status(plays: DataFrame, artist_hits: DataFrame) -> DataFrame:
    """Return each played artist's play and listener counts and lookup status.

    The status is ``found``, ``no_genre`` or ``unsearched``.
    """
    primary_genre = F.max(when(col("hit_rank") == 0, get("genres", 0)))
    searched = artist_hits.groupBy("artist_name").agg(
        primary_genre.alias("genre"),
        when(primary_genre.isNull(), "no_genre").otherwise("found").alias("status"),
    )
    artist_counts = _count_plays_and_listeners(filter_keyed_plays(plays), "artist_name")
    return artist_counts.join(searched, "artist_name", "left").fillna(
        {"status": "unsearched"}
    )


def find_missing_audio(
    plays: DataFrame, audio_features: DataFrame, audio_analysis: DataFrame
) -> DataFrame:
    """Return play and listener counts for ids missing ``features``, ``analysis`` or ``both``."""
    tracks = _count_plays_and_listeners(
        filter_named_plays(plays).filter(col("uri").isNotNull()), "track_uri"
    )
    for lookup, flag_col in (
        (audio_features, "has_features"),
        (audio_analysis, "has_analysis"),
    ):
        tracks = tracks.join(
            lookup.select("track_uri", lit(True).alias(flag_col)), "track_uri", "left"
        )
    no_features = col("has_features").isNull()
    no_analysis = col("has_analysis").isNull()
    missing = (
        when(~no_analysis, "features").when(~no_features, "analysis").otherwise("both")
    )
    incomplete = tracks.filter(no_features | no_analysis)
    return incomplete.select(
        "track_uri", missing.alias("missing"), "plays", "listeners"
    )


def compute_coverage(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the labelled tracks per group with a genre, an audio profile and no missing values."""
    complete_label = when(count_missing_values() == 0, col("popularity"))
    top_count = count_if(complete_label == 1)
    bottom_count = count_if(complete_label == 0)
    return enriched.groupBy(*by).agg(
        count("*").alias("labelled"),
        count("genre").alias("with_genre"),
        count_if("has_profile").alias("with_profile"),
        top_count.alias("complete_top"),
        bottom_count.alias("complete_bottom"),
        ((top_count > 0) & (bottom_count > 0)).alias("trainable"),
    )


def backfill_tracks(
    enriched: DataFrame, genres: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Enrich the incomplete rows again, and count their missing values before and after."""
    incomplete = enriched.withColumn("missing_before", count_missing_values()).filter(
        "missing_before > 0"
    )
    backfilled = enrich_tracks(
        incomplete.drop(*ENRICHMENT_COLUMNS, "has_profile"), genres, profiles
    )
    return backfilled.withColumn("missing_after", count_missing_values())
