"""Parse logged music service API responses into the schemas of the tables they update."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from listenlab import schemas
from listenlab.functions.documents import parse_json_strict
from listenlab.functions.evaluation import with_pushdown_barrier

ARTIST_SEARCH = "artist_search"
AUDIO_FEATURES = "audio_features"
AUDIO_ANALYSIS = "audio_analysis"
CATALOG_SEARCH = "catalog_search"

STATUS_OK = 200
STATUS_RATE_LIMITED = 429

ITEM_TYPES = ("track", "album", "artist")

_BODY_SCHEMAS = {
    ARTIST_SEARCH: schemas.ARTIST_SEARCH_BODY,
    AUDIO_FEATURES: schemas.AUDIO_FEATURES_BODY,
    AUDIO_ANALYSIS: schemas.AUDIO_ANALYSIS_BODY,
    CATALOG_SEARCH: schemas.CATALOG_SEARCH_BODY,
}


def parse_responses(
    responses_df: DataFrame, endpoint: str, keep_body: bool = False
) -> DataFrame:
    """Return an endpoint's successful responses, with each body parsed into ``document``.

    ``document`` is null unless the body is one complete JSON object. The raw ``body`` is kept only
    for responses that fail to parse, unless ``keep_body`` is set.
    """
    successful_df = responses_df.filter(
        (col("endpoint") == endpoint) & (col("status") == STATUS_OK)
    )
    document = parse_json_strict("body", _BODY_SCHEMAS[endpoint])
    parsed = successful_df.withColumn("document", with_pushdown_barrier(document))
    if keep_body:
        return parsed
    return parsed.withColumn("body", when(col("document").isNull(), col("body")))


def unparsable_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses whose body failed to parse."""
    unparsable_df = parsed.filter(col("document").isNull())
    return unparsable_df.select(
        "response_id", "endpoint", "lookup_key", "fetched_at", "body"
    )


def extract_artist_versions(parsed: DataFrame) -> DataFrame:
    """Return one row per artist search with a ``hits`` array, including empty arrays."""
    return parsed.select(
        col("lookup_key").alias("artist_name"),
        col("document.artists.items").alias("hits"),
        "fetched_at",
        "response_id",
    ).filter(col("hits").isNotNull())


def explode_artist_hits(searches_df: DataFrame) -> DataFrame:
    """Explode the output of ``extract_artist_versions`` into ``artist_hits`` rows."""
    hits_df = searches_df.select("*", posexplode("hits").alias("hit_rank", "hit"))
    return hits_df.select(
        "artist_name",
        "hit_rank",
        col("hit.name").alias("hit_name"),
        "hit.genres",
        "fetched_at",
    )


def extract_feature_versions(
    parsed: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one ``audio_features`` row per response with a record, including null records."""
    return parsed.filter(size("document.audio_features") > 0).select(
        col("lookup_key").alias("track_uri"),
        get("document.audio_features", 0).alias("audio_features"),
        "fetched_at",
        "response_id",
        *extra_cols,
    )


def extract_analysis_versions(parsed: DataFrame) -> DataFrame:
    """Return one ``audio_analysis`` row per successfully parsed response."""
    return parsed.filter(col("document").isNotNull()).select(
        col("lookup_key").alias("track_uri"), "document.*", "fetched_at", "response_id"
    )


def extract_catalog_versions(parsed: DataFrame) -> DataFrame:
    """Return one ``music_catalog`` row per search result with a URI.

    ``place`` is the item's position in the response.
    """

    def tag_items(item_type: str) -> Column:
        items = coalesce(f"document.{item_type}s.items", array())
        item_type_col = lit(item_type).alias("item_type")
        return transform(items, lambda item: struct(item_type_col, item.alias("item")))

    entries = concat(*map(tag_items, ITEM_TYPES))
    return (
        parsed.select(
            "fetched_at", "response_id", posexplode(entries).alias("place", "entry")
        )
        .select("entry.item_type", "entry.item.*", "fetched_at", "response_id", "place")
        .filter(col("uri").isNotNull())
    )
