"""Batch catalog search: match counts, pagination and random sampling.

A *search* is a scope, as defined in ``listenlab.operators.scopes``, plus a wildcard. Its hits are
the items that match both, ordered by URI. A search shared by several requests is evaluated once.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    split,
    when,
)

from listenlab.functions.randomness import DEFAULT_SEED, random_below
from listenlab.functions.tracks import distinct_non_null, primary_artist, track_id
from listenlab.functions.wildcards import (
    NO_WILDCARD,
    WILDCARDS,
    fold_ascii_case,
    match_wildcards,
    encode_wildcard,
    decode_wildcard,
)
from listenlab.operators.joins import skew_join, disable_broadcast, repartition_by_key
from listenlab.operators.ranking import top_k, top_k_by_group_depth
from listenlab.operators.scopes import match_scopes, get_scope_columns, with_scope_id
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_at_least

# Hit offsets are 0-based. These are the default and the upper limit for offset_max.
DEFAULT_MAX_OFFSET = 20
MAX_OFFSET = 1_000
PAGE_SIZE = 10

_SEARCH_KEY_COLUMNS = ["scope_id", "wildcard"]

# The catalog is scanned in ID ranges that start at about this many items and grow geometrically.
_INITIAL_RANGE_SIZE = 4_000
_RANGE_GROWTH = 8
_RANGE_SAMPLE_SIZE = 200


def _with_wildcard_matches(catalog: DataFrame) -> DataFrame:
    """Add ``passes``, an array with one match flag per wildcard, and repartition by URI."""
    case_folded = catalog.withColumn("_folded", fold_ascii_case("name"))
    return repartition_by_key(
        case_folded.withColumn("passes", match_wildcards("_folded")), "uri"
    )


def _find_all_hits(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the ``uri`` of every hit for each search."""
    requested_wildcards = collect_set("wildcard").alias("asked")
    scopes = searches.groupBy(*get_scope_columns(searches)).agg(requested_wildcards)
    return (
        match_scopes(_with_wildcard_matches(catalog), scopes)
        .withColumn("wildcard", explode("asked"))
        .filter(get("passes", "wildcard"))
        .select(*_SEARCH_KEY_COLUMNS, "uri")
    )


def _iter_id_ranges(
    catalog: DataFrame, first_range: int
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield ``(items, is_last)`` for ascending catalog ID ranges of increasing size."""
    item_id = track_id("uri")
    remaining = catalog
    size = first_range
    total = catalog.count()
    while size * _RANGE_GROWTH < 2 * total:
        sample = remaining.select(item_id.alias("id")).sample(
            min(1.0, _RANGE_SAMPLE_SIZE / size), seed=0
        )
        last_id = (
            sample.orderBy("id")
            .limit(min(size, _RANGE_SAMPLE_SIZE))
            .agg(F.max("id"))
            .first()[0]
        )
        if last_id is None:
            break
        yield remaining.filter(item_id <= last_id), False
        remaining = catalog.filter(item_id > last_id)
        size = size * _RANGE_GROWTH
    yield remaining, True


def find_first_hits(
    catalog: DataFrame, searches: DataFrame, first_range: int = _INITIAL_RANGE_SIZE
) -> DataFrame:
    """Return the first ``depth`` hits of each search by ``uri``, with a 0-based ``hit_offset``.

    Broad searches have the most hits but reach their depth earliest. A large catalog is therefore
    scanned range by range, and each range is joined only to the searches that still need hits.
    Within an item type, ID order equals URI order, so the result is the same as ranking all hits.
    """
    pending = materialize(
        searches.groupBy(*get_scope_columns(searches), "wildcard").agg(
            F.max("depth").alias("depth"), lit(0).alias("found")
        )
    )
    batches = []
    remaining_depth = col("depth") - col("found")
    for items, is_last in _iter_id_ranges(catalog, first_range):
        hits = (
            top_k_by_group_depth(
                pending,
                remaining_depth,
                partial(_find_all_hits, items),
                ["uri"],
                _SEARCH_KEY_COLUMNS,
            )
            .join(disable_broadcast(pending), _SEARCH_KEY_COLUMNS)
            .withColumn("hit_offset", col("found") + col("position") - 1)
            .filter(col("hit_offset") < col("depth"))
            .select(*_SEARCH_KEY_COLUMNS, "hit_offset", "uri")
        )
        if is_last or pending.isEmpty():
            batches.append(hits)
            break
        batches.append(materialize(hits))
        progress = (
            batches[-1]
            .groupBy(*_SEARCH_KEY_COLUMNS)
            .agg((F.max("hit_offset") + 1).alias("reached"))
        )
        updated = pending.join(disable_broadcast(progress), _SEARCH_KEY_COLUMNS, "left")
        updated = updated.withColumn("found", coalesce("reached", "found")).drop(
            "reached"
        )
        pending = materialize(updated.filter(col("found") < col("depth")))
    return reduce(DataFrame.unionByName, batches)


def _join_catalog_items(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    items = catalog.select("uri", "name", primary_artist("artists").alias("artist"))
    return skew_join(hits, items, ["uri"])


def _parse_item_types() -> Column:
    return split(coalesce("item_types", lit("track")), ",")


def _explode_item_types(requests: DataFrame) -> DataFrame:
    exploded = requests.withColumn(
        "item_type", explode(array_distinct(_parse_item_types()))
    )
    return with_scope_id(exploded).withColumn(
        "wildcard", encode_wildcard(col("wildcard"))
    )


def validate_offsets(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill in default offsets and return ``(valid, invalid)``. Invalid rows get a ``reason``."""
    offset_min = col("offset_min")
    offset_max = col("offset_max")
    reason = (
        when(offset_min < 0, "offset_min is negative")
        .when(offset_max > MAX_OFFSET, f"offset_max is above {MAX_OFFSET}")
        .when(offset_min > offset_max, "offset_min is above offset_max")
    )
    filled = requests.fillna({"offset_min": 0, "offset_max": DEFAULT_MAX_OFFSET})
    invalid = filled.filter(reason.isNotNull()).withColumn("reason", reason)
    return filled.filter(reason.isNull()), invalid


def count_matches(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count catalog ``matches`` per request and item type.

    All wildcards of a scope are counted in one aggregation, which avoids exploding a row per hit.
    """
    searches = _explode_item_types(requests)
    scopes = searches.select(*get_scope_columns(searches)).distinct()
    count_exprs = ", ".join(
        f"count_if(passes[{code}])" for code in range(NO_WILDCARD + 1)
    )
    counts = (
        match_scopes(_with_wildcard_matches(catalog), scopes)
        .groupBy("scope_id")
        .agg(expr(f"array({count_exprs})").alias("counts"))
    )
    matches = coalesce(get("counts", "wildcard"), lit(0)).alias("matches")
    return skew_join(searches, counts, ["scope_id"]).select(
        "request_id", "item_type", matches
    )


def get_result_pages(
    requests: DataFrame, catalog: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return up to ``page_size`` hits per valid request and item type, from ``offset_min`` on."""
    require_at_least("page_size", page_size, 1)
    searches = _explode_item_types(requests).withColumn(
        "depth", col("offset_min") + page_size
    )
    offsets = explode(sequence("offset_min", col("depth") - 1)).alias("hit_offset")
    requested = searches.select(
        "request_id", "item_type", *_SEARCH_KEY_COLUMNS, offsets
    )
    hits = skew_join(
        requested,
        find_first_hits(catalog, searches),
        [*_SEARCH_KEY_COLUMNS, "hit_offset"],
        "inner",
    )
    return _join_catalog_items(hits, catalog).select(
        "request_id", "item_type", "hit_offset", "uri", "name", "artist"
    )


def sample_search_params(requests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample an ``item_type``, a ``hit_offset`` and, if unset, a ``wildcard`` per valid request."""

    def sample_index(upper_bound: Column | int, purpose: str) -> Column:
        return random_below(upper_bound, seed, purpose, ["request_id"])

    num_offsets = col("offset_max") - col("offset_min") + 1
    return requests.withColumns(
        {
            "item_type": get(
                _parse_item_types(), sample_index(F.size(_parse_item_types()), "type")
            ),
            "hit_offset": col("offset_min") + sample_index(num_offsets, "offset"),
            "wildcard": coalesce(
                "wildcard", decode_wildcard(sample_index(len(WILDCARDS), "wildcard"))
            ),
        }
    )


def sample_random_items(
    requests: DataFrame, catalog: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the hit selected by each valid request's random search, or null if there is none."""
    searches = with_scope_id(sample_search_params(requests, seed)).withColumns(
        {"wildcard": encode_wildcard(col("wildcard")), "depth": col("hit_offset") + 1}
    )
    requested = searches.select(
        "request_id", "item_type", *_SEARCH_KEY_COLUMNS, "hit_offset"
    )
    hits = skew_join(
        requested,
        find_first_hits(catalog, searches),
        [*_SEARCH_KEY_COLUMNS, "hit_offset"],
    )
    pattern = decode_wildcard("wildcard").alias("wildcard")
    return _join_catalog_items(hits, catalog).select(
        "request_id", "item_type", pattern, "hit_offset", "uri", "name"
    )


def count_reachable_by_genre(catalog: DataFrame) -> DataFrame:
    """Count tracks per genre reachable by random search within the default and maximum offsets."""
    tracks = catalog.filter(col("item_type") == "track")
    track_genres = tracks.select(
        "uri", "name", explode(distinct_non_null("genres")).alias("genre")
    )
    hits = (
        _with_wildcard_matches(track_genres)
        .select("genre", "uri", posexplode("passes").alias("wildcard", "passed"))
        .filter(col("passed") & (col("wildcard") != NO_WILDCARD))
    )

    num_offsets = DEFAULT_MAX_OFFSET + 1
    reachable_counts = (
        top_k(hits, MAX_OFFSET + 1, ["uri"], ["genre", "wildcard"])
        .groupBy("genre", "uri")
        .agg(count_if(col("position") <= num_offsets).alias("draws"))
        .groupBy("genre")
        .agg(
            count_if(col("draws") > 0).alias("reachable"),
            count("*").alias("reachable_at_most"),
            (F.sum("draws") / (len(WILDCARDS) * num_offsets)).alias("hit_rate"),
        )
    )
    track_counts = track_genres.groupBy("genre").agg(count("*").alias("tracks"))
    return track_counts.join(reachable_counts, "genre", "left").fillna(0)
