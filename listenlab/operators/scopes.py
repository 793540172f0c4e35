"""Match many filter sets against the catalog without a cross join.

A request's *scope* is its item type, field filters and tags. The scope's *shape* is a bitmask of
the filters that are set. For each shape in use, items are exploded into the filter values they
match and equi-joined to the scopes on those values. The cost per item therefore depends on the
length of its array columns, not on the number of requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from listenlab.functions.tracks import distinct_non_null
from listenlab.operators.joins import skew_join

# Broadcast scopes up to this measured size to avoid shuffling the exploded items.
MAX_BROADCAST_BYTES = 128 * 2**20

# Map each request filter to the catalog field that must equal it, contain it or be true.
_VALUE_FILTERS = {
    "track": "name",
    "album": "album",
    "release_year": "release_year",
    "isrc": "isrc",
    "upc": "upc",
}
_LIST_FILTERS = {"artist": "artists.name", "genre": "genres", "market": "markets"}
_TAG_FILTERS = {"tag_hipster": "is_hipster", "tag_new": "is_new"}

# A shape has one bit per field filter, so there are at most 256 shapes.
_FILTER_BITS = {
    name: 1 << index for index, name in enumerate(_VALUE_FILTERS | _LIST_FILTERS)
}
_SELECTIVE_FILTER_MASK = sum(
    _FILTER_BITS[name] for name in ("track", "album", "isrc", "upc", "artist")
)


def _get_filter_columns(rows: DataFrame) -> list[str]:
    return [name for name in _FILTER_BITS if name in rows.columns]


def with_scope_id(requests: DataFrame) -> DataFrame:
    """Add ``scope_id``, a hash of ``item_type``, filters and tags. Null tags become false."""
    filled = requests.fillna(False, list(_TAG_FILTERS))
    scope = struct("item_type", *_get_filter_columns(requests), *_TAG_FILTERS)
    return filled.withColumn("scope_id", unhex(md5(to_json(scope))))


def get_scope_columns(rows: DataFrame) -> list[str]:
    """Return the columns that identify and define a scope in the output of ``with_scope_id``."""
    return ["scope_id", "item_type", *_get_filter_columns(rows), *_TAG_FILTERS]


def match_scopes(items: DataFrame, scopes: DataFrame) -> DataFrame:
    """Return one row per item and matching scope. ``scopes`` must be distinct.

    Each row has the item's columns, the ``scope_id`` and any extra columns of ``scopes``.
    """
    filters = _get_filter_columns(scopes)
    passthrough_cols = ["scope_id", *scopes.drop(*get_scope_columns(scopes)).columns]
    keyed_scopes = _with_join_key(
        scopes.withColumn("_shape", _shape(filters)), {n: col(n) for n in filters}
    )
    filter_values = struct(*filters, *_TAG_FILTERS).alias("_wanted")
    keyed_scopes = keyed_scopes.select(
        "_key", "_shape", "item_type", filter_values, *passthrough_cols
    )

    size_bytes = F.sum(octet_length(to_json(struct(*keyed_scopes.columns))))
    bytes_by_shape = dict(keyed_scopes.groupBy("_shape").agg(size_bytes).collect())
    if sum(bytes_by_shape.values()) <= MAX_BROADCAST_BYTES:
        keyed_scopes = broadcast(keyed_scopes)

    exploded_items = _explode_filter_values(items, filters, sorted(bytes_by_shape))
    candidates = skew_join(
        exploded_items, keyed_scopes, ["_key", "_shape", "item_type"], "inner"
    )
    return candidates.filter(_matches_filters(filters)).select(
        *items.columns, *passthrough_cols
    )


def _shape(filters: list[str]) -> Column:
    """Return the bitmask of the filters to include in the join key.

    An item has many markets, and few scopes share a track, album or artist. For scopes with such a
    selective filter, it is cheaper to apply the market filter after the join.
    """
    shape = sum(
        (col(n).isNotNull().cast("int") * _FILTER_BITS[n] for n in filters), lit(0)
    )
    is_selective = shape.bitwiseAND(_SELECTIVE_FILTER_MASK) != 0
    return when(is_selective, shape.bitwiseAND(~_FILTER_BITS["market"])).otherwise(
        shape
    )


def _is_join_field(name: str) -> Column:
    return expr(f"_shape & {_FILTER_BITS[name]} != 0")


def _with_join_key(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add ``_key``, a hash of the row's shape and the ``values`` that the shape selects."""
    key_parts = (
        when(_is_join_field(name), value.cast("string"))
        for name, value in values.items()
    )
    return rows.withColumn("_key", xxhash64("_shape", *key_parts))


def _explode_filter_values(
    items: DataFrame, filters: list[str], shapes: list[int]
) -> DataFrame:
    """Explode each item into one row per shape and combination of that shape's filter values."""
    list_filters = {
        name: field for name, field in _LIST_FILTERS.items() if name in filters
    }
    exploded = items.withColumns(
        {f"_{name}": distinct_non_null(list_filters[name]) for name in list_filters}
    )
    exploded = exploded.withColumn("_shape", explode(lit(shapes).cast("array<int>")))
    for name in list_filters:
        values = when(_is_join_field(name), col(f"_{name}")).otherwise(array(lit(None)))
        exploded = exploded.withColumn(f"_{name}", explode(values))
    return _with_join_key(
        exploded, {n: col(_VALUE_FILTERS.get(n, f"_{n}")) for n in filters}
    )


def _matches_filters(filters: list[str]) -> Column:
    """Check a joined row against all filters in ``_wanted``, as the join only compares hashes."""

    def build_predicate(name: str) -> str:
        if name in _VALUE_FILTERS:
            return f"_wanted.{name} = {_VALUE_FILTERS[name]}"
        return f"_wanted.{name} = _{name} OR array_contains({_LIST_FILTERS[name]}, _wanted.{name})"

    field_predicates = [
        f"(_wanted.{name} IS NULL OR {build_predicate(name)})" for name in filters
    ]
    tag_predicates = [
        f"(NOT _wanted.{tag} OR {field})" for tag, field in _TAG_FILTERS.items()
    ]
    return expr(" AND ".join(tag_predicates + field_predicates))
