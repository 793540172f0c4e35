"""DuckDB reference queries for the catalog jobs, matching every search against every item."""

from listenlab.functions.wildcards import WILDCARDS
from listenlab.plans.inputs_sql import render_for_each, random_bits

_WILDCARDS = f"""[{render_for_each("'{0}'", WILDCARDS)}]"""
_ITEM_TYPES = "string_split(coalesce(item_types, 'track'), ',')"

_ITEMS = """
SELECT *, [a.name FOR a IN artists] AS artist_names,
       translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
FROM music_catalog"""

_MATCH_CONDITION = """
c.item_type = r.item_type
AND (r.wildcard IS NULL OR c.folded LIKE r.wildcard)
AND (r.artist IS NULL OR list_contains(c.artist_names, r.artist))
AND (r.track IS NULL OR r.track = c.name)
AND (r.album IS NULL OR r.album = c.album)
AND (r.release_year IS NULL OR r.release_year = c.release_year)
AND (r.isrc IS NULL OR r.isrc = c.isrc)
AND (r.upc IS NULL OR r.upc = c.upc)
AND (r.genre IS NULL OR list_contains(c.genres, r.genre))
AND (r.market IS NULL OR list_contains(c.markets, r.market))
AND (r.tag_hipster IS NOT TRUE OR c.is_hipster)
AND (r.tag_new IS NOT TRUE OR c.is_new)"""

_VALID_REQUESTS = """
SELECT *, coalesce(offset_min, 0) AS low, coalesce(offset_max, 20) AS high FROM search_requests
WHERE 0 <= low AND low <= high AND high <= 1000"""


def _unnest_item_types(requests: str) -> str:
    return (
        f"SELECT *, unnest(list_distinct({_ITEM_TYPES})) AS item_type FROM ({requests})"
    )


def _ranked_hits(requests: str) -> str:
    return f"""
SELECT request_id, r.item_type, c.uri, c.name, c.artist_names[1] AS artist, low,
       (row_number() OVER (PARTITION BY request_id, r.item_type ORDER BY uri) - 1)::int
           AS hit_offset
FROM ({requests}) AS r JOIN ({_ITEMS}) AS c ON {_MATCH_CONDITION}"""


MATCH_COUNTS = f"""
SELECT request_id, r.item_type, count(uri) AS matches
FROM ({_unnest_item_types("FROM search_requests")}) AS r LEFT JOIN ({_ITEMS}) AS c ON {_MATCH_CONDITION}
GROUP BY ALL"""

RESULT_PAGES = f"""
SELECT request_id, item_type, hit_offset, uri, name, artist
FROM ({_ranked_hits(_unnest_item_types(_VALID_REQUESTS))}) WHERE hit_offset BETWEEN low AND low + 9"""

RANDOM_ITEMS = f"""
WITH drawn AS (
    SELECT * REPLACE (coalesce(
               wildcard, {_WILDCARDS}[1 + {random_bits("wildcard", "request_id")} % 78])
               AS wildcard),
           {_ITEM_TYPES}[1 + {random_bits("type", "request_id")} % len({_ITEM_TYPES})] AS item_type,
           (low + {random_bits("offset", "request_id")} % (high - low + 1))::int AS hit_offset
    FROM ({_VALID_REQUESTS}))
SELECT request_id, item_type, wildcard, hit_offset, uri, name
FROM drawn LEFT JOIN ({_ranked_hits("FROM drawn")}) USING (request_id, item_type, hit_offset)"""

REACH_BY_GENRE = f"""
WITH members AS (
    SELECT uri, folded, unnest(list_distinct(genres)) AS genre
    FROM ({_ITEMS}) WHERE item_type = 'track'),
places AS (
    SELECT genre, uri, row_number() OVER (PARTITION BY genre, wildcard ORDER BY uri) - 1 AS place
    FROM (SELECT *, unnest({_WILDCARDS}) AS wildcard FROM members) WHERE folded LIKE wildcard)
SELECT genre, count(DISTINCT uri) AS tracks, count(DISTINCT uri) FILTER (place <= 20) AS reachable,
       count(DISTINCT uri) FILTER (place <= 1000) AS reachable_at_most,
       count(*) FILTER (place <= 20) / (78 * 21) AS hit_rate
FROM members LEFT JOIN places USING (genre, uri) GROUP BY genre"""
