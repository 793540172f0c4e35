"""DuckDB reference queries for the lookup jobs."""

import json

from listenlab.features import PROFILE_FEATURES, AUDIO_SCORES
from listenlab.plans.enrichment_sql import ENRICHED_TRACKS
from listenlab.plans.inputs_sql import (
    ANALYSIS_FIELDS,
    FEATURES,
    GENRES,
    KEYED_PLAYS,
    NAMED_PLAYS,
    RECORD_FIELDS,
    select_enriched,
    render_for_each,
    select_audio_profiles,
)

_FETCHED_AT = "make_timestamp(epoch_us(fetched_at)) AS fetched_at"

_HITS_SCHEMA = {"artists": {"items": [{"name": "VARCHAR", "genres": ["VARCHAR"]}]}}
_FEATURES_SCHEMA = {
    "audio_features": [
        dict.fromkeys(AUDIO_SCORES, "DOUBLE") | {"time_signature": "INTEGER"}
    ]
}
_ANALYSIS_SCHEMA = {
    "bars": [{"duration": "DOUBLE"}],
    "tatums": [{"duration": "DOUBLE"}],
    "segments": [
        {"loudness_max": "DOUBLE", "pitches": ["DOUBLE"], "timbre": ["DOUBLE"]}
    ],
}
_ITEM_SCHEMA = dict.fromkeys(("uri", "name", "album", "isrc", "upc"), "VARCHAR") | {
    "artists": [{"name": "VARCHAR"}],
    "release_year": "INTEGER",
    "genres": ["VARCHAR"],
    "markets": ["VARCHAR"],
    "is_hipster": "BOOLEAN",
    "is_new": "BOOLEAN",
}
_CATALOG_SCHEMA = dict.fromkeys(
    ("tracks", "albums", "artists"), {"items": [_ITEM_SCHEMA]}
)


def _parsed_responses(endpoint: str, schema: dict) -> str:
    return f"""
SELECT * FROM (
    SELECT lookup_key, fetched_at, response_id,
           CASE WHEN try(json_type(body)) = 'OBJECT'
                THEN from_json(body, '{json.dumps(schema)}') END AS doc
    FROM lookup_responses WHERE endpoint = '{endpoint}' AND status = 200)
WHERE doc IS NOT NULL"""


def _latest_per_key(
    base_table: str, updates_sql: str, key: str, tiebreakers: str = ""
) -> str:
    return f"""
SELECT * REPLACE ({_FETCHED_AT}) FROM (FROM {base_table} UNION ALL BY NAME ({updates_sql}))
QUALIFY 1 = row_number() OVER (
    PARTITION BY {key} ORDER BY epoch_us(fetched_at) DESC, response_id DESC NULLS FIRST {tiebreakers})"""


_SEARCHES = _latest_per_key(
    "(SELECT artist_name, fetched_at FROM artist_hits)",
    f"""SELECT lookup_key AS artist_name, doc.artists.items AS hits, fetched_at, response_id
        FROM ({_parsed_responses("artist_search", _HITS_SCHEMA)}) WHERE hits IS NOT NULL""",
    "artist_name",
)

MERGED_ARTIST_HITS = f"""
WITH applied AS (SELECT * FROM ({_SEARCHES}) WHERE response_id IS NOT NULL)
SELECT * REPLACE ({_FETCHED_AT}) FROM artist_hits ANTI JOIN applied USING (artist_name)
UNION ALL
SELECT artist_name, (place - 1)::int, hit.name, hit.genres, fetched_at
FROM (SELECT *, generate_subscripts(hits, 1) AS place, unnest(hits) AS hit FROM applied)"""

LATEST_FEATURES = _latest_per_key(
    "audio_features",
    f"""SELECT lookup_key AS track_uri, doc.audio_features[1] AS audio_features, fetched_at,
               response_id
        FROM ({_parsed_responses("audio_features", _FEATURES_SCHEMA)}) WHERE len(doc.audio_features) > 0""",
    "track_uri",
)

LATEST_ANALYSES = _latest_per_key(
    "audio_analysis",
    f"""SELECT lookup_key AS track_uri, doc.*, fetched_at, response_id
        FROM ({_parsed_responses("audio_analysis", _ANALYSIS_SCHEMA)})""",
    "track_uri",
)

MERGED_FEATURES = (
    f"SELECT track_uri, {RECORD_FIELDS}, fetched_at FROM ({LATEST_FEATURES}) AS f"
)

MERGED_ANALYSES = f"""
SELECT track_uri, len(bars)::int AS bar_count, len(tatums)::int AS tatum_count,
       len(segments)::int AS segment_count, {ANALYSIS_FIELDS}, fetched_at
FROM ({LATEST_ANALYSES})"""

_LISTED_ITEMS = " UNION ALL ".join(
    f"""SELECT '{item_type}' AS item_type, {page} AS page, fetched_at, response_id,
               generate_subscripts(doc.{item_type}s.items, 1) AS place,
               unnest(doc.{item_type}s.items, max_depth := 2)
        FROM ({_parsed_responses("catalog_search", _CATALOG_SCHEMA)})"""
    for page, item_type in enumerate(("track", "album", "artist"))
)

MERGED_CATALOG = f"""
SELECT uri, item_type, name, [a.name FOR a IN artists] AS artist_names, album, isrc, upc,
       release_year, genres, markets, is_hipster, is_new, fetched_at
FROM ({_latest_per_key("music_catalog", _LISTED_ITEMS, "uri", ", page, place")}) WHERE uri IS NOT NULL"""

MERGED_GENRES = f"""
SELECT artist_name, genres[1] AS genre FROM ({MERGED_ARTIST_HITS}) WHERE hit_rank = 0"""
MERGED_PROFILES = select_audio_profiles(f"({LATEST_FEATURES})", f"({LATEST_ANALYSES})")

_MISSING_COUNT = render_for_each(
    "({0} IS NULL)::int", ("genre", *PROFILE_FEATURES), " + "
)
_REENRICHED_TRACKS = select_enriched(
    f"""SELECT track_artist, artist_name, uri, {_MISSING_COUNT} AS missing_before
        FROM ({ENRICHED_TRACKS}) WHERE missing_before > 0""",
    MERGED_GENRES,
    MERGED_PROFILES,
)

BACKFILLED_TRACKS = f"""
SELECT track_artist, track_uri, missing_before, {_MISSING_COUNT} AS missing_after, genre, {FEATURES}
FROM ({_REENRICHED_TRACKS})"""

RETRY_QUEUE = """
SELECT endpoint, lookup_key, response_id,
       make_timestamp(epoch_us(fetched_at)) + to_seconds(coalesce(retry_after, 1)::bigint + 1)
           AS due_at,
       count(*) FILTER (status = 429) OVER (PARTITION BY endpoint, lookup_key) AS limited
FROM (SELECT DISTINCT * FROM lookup_responses)
QUALIFY status = 429 AND 1 = row_number() OVER (
    PARTITION BY endpoint, lookup_key ORDER BY fetched_at DESC, response_id DESC)"""

ARTIST_LOOKUP_STATUS = f"""
SELECT artist_name, count(*) AS plays, count(DISTINCT listener_id) AS listeners, genre,
       CASE WHEN genre IS NOT NULL THEN 'found'
            WHEN artist_name IN (SELECT artist_name FROM artist_hits) THEN 'no_genre'
            ELSE 'unsearched' END AS status
FROM ({KEYED_PLAYS}) LEFT JOIN ({GENRES}) USING (artist_name) GROUP BY artist_name, genre"""

MISSING_AUDIO = f"""
SELECT track_uri,
       CASE WHEN f.fetched_at IS NOT NULL THEN 'analysis'
            WHEN a.fetched_at IS NOT NULL THEN 'features' ELSE 'both' END AS missing,
       count(*) AS plays, count(DISTINCT listener_id) AS listeners
FROM ({NAMED_PLAYS})
LEFT JOIN audio_features AS f USING (track_uri) LEFT JOIN audio_analysis AS a USING (track_uri)
WHERE uri IS NOT NULL AND (f.fetched_at IS NULL OR a.fetched_at IS NULL) GROUP BY ALL"""
