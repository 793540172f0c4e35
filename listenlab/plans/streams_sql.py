"""DuckDB reference queries for the final output tables of the streaming jobs."""

from listenlab.plans.inputs_sql import (
    ANALYSIS_FIELDS,
    AUDIO_PROFILES,
    DATED_PLAYS,
    EXPORTED_PLAYS,
    GENRES,
    KEYED_PLAYS,
    NAMED_PLAYS,
    RECORD_FIELDS,
)
from listenlab.plans.lookups_sql import LATEST_ANALYSES, LATEST_FEATURES
from listenlab.plans.sound_sql import feature_stats

INGESTED_PLAYS = f"""
SELECT file_id, record_index, listener_id, ts, year, track_name, artist_name, uri
FROM ({EXPORTED_PLAYS})"""

DISTINCT_PLAYS = f"""
SELECT DISTINCT listener_id, ts, track_name, artist_name, uri FROM ({NAMED_PLAYS})"""

TRACK_COUNTS = f"""
SELECT track_artist, count(*) AS track_listen_count, min(play_seq) AS first_seq,
       first(uri ORDER BY play_seq) AS uri, max(ts) AS last_ts
FROM ({KEYED_PLAYS}) GROUP BY track_artist"""

MONTHLY_GENRE_PLAYS = f"""
SELECT date_trunc('month', ts)::date AS month, genre, count(*) AS total_listen_count,
       sum(coalesce(ms_played, 0))::bigint AS ms_played
FROM ({DATED_PLAYS}) JOIN ({GENRES}) USING (artist_name) WHERE genre IS NOT NULL GROUP BY ALL"""

LOOKUP_QUEUE = f"""
WITH plays AS ({NAMED_PLAYS})
SELECT 'artist_search' AS endpoint, artist_name AS lookup_key
FROM plays ANTI JOIN artist_hits USING (artist_name) WHERE artist_name IS NOT NULL
UNION
SELECT 'audio_features', track_uri
FROM plays ANTI JOIN audio_features USING (track_uri) WHERE track_uri <> ''
UNION
SELECT 'audio_analysis', track_uri
FROM plays ANTI JOIN audio_analysis USING (track_uri) WHERE track_uri <> ''"""

CURRENT_AUDIO_PROFILES = f"""
SELECT track_uri, {RECORD_FIELDS}, {ANALYSIS_FIELDS},
       f.fetched_at AS features_at, a.fetched_at AS analysis_at
FROM ({LATEST_FEATURES}) AS f JOIN ({LATEST_ANALYSES}) AS a USING (track_uri)"""

TASTE_PROFILES = feature_stats(
    f"FROM ({NAMED_PLAYS}) JOIN ({AUDIO_PROFILES}) USING (track_uri)",
    "listener_id",
    count="plays",
)
