"""DuckDB reference queries for the history jobs."""

from listenlab.plans.inputs_sql import EXPORT_FILES, EXPORTED_PLAYS, NAMED_PLAYS, PLAYS

_PLAY_KEY_COLUMNS = "listener_id, ts, track_name, artist_name, uri"

LOADED_HISTORY = f"""
SELECT file_id, record_index, listener_id, track_name, artist_name, uri FROM ({EXPORTED_PLAYS})"""

YEARLY_ARCHIVE = f"""
SELECT file_id, record_index, listener_id, year, ts, track_name, artist_name, uri, episode_name,
       platform, conn_country, ms_played, skipped
FROM ({EXPORTED_PLAYS}) WHERE ts IS NOT NULL"""

EXPORT_AUDIT = f"""
WITH counts AS (
    SELECT file_id, any_value(len(records)) AS record_count,
           record_count - count(track_name) AS unnamed,
           count(track_name) - count(artist_name) AS no_artist,
           count(track_name) - count(ts) AS bad_ts, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({EXPORT_FILES}) LEFT JOIN ({EXPORTED_PLAYS}) USING (file_id)
    WHERE is_audio AND records IS NOT NULL GROUP BY file_id)
SELECT file_id, listener_id,
       CASE WHEN NOT is_audio THEN 'skipped'
            WHEN f.records IS NULL THEN 'unreadable'
            WHEN file_id > min(file_id) OVER (PARTITION BY listener_id, content, is_audio)
                THEN 'resent'
            ELSE 'ok' END AS status,
       record_count AS records, unnamed, no_artist, bad_ts, first_ts, last_ts
FROM ({EXPORT_FILES}) AS f LEFT JOIN counts USING (file_id)"""

HISTORY_ISSUES = f"""
WITH flags AS (
    SELECT play_seq, artist_name IS NULL AS lacks_artist, uri IS NULL AS lacks_uri,
           ts IS NULL AS lacks_ts,
           play_seq > min(play_seq) OVER (PARTITION BY {_PLAY_KEY_COLUMNS}) AS is_repeat,
           ts < max(ts) OVER (PARTITION BY listener_id ORDER BY play_seq) AS is_late
    FROM ({NAMED_PLAYS}))
SELECT listener_id, source_file, count(*) AS plays, count(*) - count(track_name) AS unnamed,
       count(*) FILTER (lacks_artist) AS no_artist, count(*) FILTER (lacks_uri) AS no_uri,
       count(*) FILTER (lacks_ts) AS no_ts, count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (is_late) AS late
FROM ({PLAYS}) LEFT JOIN flags USING (play_seq) GROUP BY ALL"""

MERGED_HISTORY = f"""
SELECT * FROM (
    SELECT 'history' AS origin, play_seq AS origin_id, 0 AS record_index, {_PLAY_KEY_COLUMNS}
    FROM ({NAMED_PLAYS})
    UNION ALL
    SELECT 'export', file_id, record_index, {_PLAY_KEY_COLUMNS} FROM ({EXPORTED_PLAYS}))
QUALIFY origin = 'history' OR 1 = row_number() OVER (
    PARTITION BY {_PLAY_KEY_COLUMNS} ORDER BY origin = 'export', origin_id, record_index)"""

_RECORD_COLUMNS = """ts, master_metadata_track_name, master_metadata_album_artist_name, service_track_uri,
       episode_name, platform, conn_country, ms_played, skipped"""

UPDATED_HISTORY = f"""
SELECT play_seq, listener_id, source_file, {_RECORD_COLUMNS} FROM ({PLAYS})
UNION ALL
SELECT (SELECT coalesce(max(play_seq), 0) FROM play_history)
           + row_number() OVER (ORDER BY file_id, record_index),
       listener_id, file_name, {_RECORD_COLUMNS}
FROM ({EXPORTED_PLAYS}) JOIN export_files USING (file_id, listener_id)
SEMI JOIN (SELECT origin_id AS file_id, record_index FROM ({MERGED_HISTORY})
           WHERE origin = 'export') USING (file_id, record_index)"""
