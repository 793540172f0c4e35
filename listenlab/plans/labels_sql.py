"""DuckDB reference queries for the labelling jobs."""

from listenlab.plans.history_sql import MERGED_HISTORY
from listenlab.plans.inputs_sql import (
    DATED_PLAYS,
    EXPORTED_PLAYS,
    KEYED_PLAYS,
    LISTENER_LABELS,
    NAMED_PLAYS,
    PLAYED_TRACKS,
    select_labels,
    track_counts,
)

YEARLY_LABELS = select_labels(DATED_PLAYS, 10, "listener_id, year")

EXPORT_LABELS = select_labels(
    f"FROM ({EXPORTED_PLAYS}) WHERE ts IS NOT NULL", 10, "file_id, year"
)

MERGED_PLAYS = f"""
SELECT *, track_name || ' - ' || artist_name AS track_artist,
       [(origin = 'export')::bigint, origin_id, record_index] AS play_seq
FROM ({MERGED_HISTORY})"""

LABEL_UPDATES = f"""
WITH o AS ({LISTENER_LABELS}), n AS ({select_labels(MERGED_PLAYS, 10, "listener_id")})
SELECT listener_id, track_artist,
       CASE WHEN o.popularity IS NULL THEN 'insert' WHEN n.popularity IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       o.track_listen_count AS old_count, o.popularity AS old_popularity,
       n.track_listen_count AS new_count, n.popularity AS new_popularity
FROM o FULL JOIN n USING (listener_id, track_artist)
WHERE old_count IS DISTINCT FROM new_count OR old_popularity IS DISTINCT FROM new_popularity"""

PLAYS_WITH_COUNT = f"""
SELECT play_seq, listener_id, track_artist,
       nullif(count(track_artist) OVER (PARTITION BY track_artist), 0) AS track_listen_count
FROM ({NAMED_PLAYS})"""

YEARLY_TRANSITIONS = f"""
WITH states AS (
    SELECT listener_id, year, track_artist,
           CASE popularity WHEN 1 THEN 'top' WHEN 0 THEN 'bottom' ELSE 'middle' END AS state
    FROM ({track_counts(DATED_PLAYS, "listener_id, year")})
    LEFT JOIN ({YEARLY_LABELS}) USING (listener_id, year, track_artist)),
earlier AS (SELECT * REPLACE (year + 1 AS year) FROM states),
active AS (SELECT listener_id, year FROM states INTERSECT SELECT listener_id, year FROM earlier),
moves AS (
    SELECT listener_id, year, coalesce(e.state, 'unplayed') AS previous_state,
           coalesce(s.state, 'unplayed') AS state
    FROM earlier AS e FULL JOIN states AS s USING (listener_id, year, track_artist))
SELECT year, previous_state, state, count(*) AS moves, count(DISTINCT listener_id) AS listeners
FROM moves JOIN active USING (listener_id, year) GROUP BY ALL"""

LABEL_AGREEMENT = f"""
SELECT track_artist, count(*) FILTER (popularity = 1) AS top_listeners,
       count(*) FILTER (popularity = 0) AS bottom_listeners, avg(popularity) AS top_share,
       (top_listeners > bottom_listeners)::int AS majority_label, count(*) AS all_listeners
FROM (SELECT DISTINCT listener_id, track_artist FROM ({KEYED_PLAYS}))
LEFT JOIN ({LISTENER_LABELS}) USING (listener_id, track_artist)
GROUP BY track_artist HAVING count(popularity) > 0"""

SONG_GROUPS = f"""
WITH RECURSIVE ids AS (
    SELECT DISTINCT track_artist, track_uri FROM ({KEYED_PLAYS}) WHERE track_uri <> ''),
reached(track_artist, other) AS (
    SELECT track_artist, track_artist FROM ({KEYED_PLAYS})
    UNION
    SELECT r.track_artist, b.track_artist
    FROM reached AS r JOIN ids AS a ON a.track_artist = r.other JOIN ids AS b USING (track_uri)),
members AS (SELECT track_artist, min(other) AS group_key FROM reached GROUP BY ALL),
totals AS (
    SELECT group_key, count(DISTINCT track_artist) AS group_names,
           count(DISTINCT nullif(track_uri, '')) AS group_ids, count(*) AS group_listen_count
    FROM ({KEYED_PLAYS}) JOIN members USING (track_artist) GROUP BY ALL)
SELECT track_artist, track_listen_count, totals.*
FROM ({PLAYED_TRACKS}) JOIN members USING (track_artist) JOIN totals USING (group_key)"""
