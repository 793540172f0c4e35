"""DuckDB reference queries for the chart jobs."""

from listenlab.plans.enrichment_sql import PLAYS_WITH_LOOKUPS
from listenlab.plans.inputs_sql import (
    DATED_PLAYS,
    FEATURE_TABLE,
    GENRES,
    PLAYS,
    select_complete_rows,
    select_enriched,
    select_labels,
    track_counts,
)

_DATED_WITH_GENRE = (
    f"SELECT * FROM ({DATED_PLAYS}) LEFT JOIN ({GENRES}) USING (artist_name)"
)

_PLAYS_BY_DIMENSION = f"""
UNPIVOT (SELECT listener_id, year, track_artist AS track, artist_name AS artist, genre
         FROM ({_DATED_WITH_GENRE}))
ON track, artist, genre INTO NAME dimension VALUE name"""


def _artist_and_genre_leaderboards(tracks: str) -> str:
    return f"""
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY sum(plays) DESC, name)::int AS position,
       name, sum(plays)::bigint AS total_listen_count
FROM (UNPIVOT (SELECT artist_name AS artist, genre, track_listen_count AS plays
               FROM ({select_complete_rows(tracks)}))
      ON artist, genre INTO NAME dimension VALUE name)
GROUP BY dimension, name QUALIFY position <= 10"""


FEATURE_TABLE_LEADERBOARDS = _artist_and_genre_leaderboards(FEATURE_TABLE)

LABELLED_LEADERBOARDS_2023 = _artist_and_genre_leaderboards(
    select_enriched(select_labels(f"FROM ({PLAYS}) WHERE year = 2023", 250))
)

FEATURE_TABLE_TITLE_BARS = f"""
SELECT track_name, count(*) AS tracks, avg(track_listen_count) AS mean_listen_count
FROM ({select_complete_rows(FEATURE_TABLE)} ORDER BY track_listen_count DESC, track_artist LIMIT 12)
GROUP BY ALL"""

YEARLY_LEADERBOARDS = f"""
SELECT year, dimension,
       row_number() OVER (PARTITION BY year, dimension ORDER BY count(*) DESC, name)::int
           AS position,
       name, count(*) AS total_listen_count
FROM ({_PLAYS_BY_DIMENSION}) GROUP BY year, dimension, name
QUALIFY position <= if(dimension = 'track', 12, 10)"""

TRACK_CHARTS = f"""
SELECT listener_id,
       row_number() OVER (
           PARTITION BY listener_id ORDER BY track_listen_count DESC, track_artist)::int
           AS position,
       track_artist, track_name, artist_name, track_listen_count
FROM ({track_counts(PLAYS, "listener_id")}) QUALIFY position <= 12"""

TITLE_BARS = f"""
SELECT listener_id, track_name, count(*) AS tracks, avg(track_listen_count) AS mean_listen_count
FROM ({TRACK_CHARTS}) GROUP BY ALL"""

ARTIST_CHARTS_2023 = f"""
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_name)::int
           AS position,
       artist_name, count(*) AS total_listen_count
FROM ({DATED_PLAYS}) WHERE year = 2023 GROUP BY listener_id, artist_name QUALIFY position <= 10"""

LISTENS_BY_DIMENSION = f"""
SELECT listener_id, dimension, name, count(*) AS total_listen_count,
       count(*) / sum(count(*)) OVER (PARTITION BY listener_id, dimension) AS share
FROM (UNPIVOT (SELECT listener_id, genre, time_signature::varchar AS time_signature, platform
               FROM ({PLAYS_WITH_LOOKUPS}) WHERE track_artist IS NOT NULL)
      ON genre, time_signature, platform INTO NAME dimension VALUE name)
GROUP BY listener_id, dimension, name"""

YEAR_REVIEWS = f"""
WITH totals AS (SELECT *, count(*) AS n FROM ({_PLAYS_BY_DIMENSION}) GROUP BY ALL),
favourites AS (
    SELECT listener_id, year,
           first(name ORDER BY n DESC, name) FILTER (dimension = 'track') AS top_track,
           first(name ORDER BY n DESC, name) FILTER (dimension = 'artist') AS top_artist,
           first(name ORDER BY n DESC, name) FILTER (dimension = 'genre') AS top_genre
    FROM totals GROUP BY listener_id, year),
volumes AS (
    SELECT listener_id, year, count(*) AS plays, count(DISTINCT track_artist) AS tracks,
           count(DISTINCT artist_name) AS artists,
           count(DISTINCT track_artist) FILTER (year = first_year) AS new_tracks
    FROM (SELECT *, min(year) OVER (PARTITION BY listener_id, track_artist) AS first_year
          FROM ({DATED_PLAYS}))
    GROUP BY listener_id, year)
SELECT * FROM volumes JOIN favourites USING (listener_id, year)"""
