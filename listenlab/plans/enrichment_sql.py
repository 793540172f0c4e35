"""DuckDB reference queries for the enrichment jobs."""

from listenlab.plans.inputs_sql import (
    AUDIO_PROFILES,
    FEATURE_TABLE,
    FEATURES,
    GENRES,
    LISTENER_LABELS,
    MODEL_INPUTS,
    NAMED_PLAYS,
    PLAYED_TRACKS,
    TRAINING_ROWS,
    select_complete_rows,
    select_enriched,
)

ENRICHED_TRACKS = select_enriched(PLAYED_TRACKS)

PLAYS_WITH_LOOKUPS = f"""
SELECT * FROM ({NAMED_PLAYS})
LEFT JOIN ({GENRES}) USING (artist_name) LEFT JOIN ({AUDIO_PROFILES}) USING (track_uri)"""

TRACK_GENRES = f"""
SELECT track_artist, artist_name, track_listen_count, genre FROM ({ENRICHED_TRACKS})"""

TRACK_FEATURES = f"SELECT track_artist, track_uri, {FEATURES} FROM ({ENRICHED_TRACKS})"

COMPLETE_CASES = select_complete_rows(FEATURE_TABLE)

TRAINING_SET = f"""
SELECT listener_id, track_artist, track_uri, genre, track_listen_count, popularity, {MODEL_INPUTS}
FROM ({TRAINING_ROWS})"""

ENRICHED_PLAYS = f"""
SELECT play_seq, listener_id, year, track_artist, genre, track_uri, {FEATURES}
FROM ({PLAYS_WITH_LOOKUPS})"""

COVERAGE = f"""
SELECT listener_id, count(l.popularity) AS labelled, count(l.genre) AS with_genre,
       count(p.track_uri) AS with_profile, count(*) FILTER (t.popularity = 1) AS complete_top,
       count(*) FILTER (t.popularity = 0) AS complete_bottom,
       complete_top > 0 AND complete_bottom > 0 AS trainable
FROM (SELECT DISTINCT listener_id FROM play_history)
LEFT JOIN ({select_enriched(LISTENER_LABELS)}) AS l USING (listener_id)
LEFT JOIN ({TRAINING_ROWS}) AS t USING (listener_id, track_artist)
LEFT JOIN ({AUDIO_PROFILES}) AS p ON p.track_uri = l.track_uri
GROUP BY listener_id"""
