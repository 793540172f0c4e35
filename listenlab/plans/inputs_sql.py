"""DuckDB reference queries shared across jobs. Each input table is a view with the same name."""

from listenlab.features import MODEL_FEATURES, PROFILE_FEATURES, AUDIO_SCORES

FEATURES = ", ".join(PROFILE_FEATURES)
MODEL_INPUTS = ", ".join(MODEL_FEATURES)


def render_for_each(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Render ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def id_from_uri(uri: str) -> str:
    """Return a SQL expression that extracts the ID after the last colon of a URI."""
    return f"string_split({uri}, ':')[-1]"


def random_bits(purpose: str, *key_columns: str) -> str:
    """Return SQL for the hash-based random value of ``listenlab.functions.randomness``, seed 42."""
    return f"('0x' || md5(concat_ws(':', '42:{purpose}', {', '.join(key_columns)}))[1:15])::bigint"


def select_plays(records: str) -> str:
    """Build a query that adds short column aliases, year, track key and track ID to plays."""
    return f"""
SELECT *, master_metadata_track_name AS track_name,
       master_metadata_album_artist_name AS artist_name, service_track_uri AS uri,
       year(ts)::int AS year, track_name || ' - ' || artist_name AS track_artist,
       {id_from_uri("service_track_uri")} AS track_uri
FROM ({records})"""


PLAYS = select_plays(
    "SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM play_history"
)
NAMED_PLAYS = f"SELECT * FROM ({PLAYS}) WHERE track_name IS NOT NULL"
KEYED_PLAYS = f"SELECT * FROM ({PLAYS}) WHERE track_artist IS NOT NULL"
DATED_PLAYS = f"{KEYED_PLAYS} AND ts IS NOT NULL"

EXPORT_FILES = """
SELECT *, file_name GLOB '*Audio*.json' AS is_audio,
       CASE WHEN try(json_type(content)) = 'ARRAY' THEN from_json(content, '[{
           "ts": "VARCHAR", "master_metadata_track_name": "VARCHAR",
           "master_metadata_album_artist_name": "VARCHAR", "service_track_uri": "VARCHAR",
           "episode_name": "VARCHAR", "platform": "VARCHAR", "conn_country": "VARCHAR",
           "ms_played": "BIGINT", "skipped": "BOOLEAN"}]') END AS records
FROM export_files"""

EXPORTED_PLAYS = select_plays(rf"""
SELECT * REPLACE (CASE WHEN regexp_full_match(ts, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                       THEN try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') END AS ts),
       [file_id, record_index] AS play_seq
FROM (SELECT file_id, listener_id, (generate_subscripts(records, 1) - 1)::int AS record_index,
             unnest(records, max_depth := 2)
      FROM ({EXPORT_FILES}) WHERE is_audio)
WHERE master_metadata_track_name IS NOT NULL""")

GENRES = "SELECT artist_name, genres[1] AS genre FROM artist_hits WHERE hit_rank = 0"


def _mean(values: str) -> str:
    return (
        f"CASE WHEN len({values}) = list_count({values}) AND NOT isnan(list_avg({values}))"
        f" THEN list_avg({values}) END"
    )


def _segment_mean(field: str) -> str:
    nested_values = f"[s.{field} FOR s IN segments]"
    return f"CASE WHEN len(segments) = list_count({nested_values}) THEN {_mean(f'flatten({nested_values})')} END"


RECORD_FIELDS = (
    render_for_each(
        "if(isnan(f.audio_features.{0}), NULL, f.audio_features.{0}) AS {0}",
        AUDIO_SCORES,
    )
    + ", f.audio_features.time_signature AS time_signature"
)

ANALYSIS_FIELDS = f"""
{_mean("[b.duration FOR b IN bars]")} AS mean_bar_duration,
{_segment_mean("pitches")} AS mean_pitches,
{_mean("[s.loudness_max FOR s IN segments]")} AS mean_max_loudness,
{_segment_mean("timbre")} AS mean_timbre,
{_mean("[t.duration FOR t IN tatums]")} AS mean_tatums"""


def select_audio_profiles(features: str, analysis: str) -> str:
    """Build a query for the 13 audio features of the track IDs present in both relations."""
    return f"""
SELECT track_uri, {RECORD_FIELDS}, {ANALYSIS_FIELDS}
FROM {features} AS f JOIN {analysis} AS a USING (track_uri)"""


AUDIO_PROFILES = select_audio_profiles("audio_features", "audio_analysis")

CANDIDATES = f"""
SELECT track_uri AS uri, name AS track, artists[1].name AS artist, genres, markets, is_hipster,
       is_new, {MODEL_INPUTS}
FROM music_catalog AS c JOIN ({AUDIO_PROFILES}) ON track_uri = {id_from_uri("c.uri")}
WHERE item_type = 'track' AND len(artists) > 0
  AND {render_for_each("{0} IS NOT NULL", MODEL_FEATURES, " AND ")}"""


def track_counts(plays: str, by: str = "") -> str:
    """Build a query that counts plays per group and track, keeping the first play's metadata."""
    group_key = f"{by}, track_artist" if by else "track_artist"
    return f"""
SELECT {group_key}, first(track_name ORDER BY play_seq) AS track_name,
       first(artist_name ORDER BY play_seq) AS artist_name, first(uri ORDER BY play_seq) AS uri,
       count(*) AS track_listen_count, min(play_seq) AS first_seq
FROM ({plays}) WHERE track_artist IS NOT NULL GROUP BY {group_key}"""


def select_labels(plays: str, top_n: int, by: str = "") -> str:
    """Build a query that labels the ``top_n`` most and least played tracks in each group."""
    partition_clause = f"PARTITION BY {by}" if by else ""
    return f"""
SELECT * EXCLUDE (first_seq),
       (row_number() OVER ({partition_clause} ORDER BY track_listen_count DESC, first_seq) <= {top_n})::int
           AS popularity
FROM ({track_counts(plays, by)})
QUALIFY popularity = 1
     OR row_number() OVER ({partition_clause} ORDER BY track_listen_count, first_seq) <= {top_n}"""


def select_enriched(
    tracks: str, genres: str = GENRES, profiles: str = AUDIO_PROFILES
) -> str:
    """Build a query that adds genre, track ID and audio features to tracks."""
    return f"""
SELECT t.*, genre, {id_from_uri("t.uri")} AS track_uri, {FEATURES}
FROM ({tracks}) AS t LEFT JOIN ({genres}) USING (artist_name)
LEFT JOIN ({profiles}) AS p ON p.track_uri = {id_from_uri("t.uri")}"""


def select_complete_rows(query: str) -> str:
    """Build a query that drops rows with a null in any column."""
    return f"SELECT * FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"


PLAYED_TRACKS = track_counts(PLAYS)
OVERALL_LABELS = select_labels(PLAYS, 250)
LISTENER_LABELS = select_labels(PLAYS, 10, "listener_id")
FEATURE_TABLE = select_enriched(OVERALL_LABELS)
TRAINING_ROWS = select_complete_rows(select_enriched(LISTENER_LABELS))
