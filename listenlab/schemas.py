"""DDL schemas for all inputs of the library. Input schemas are never inferred."""

from collections.abc import Sequence

from listenlab.features import ANALYSIS_MEANS, AUDIO_SCORES
from listenlab.functions.literals import quoted


def add_string_fields(schema: str, names: Sequence[str]) -> str:
    """Append a string field for each of ``names`` to a DDL schema."""
    return schema + "".join(f", {quoted(name)} string" for name in names)


def _double_fields(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


_PLAY_FIELDS = """
    master_metadata_track_name string, master_metadata_album_artist_name string,
    service_track_uri string, episode_name string, platform string, conn_country string,
    ms_played bigint, skipped boolean"""

_FEATURE_FIELDS = f"{_double_fields(AUDIO_SCORES)}, time_signature int"

_ANALYSIS_FIELDS = """
    bars array<struct<duration double>>, tatums array<struct<duration double>>,
    segments array<struct<loudness_max double, pitches array<double>, timbre array<double>>>"""

_ITEM_FIELDS = """
    name string, artists array<struct<name string>>, album string, isrc string, upc string,
    release_year int, genres array<string>, markets array<string>,
    is_hipster boolean, is_new boolean"""

# Schemas of the Parquet tables in a data directory.
TABLES = {
    "play_history": f"""
        play_seq bigint, listener_id bigint, source_file string, ts timestamp, {_PLAY_FIELDS}""",
    "imported_plays": """
        import_seq bigint, listener_id bigint, ts timestamp, master_metadata_track_name string,
        master_metadata_album_artist_name string""",
    "export_files": """
        file_id bigint, listener_id bigint, file_name string, delivered_at timestamp,
        content string""",
    "artist_hits": """
        artist_name string, hit_rank int, hit_name string, genres array<string>,
        fetched_at timestamp""",
    "audio_features": f"""
        track_uri string, audio_features struct<{_FEATURE_FIELDS}>, fetched_at timestamp""",
    "audio_analysis": f"track_uri string, {_ANALYSIS_FIELDS}, fetched_at timestamp",
    "music_catalog": f"uri string, item_type string, {_ITEM_FIELDS}, fetched_at timestamp",
    "lookup_responses": """
        response_id bigint, endpoint string, lookup_key string, fetched_at timestamp,
        status int, retry_after int, body string""",
    "search_requests": """
        request_id bigint, item_types string, wildcard string, offset_min int, offset_max int,
        artist string, album string, track string, release_year int, genre string, isrc string,
        upc string, market string, tag_hipster boolean, tag_new boolean""",
    "playlist_requests": """
        request_id bigint, listener_id bigint, requested_at timestamp, num_songs int,
        genre string, market string, tag_hipster boolean, tag_new boolean""",
}

# JSON schemas for export file records and music service API responses.
EXPORT_RECORD = f"ts string, {_PLAY_FIELDS}"
ARTIST_SEARCH_BODY = (
    "struct<artists struct<items array<struct<name string, genres array<string>>>>>"
)
AUDIO_FEATURES_BODY = f"struct<audio_features array<struct<{_FEATURE_FIELDS}>>>"
AUDIO_ANALYSIS_BODY = f"struct<{_ANALYSIS_FIELDS}>"
_SEARCH_PAGE = f"struct<items array<struct<uri string, {_ITEM_FIELDS}>>>"
CATALOG_SEARCH_BODY = (
    f"struct<tracks {_SEARCH_PAGE}, albums {_SEARCH_PAGE}, artists {_SEARCH_PAGE}>"
)

# CSV schema for labelled tracks with their genre and audio features.
ENRICHED_TRACKS = f"""
    track_artist string, track_name string, artist_name string, uri string,
    track_listen_count bigint, popularity int, genre string, track_uri string,
    {_FEATURE_FIELDS}, {_double_fields(ANALYSIS_MEANS)}"""
