"""Key and identifier expressions for tracks and artists."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, concat, get, lit, substring_index


def track_key(track_name_col: str, artist_name_col: str) -> Column:
    """Build a track's natural key, ``"<title> - <artist>"``. Null if either part is null."""
    return concat(track_name_col, lit(" - "), artist_name_col)


def track_id(uri_col: str) -> Column:
    """Extract the text after a URI's last colon, or the whole string if it has no colon."""
    return substring_index(uri_col, ":", -1)


def primary_artist(artists_col: str) -> Column:
    """Return the name of the first credited artist, or null if there is none."""
    return get(artists_col, 0)["name"]


def distinct_non_null(array_col: Column | str) -> Column:
    """Remove nulls and duplicates from an array, so exploding it counts a row once per value."""
    return array_except(array_col, array(lit(None)))
