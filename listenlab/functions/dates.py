"""Date and timestamp functions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400

# YYYY-MM-DDTHH:MM:SSZ. Reject year 0000, which Spark accepts but is not a valid date.
_EXPORT_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_export_timestamp(text: Column) -> Column:
    """Parse an export record's timestamp, returning null for other formats and invalid dates."""
    return when(text.rlike(_EXPORT_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(ts_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_year(ts_col: str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(ts_col))


def utc_month(ts_col: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts_col), "month")


def in_utc_year(ts_col: str, year: int) -> Column:
    """Check whether a timestamp is in a UTC year, using a range to allow predicate pushdown."""
    start, end = (
        lit(f"{y:04d}-01-01T00:00:00Z").cast("timestamp") for y in (year, year + 1)
    )
    return (col(ts_col) >= start) & (col(ts_col) < end)
