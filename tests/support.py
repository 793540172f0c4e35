"""Helpers for building test inputs and comparing results. All names and records are synthetic."""

import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listenlab import schemas
from listenlab.models.settings import TrainingSettings
from listenlab.sources.tables import normalize_plays

# Lightweight settings for tests of model handling rather than model quality.
SMALL_MODEL = TrainingSettings(
    trees=5, max_depth=3, hidden_layers=(4,), max_iterations=10
)


def utc(year, month=1, day=1, hour=0, minute=0, second=0):
    return datetime(year, month, day, hour, minute, second, tzinfo=UTC)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(struct.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def table(spark, name, rows):
    return make_df(spark, schemas.TABLES[name], rows)


def play(track, artist="X", uri=None, listener=1, ts=None, **overrides):
    """Build a play history row without ``play_seq``."""
    return {
        "listener_id": listener,
        "source_file": "first.json",
        "ts": ts,
        "master_metadata_track_name": track,
        "master_metadata_album_artist_name": artist,
        "service_track_uri": uri,
    } | overrides


def add_play_seq(plays):
    return [{"play_seq": seq} | row for seq, row in enumerate(plays, 1)]


def make_plays_df(spark, plays):
    return normalize_plays(table(spark, "play_history", add_play_seq(plays)))


def records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    return [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def collect_ordered_lists(rows, key, value):
    """Group values by ``key`` in ``position`` order, asserting positions are consecutive from 1."""
    groups = group_by_key(sorted(rows, key=lambda row: row["position"]), key)
    for group_rows in groups.values():
        assert [row["position"] for row in group_rows] == list(
            range(1, len(group_rows) + 1)
        )
    return {
        group_key: [row[value] for row in group_rows]
        for group_key, group_rows in groups.items()
    }


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows):
    def non_float_first_key(row):
        return [
            repr(v) for v in row if v is not None and not isinstance(v, float)
        ], repr(row)

    return sorted(
        (tuple(map(_normalize_value, row)) for row in rows), key=non_float_first_key
    )


def _approx_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b


def assert_rows_equal(df, expected):
    """Assert that a DataFrame equals the expected tuples, ignoring row order and float rounding."""
    actual_rows = _sort_rows(collect_tuples(df))
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:10],
        expected_rows[:10],
    )
    for a, b in zip(actual_rows, expected_rows, strict=True):
        assert len(a) == len(b) and all(map(_approx_equal, a, b)), (a, b)


def run_sql(data_dir, sql):
    """Run DuckDB SQL on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert expected, "the tables give this comparison nothing to compare"
    assert df.columns == columns
    assert_rows_equal(df, expected)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df):
    """Execute the query and return its final physical plan, omitting the initial AQE plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_broadcast_join_keys(df):
    """Return the join key column names of the broadcast hash joins in the executed plan."""
    joins = re.findall(r"BroadcastHashJoin .*", get_executed_plan(df))
    return set(re.findall(r"(\w+)#\d+", " ".join(joins)))
