"""Helpers for quoting column names and building small DataFrames from literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and other special characters are treated literally."""
    return f"`{name.replace('`', '``')}`"


def create_literal_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from literals without Python workers. Columns are positional."""
    structs = (struct(*map(lit, row)) for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
