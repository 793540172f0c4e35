"""Argument validation helpers that fail fast with a clear message before any job starts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from ``df``."""
    available = df.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {available}")


def require_at_least(name: str, value: int, minimum: int) -> None:
    """Raise ``ValueError`` if the argument ``name`` is below its minimum."""
    if value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, not {value}")
