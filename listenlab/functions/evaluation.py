"""Helpers that control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression. It does not push
    filters through a generator, and exploding a single-element array yields exactly one row.
    """
    return explode(array(expr))
