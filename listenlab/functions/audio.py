"""Flatten the music service's nested records into audio feature columns.

NaN marks a missing value and is converted to null, so aggregates skip it instead of propagating it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SQL expression for the source array of each audio analysis mean.
_MEAN_SOURCE_EXPRS = {
    "mean_bar_duration": "bars.duration",
    "mean_pitches": "flatten(segments.pitches)",
    "mean_max_loudness": "segments.loudness_max",
    "mean_timbre": "flatten(segments.timbre)",
    "mean_tatums": "tatums.duration",
}


def _array_mean(array_expr: str) -> Column:
    """Return the mean of an array, or null if it is null, empty or contains a null or NaN."""
    sum_expr = f"aggregate({array_expr}, 0d, (so_far, value) -> so_far + value)"
    return F.expr(f"nanvl(try_divide({sum_expr}, array_size({array_expr})), null)")


def audio_feature_columns(df: DataFrame) -> list[Column]:
    """Return one column per ``audio_features`` field, including any beyond the standard eight."""

    def extract_field(name: str, data_type: str) -> Column:
        field_path = f"audio_features.`{name}`"
        value_expr = (
            f"nanvl({field_path}, null)" if data_type == "double" else field_path
        )
        return F.expr(f"{value_expr} AS `{name}`")

    return [extract_field(*field) for field in df.select("audio_features.*").dtypes]


def analysis_mean_columns() -> list[Column]:
    """Return the five unweighted means over the ``bars``, ``segments`` and ``tatums`` columns."""
    return [_array_mean(expr).alias(name) for name, expr in _MEAN_SOURCE_EXPRS.items()]
