"""Z-score standardization using statistics that are fitted once and saved with the model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from listenlab.functions.literals import create_literal_df
from listenlab.validation import require_columns

_COLUMNS = ("place", "feature", "mean", "deviation")


def feature_statistics(feature: str) -> Column:
    """Aggregate a feature to its ``mean`` and population standard ``deviation`` (1 if constant)."""
    x = f"`{feature}`"
    is_constant = f"min({x}) = max({x})"
    mean = f"if({is_constant}, min({x}), avg({x}))"
    stddev = f"if({is_constant}, 1, stddev_pop({x}))"
    return expr(f"struct({mean} AS mean, {stddev} AS deviation) AS {x}")


@dataclass(frozen=True)
class Scaler:
    """Mean and standard deviation by feature name. Both are None for a feature with no values."""

    statistics: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Compute the feature statistics of ``df`` in a single pass."""
        require_columns(df, features)
        stats_row = df.agg(*map(feature_statistics, features)).first()
        return cls({name: tuple(stats) for name, stats in stats_row.asDict().items()})

    def rounded(self) -> Self:
        """Return a copy rounded to 10 significant digits; later ones depend on summation order."""
        statistics = {
            name: tuple(float(f"{value:.10g}") for value in stats)
            for name, stats in self.statistics.items()
        }
        return replace(self, statistics=statistics)

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Restore a scaler from the output of ``to_table``."""
        rows = sorted(df.select(*_COLUMNS).collect())
        return cls({feature: (mean, stddev) for _, feature, mean, stddev in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature, for persistence."""
        rows = [
            (idx, name, *stats)
            for idx, (name, stats) in enumerate(self.statistics.items())
        ]
        df = create_literal_df(spark, rows).toDF(*_COLUMNS)
        return df.withColumns({name: col(name).cast("double") for name in _COLUMNS[2:]})

    def z_scores(self) -> dict[str, Column]:
        """Return the z-score expression for each feature."""
        return {
            name: (col(name) - mean) / stddev
            for name, (mean, stddev) in self.statistics.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score."""
        return df.withColumns(self.z_scores())

    def vector(self) -> Column:
        """Return all z-scores as one array column, in the order the features were fitted."""
        return array(*self.z_scores().values())
