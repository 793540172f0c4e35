"""High-water mark tracking, so that incremental updates process only changed data."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from listenlab.operators import popularity
from listenlab.operators.joins import build_key_filter
from listenlab.plans.inputs import LISTENER_KEY, LISTENER_TRACK_KEY
from listenlab.sources.filesystem import materialize
from listenlab.sources.incremental import DELETED, KeyedTable
from listenlab.sources.outputs import VersionedOutput


@dataclass(frozen=True)
class Extent:
    """Row count (``plays``) and maximum ``play_seq`` (``last_seq``) of a play history."""

    plays: int
    last_seq: int | None

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions that compute these fields from plays."""
        return [count("*").alias("plays"), F.max("play_seq").alias("last_seq")]

    def continued(self, num_added: int) -> "Extent":
        """Return the extent after appending ``num_added`` consecutively numbered plays."""
        return (
            Extent(self.plays + num_added, (self.last_seq or 0) + num_added)
            if num_added
            else self
        )


@dataclass(frozen=True)
class IncrementalUpdate:
    """The batch ID (``batch``) and metadata (``notes``) that a run writes to a table.

    ``is_new`` is a predicate for plays that the previous batch did not process. It is ``None`` if
    there is no previous batch, the settings changed, or history changes were not append-only.
    """

    batch: int
    notes: dict[str, Any]
    is_new: Column | None

    @classmethod
    def of(
        cls,
        output: VersionedOutput,
        plays: DataFrame,
        fingerprints: dict,
        extent: Extent | None = None,
        **settings: Any,
    ) -> Self:
        """Plan the next update, reusing the last batch ID if inputs and settings are unchanged.

        If the ``extent`` of the plays is provided, only the new plays need to be counted.
        """
        metadata = {"inputs": fingerprints, "settings": settings}
        batch = max(output.versions(), default=-1)
        if not metadata.items() <= output.notes().items():
            batch += 1
        prev_metadata = output.notes(batch - 1)
        is_new = _is_after_seq(prev_metadata.get("last_seq"))
        same_settings = prev_metadata.get("settings") == settings
        if extent is None:
            *extent_values, new_count = plays.agg(
                *Extent.aggregates(), count_if(is_new)
            ).first()
            extent = Extent(*extent_values)
        else:
            new_count = plays.filter(is_new).count() if same_settings else extent.plays
        is_incremental = (
            same_settings and prev_metadata.get("plays") == extent.plays - new_count
        )
        return cls(batch, metadata | asdict(extent), is_new if is_incremental else None)

    def listeners(
        self, plays: DataFrame, *other_dfs: DataFrame
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a key filter for listeners with new ``plays`` or any rows in ``other_dfs``."""
        if self.is_new is None:
            return lambda df: df
        affected_listeners = plays.filter(self.is_new).select(*LISTENER_KEY)
        for df in other_dfs:
            affected_listeners = affected_listeners.union(df.select(*LISTENER_KEY))
        return build_key_filter(affected_listeners)

    def relabel(
        self,
        labels_table: KeyedTable,
        new_labels: DataFrame,
        listener_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Write and return the diff between stored and new labels for the filtered listeners."""
        changes = popularity.diff_labels(
            labels_table.read(self.batch, listener_filter), new_labels, LISTENER_KEY
        )
        changes = materialize(changes)
        delta = changes.select(
            *LISTENER_TRACK_KEY, "new.*", isnull("new").alias(DELETED)
        )
        labels_table.write(delta, self.batch, **self.notes)
        return changes


def _is_after_seq(last_seq: int | None) -> Column:
    """Match plays with a later or null ``play_seq``, using a predicate that allows file pruning."""
    if last_seq is None:
        return lit(True)
    return (col("play_seq") > last_seq) | col("play_seq").isNull()
