"""Helpers for reading a document table and splitting it into size-bounded partitions."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from listenlab.sources.filesystem import discard, materialize
from listenlab.validation import require_at_least, require_columns

MIN_SHARD_BYTES = 8 << 20
MAX_SHARD_BYTES = 128 << 20
MAX_BROADCAST_BOUNDARIES = 1_000_000

# Within the size limits above, each shard holds about this many bytes of text per other shard.
_BYTES_PER_SHARD_PAIR = 1_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the full document text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Build a key from ``doc_id`` and a text hash, to tell apart texts with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (as bytes) from rows with a non-null id."""
    require_columns(docs, ["doc_id", "text"])
    with_id_df = docs.filter(col("doc_id").isNotNull())
    return with_id_df.select(col("doc_id").cast("long"), text_bytes().alias("text"))


def assign_shards(
    docs: DataFrame, shard_bytes: int | None = None
) -> tuple[DataFrame, int]:
    """Return the output of ``select_docs_with_id`` with a ``shard`` column, and the shard count.

    Documents are hash-partitioned by id alone, so a retried task sees the same documents and
    duplicate texts are spread across shards. A task needs about 20 times the shard size in memory.
    The default shard size scales with the square root of the corpus size, clamped between
    ``MIN_SHARD_BYTES`` and ``MAX_SHARD_BYTES``.
    """
    texts_df = select_docs_with_id(docs)
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    if shard_bytes is None:
        target_bytes = math.isqrt(total_bytes * _BYTES_PER_SHARD_PAIR)
        shard_bytes = min(max(target_bytes, MIN_SHARD_BYTES), MAX_SHARD_BYTES)
    require_at_least("shard_bytes", shard_bytes, 1)
    num_shards = math.ceil(total_bytes / shard_bytes)
    return (
        texts_df.withColumn("shard", pmod(xxhash64("doc_id"), num_shards).cast("int")),
        num_shards,
    )


def assign_range_partitions(
    df: DataFrame, key_col: str, row_size: Column, target_size: int
) -> DataFrame:
    """Add a ``part`` column that splits the integer ``key_col`` into ranges of about ``target_size``.

    Partition ids increase with the key. A partition exceeds the target size by at most the rows of
    its last key. The input rows are shuffled only if there are more than
    ``MAX_BROADCAST_BOUNDARIES`` partitions.
    """
    require_at_least("the size of a part", target_size, 1)
    sizes_df = df.groupBy(key_col).agg(F.sum(row_size).alias("size"))
    sizes_df = materialize(
        sizes_df.repartitionByRange(key_col).withColumn("slice", spark_partition_id())
    )
    slice_totals_df = sizes_df.groupBy("slice").agg(F.sum("size").alias("total"))
    slice_offset = F.sum("total").over(Window.orderBy("slice")) - col("total")
    offset_in_slice = F.sum("size").over(
        Window.partitionBy("slice").orderBy(key_col)
    ) - col("size")
    assignments_df = sizes_df.join(
        slice_totals_df.select("slice", slice_offset.alias("earlier")), "slice"
    ).select(
        key_col, floor((col("earlier") + offset_in_slice) / target_size).alias("part")
    )
    boundaries = assignments_df.groupBy("part").agg(F.min(key_col).alias("first"))
    boundaries = (
        boundaries.limit(MAX_BROADCAST_BOUNDARIES + 1).toArrow().sort_by("part")
    )
    if len(boundaries) > MAX_BROADCAST_BOUNDARIES:
        return df.join(assignments_df, key_col)
    discard(sizes_df)
    partition_ids = boundaries["part"].to_numpy()
    lower_bounds = boundaries["first"].to_numpy()

    @arrow_udf("long")
    def lookup_partition(keys: pa.Array) -> pa.Array:
        return pa.array(
            partition_ids[
                np.searchsorted(lower_bounds[1:], keys.to_numpy(), side="right")
            ]
        )

    return df.withColumn("part", lookup_partition(key_col))
