"""Reproducible random train/test splits and repartitioning for training."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftright, struct, when

from listenlab.functions.randomness import DEFAULT_SEED, RANDOM_BITS, random_bits

# Fraction of the labelled rows used for training. The rest form the test set.
TRAIN_FRACTION = 0.82

# The histogram of random values has 2 ** 14 buckets, regardless of the row count.
_HISTOGRAM_BITS = 14
_MAX_SORTED_ROWS = 100_000


def _to_decimal_fraction(train_share: float) -> Decimal:
    """Validate and convert to ``Decimal``, since 0.82 * 150 in floating point is just under 123."""
    if not 0 < train_share < 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    return Decimal(str(train_share))


def _split_name(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")


def train_test_split(
    rows: DataFrame,
    key: Sequence[str],
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``train_share`` of the rows, rounded down, or ``test``.

    Each row gets a random value derived from its unique ``key``, and the smallest values form the
    training set. A histogram of the values locates the bucket containing the first test row. That
    bucket is subdivided until it is small enough to sort. Rows are then assigned by comparing them
    with that row's value, so the input rows are never shuffled.
    """
    fraction = _to_decimal_fraction(train_share)
    sort_key = struct(random_bits(seed, "split", key).alias("draw"), *key)
    candidates = rows.select(sort_key.alias("lot"))
    offset = None
    for shift in range(RANDOM_BITS - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        bucket = shiftright("lot.draw", shift)
        histogram = sorted(candidates.groupBy(bucket).count().collect())
        if not histogram:
            return rows.withColumn("split", lit("test"))
        cumulative_counts = [0, *accumulate(count for _, count in histogram)]
        offset = (
            math.floor(fraction * cumulative_counts[-1]) if offset is None else offset
        )
        index = bisect_right(cumulative_counts, offset) - 1
        bucket_id, count = histogram[index]
        candidates = candidates.filter(bucket == bucket_id)
        offset = offset - cumulative_counts[index]
        if count <= _MAX_SORTED_ROWS:
            break

    first_test_key = candidates.orderBy("lot").offset(offset).first()["lot"]
    cutoff = struct(*map(lit, first_test_key)).cast(dict(candidates.dtypes)["lot"])
    return rows.withColumn("split", _split_name(sort_key < cutoff))


def train_test_split_by_group(
    rows: DataFrame,
    by: str,
    key: Sequence[str],
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like ``train_test_split``, but per group. For bounded groups, such as a listener's labels."""
    window = Window.partitionBy(by)
    row_number = F.row_number().over(
        window.orderBy(random_bits(seed, "split", key), *key)
    )
    train_count = floor(
        F.count("*").over(window) * lit(_to_decimal_fraction(train_share))
    )
    return rows.withColumn("split", _split_name(row_number <= train_count))


def filter_train_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return rows.filter(col("split") == "train")


def filter_test_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return rows.filter(col("split") == "test")


def repartition_for_training(
    rows: DataFrame, key: Sequence[str], num_partitions: int = 0
) -> DataFrame:
    """Hash-partition by ``key`` and sort each partition. Defaults to one partition per core.

    MLlib samples per partition, so a seed only reproduces a model if partitioning is deterministic.
    """
    num_partitions = num_partitions or rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, *key).sortWithinPartitions(*key)
