"""Test that the join and ranking operators return correct results and handle data skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from listenlab.operators import joins, ranking
from listenlab.sources.filesystem import materialize
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    group_by_key,
    records,
    collect_tuples,
)

NUM_ROWS = 60_000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share a hot key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hit' WHEN id % 6 > 1 THEN string(id % 5000) END"
    )
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr("id", f"{key_expr} AS key")


def test_skew_join_enables_aqe_skew_handling_against_an_aggregate(skewed, configure):
    configure(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed.join(counts_df, "key", "left"))
    assert "skew=true" in get_executed_plan(joins.skew_join(skewed, counts_df, ["key"]))


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same type"):
        joins.skew_join(spark.range(1), make_df(spark, "id int", [(0,)]), ["id"])


def test_salted_join_distributes_hot_and_null_keys_evenly(skewed, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    counts_df = skewed.groupBy("key").count()
    assert joins.find_hot_keys(skewed, "key") == [("hit", pytest.approx(0.5, abs=0.1))]

    joined_df = joins.salted_join(skewed, counts_df, "key", spread_by="id")
    assert set(collect_tuples(joined_df)) == set(
        collect_tuples(skewed.join(counts_df, "key", "left"))
    )
    partitions = group_by_key(
        records(joined_df.withColumn("task", spark_partition_id())), "task"
    )
    assert sum(map(len, partitions.values())) == NUM_ROWS
    assert max(map(len, partitions.values())) < NUM_ROWS / 5


def test_key_filter_is_skipped_above_broadcast_key_limit(spark, monkeypatch):
    df = spark.range(10)
    keys_df = make_df(spark, "id long", [(1,), (1,), (2,), (99,)])
    assert_rows_equal(joins.build_key_filter(keys_df)(df), [(1,), (2,)])
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    assert joins.build_key_filter(keys_df)(df) is df


def test_key_filter_pushes_down_small_key_sets_and_respects_byte_limit(
    spark, monkeypatch
):
    df = materialize(spark.range(1_000))
    assert "PushedFilters: [In(id" in get_executed_plan(
        joins.build_key_filter(spark.range(3))(df)
    )
    assert_rows_equal(
        joins.build_key_filter(spark.range(500))(df), collect_tuples(spark.range(500))
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEY_BYTES", 1_000)
    assert joins.build_key_filter(spark.range(500))(df) is df


def test_group_totals_treat_null_as_a_group(spark):
    df = make_df(spark, "g string, x int", [("a", 1), ("a", 2), (None, 4), (None, 8)])
    aggregations = [F.sum("x").alias("sum")]
    group_totals_df = joins.with_group_totals(df, aggregations, ["g"]).select(
        "x", "totals.sum"
    )
    assert_rows_equal(group_totals_df, [(1, 3), (2, 3), (4, 12), (8, 12)])
    assert (
        collect_tuples(joins.with_group_totals(df, aggregations), "totals.sum")
        == [(15,)] * 4
    )


@pytest.mark.parametrize("k", [0, 3, 1_001, 25_000])
@pytest.mark.parametrize("by", [(), ("key",)])
def test_top_k_matches_full_sort_per_group(skewed, k, by):
    df = skewed.withColumn("score", col("id") % 7)
    sorted_rows = sorted(records(df), key=lambda row: (-row["score"], row["id"]))
    groups = group_by_key(sorted_rows, "key").values() if by else [sorted_rows]
    expected = {
        (row["id"], rank) for group in groups for rank, row in enumerate(group[:k], 1)
    }
    ranked_df = ranking.top_k(df, k, [desc("score"), "id"], by)
    assert sorted(collect_tuples(ranked_df, "id", "position")) == sorted(expected)


@pytest.mark.parametrize("k", [10, 1_001, 5_000])
def test_top_k_applies_group_limit_before_shuffle(skewed, k):
    assert f"row_number(), {k}, Partial" in get_executed_plan(
        ranking.top_k(skewed, k, ["id"], ["key"])
    )


def test_random_row_number_is_a_permutation_independent_of_partitioning(spark):
    def get_positions(df, seed):
        return dict(
            collect_tuples(
                ranking.with_random_row_number(df, ["id"], seed, "test"),
                "id",
                "position",
            )
        )

    baseline = get_positions(spark.range(5_000), 1)
    assert sorted(baseline.values()) == list(range(1, 5_001))
    assert get_positions(spark.range(5_000).repartition(3), 1) == baseline
    assert get_positions(spark.range(5_000), 2) != baseline
