"""Tests for distributed random forest training on the executors, using synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, expr, get

from listenlab.models import forest, growing, members, subtrees
from listenlab.models.ensemble import Ensemble
from listenlab.models.forest import Forest
from listenlab.models.settings import TrainingSettings
from tests.support import assert_rows_equal, make_df, collect_tuples

SMALL_FOREST_SETTINGS = TrainingSettings(trees=3)


def predict_probabilities(model, points_df):
    predictions_df = model.with_probabilities(
        points_df.select("point").distinct(), col("point"), "shares"
    )
    return np.array(
        [probabilities for _, probabilities in sorted(predictions_df.collect())]
    )


def test_forest_too_large_for_driver_uses_distributed_training(
    spark, monkeypatch, tmp_path
):
    monkeypatch.delattr(members, "RandomForestClassifier")
    genre_expr = (
        "CASE WHEN id < 5 THEN 'rare' WHEN x > 9 THEN 'rock' ELSE 'folk' END AS genre"
    )
    feature_exprs = "id % 30 AS x", "int(id < 5) AS y", "id div 30 AS z"
    train_df = spark.range(3_000).selectExpr("id", *feature_exprs, genre_expr)
    settings = TrainingSettings(
        ["x", "y", "z"], "genre", hidden_layers=(4,), max_iterations=1
    )
    Ensemble.fit(train_df, ["id"], settings).save(spark, str(tmp_path))
    model = Ensemble.load(spark, str(tmp_path))
    assert model.forest.nodes.select("tree").distinct().count() == 200
    predictions_df = model.member_predictions(train_df).filter("member = 'forest'")
    assert predictions_df.filter("prediction = genre").count() == 3_000


@pytest.mark.parametrize(("depth", "min_leaf"), [(30, 1), (2, 1), (30, 40)])
def test_subtree_matches_mllib_decision_tree(spark, depth, min_leaf):
    rng = np.random.default_rng(0)
    bins = rng.integers(20, size=(500, 1))
    labels = rng.integers(4, size=500)
    rows = zip(bins / 1, (labels / 1).tolist(), strict=True)
    train_df = make_df(spark, "point array<double>, label double", rows)
    train_df = train_df.withColumn("features", array_to_vector("point"))
    mllib_tree = DecisionTreeClassifier(
        maxDepth=depth, minInstancesPerNode=min_leaf
    ).fit(train_df)
    expected = dict(
        collect_tuples(
            mllib_tree.transform(train_df),
            get("point", 0),
            vector_to_array("probability"),
        )
    )

    bin_edges = np.arange(subtrees.MAX_BINS)[None] + 0.5
    votes = np.zeros((20, 4))
    subtree = subtrees.grow_subtree(
        [bins, labels, np.ones(500)], bin_edges, 4, depth, min_leaf, rng
    )
    subtrees.add_votes(votes, subtree, np.arange(20.0)[:, None], np.arange(20))
    assert votes == pytest.approx(np.array([expected[value] for value in range(20)]))


def test_training_respects_task_row_limit_without_losing_rows(spark, monkeypatch):
    original_grow_subtree = growing.grow_subtree

    def grow_subtree_with_row_limit(rows, *args):
        if len(rows[0]) > 150:
            raise MemoryError
        return original_grow_subtree(rows, *args)

    monkeypatch.setattr(growing, "MAX_TASK_ROWS", 150)
    monkeypatch.setattr(growing, "grow_subtree", grow_subtree_with_row_limit)
    labels = np.random.default_rng(0).integers(3, size=400)
    rows = [
        ([n // 20 / 1, n % 20 / 1], float(label), 50) for n, label in enumerate(labels)
    ]
    points_df = make_df(spark, "point array<double>, label double, count long", rows)
    model = growing.train_distributed_forest(points_df, 3, SMALL_FOREST_SETTINGS)
    probabilities = predict_probabilities(model, points_df)
    assert np.mean(probabilities.argmax(axis=1) == labels) == 1
    serialized_subtrees = collect_tuples(
        model.nodes.dropna(subset="subtree"), "subtree"
    )
    total_weight = sum(
        subtrees.deserialize_arrays(subtree)[-1].sum()
        for (subtree,) in serialized_subtrees
    )
    assert total_weight == pytest.approx(3 * 400 * 50, rel=0.02)

    retrained_model = growing.train_distributed_forest(
        points_df.repartition(3), 3, SMALL_FOREST_SETTINGS
    )
    assert sorted(collect_tuples(retrained_model.nodes)) == sorted(
        collect_tuples(model.nodes)
    )
    monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 0)
    assert predict_probabilities(retrained_model, points_df) == pytest.approx(
        probabilities
    )


def test_input_within_task_row_limit_is_not_shuffled_per_tree(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tree gathered its rows from a shuffle")

    monkeypatch.setattr(growing, "_gathered", fail_if_called)
    columns = "array(id / 1) AS point", "double(id < 9) AS label", "50L AS count"
    points_df = spark.range(20).selectExpr(*columns)
    model = growing.train_distributed_forest(
        points_df, 2, replace(SMALL_FOREST_SETTINGS, trees=37)
    )
    assert sorted(collect_tuples(model.nodes, "tree", "node")) == [
        (tree, 1) for tree in range(37)
    ]
    assert predict_probabilities(model, points_df)[:, 1].tolist() == [1] * 9 + [0] * 11


def test_concurrent_training_reserves_network_task_slot_and_yields_same_trees(
    spark, monkeypatch
):
    original_each_of = growing.each_of
    task_counts = []

    def record_task_count(count):
        task_counts.append(count)
        return original_each_of(count)

    monkeypatch.setattr(growing, "each_of", record_task_count)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(members, "MAX_DRIVER_FOREST_BYTES", 0)
    monkeypatch.setattr(members, "train_network", lambda *_: None)
    columns = "array(id / 1) AS point", "double(id % 3 = 0) AS label", "5000L AS count"
    points_df = spark.range(20).selectExpr(*columns)
    settings = replace(SMALL_FOREST_SETTINGS, trees=9)
    concurrent_forest, _ = members.fit_base_models(points_df, points_df, 2, settings)
    sequential_forest, _ = members.fit_base_models(
        points_df, points_df, 2, replace(settings, fitting_tasks=3)
    )
    assert task_counts == [3, 4]
    assert sorted(collect_tuples(concurrent_forest.nodes)) == sorted(
        collect_tuples(sequential_forest.nodes)
    )


@pytest.mark.parametrize("max_depth", [0, 30])
def test_large_unsplittable_node_becomes_leaf(spark, monkeypatch, max_depth):
    monkeypatch.setattr(growing, "MAX_TASK_ROWS", 1)
    rows = [([1.0], 0.0, 30_000), ([1.0], 1.0, 90_000)]
    points_df = make_df(spark, "point array<double>, label double, count long", rows)
    model = growing.train_distributed_forest(
        points_df, 2, replace(SMALL_FOREST_SETTINGS, max_depth=max_depth)
    )
    assert predict_probabilities(model, points_df)[0] == pytest.approx(
        [0.25, 0.75], abs=0.01
    )


def test_loads_forest_saved_with_one_row_per_leaf(spark, tmp_path):
    schema = "tree int, node int, feature int, threshold double, left int, right int"
    nodes = [
        (0, 0, 0, 0.5, 1, 2, [3.0, 3.0]),
        (0, 1, -1, None, -1, -1, [3.0, 1.0]),
        (0, 2, -1, None, -1, -1, [0.0, 2.0]),
    ]
    make_df(spark, f"{schema}, weights array<double>", nodes).write.parquet(
        f"{tmp_path}/forest"
    )
    model = Forest.load(spark, f"{tmp_path}/forest")
    point_col = expr("array(id / 1)")
    predictions_df = model.with_probabilities(spark.range(2), point_col, "shares")
    assert_rows_equal(
        predictions_df.selectExpr("id", "shares[1]"), [(0, 0.25), (1, 1.0)]
    )
