"""Test the model components on small synthetic datasets with a known signal."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, expr, lit, posexplode

from listenlab.features import MODEL_FEATURES
from listenlab.models import forest, members, metrics, personal, splitting
from listenlab.models.ensemble import (
    Ensemble,
    SingleClassError,
    most_probable_class,
    soft_vote,
)
from listenlab.models.forest import Forest
from listenlab.models.scaling import Scaler
from listenlab.models.settings import TrainingSettings
from tests.support import (
    SMALL_MODEL,
    assert_rows_equal,
    make_df,
    group_by_key,
    records,
    collect_tuples,
)

SETTINGS = replace(SMALL_MODEL, features=("signal", "noise", "constant"))


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(300).selectExpr(
        "id",
        "int(id % 2) AS popularity",
        "100 + 50 * popularity + pmod(hash(id), 40) / 1 AS signal",
        "hash(id, 1) / 1e9 AS noise",
        "0.1d AS constant",
    )


@pytest.fixture(scope="module")
def model(examples):
    return Ensemble.fit(examples, ["id"], SETTINGS)


@pytest.mark.parametrize(
    ("count", "expected"), [(0, 0), (1, 0), (150, 123), (100_001, 82_000)]
)
def test_train_size_is_exact_fraction_rounded_down(spark, count, expected):
    split_df = splitting.train_test_split(spark.range(count), ["id"])
    assert splitting.filter_train_rows(split_df).count() == expected
    assert splitting.filter_test_rows(split_df).count() == count - expected


def test_split_depends_on_the_seed_and_not_on_partitioning(spark):
    def get_holdout_rows(df, seed):
        return set(
            collect_tuples(
                splitting.filter_test_rows(
                    splitting.train_test_split(df, ["id"], seed=seed)
                )
            )
        )

    df = spark.range(375)
    assert (
        get_holdout_rows(df, 42)
        == get_holdout_rows(df.repartition(5), 42)
        != get_holdout_rows(df, 43)
    )
    with pytest.raises(ValueError, match="train_share"):
        splitting.train_test_split(df, ["id"], train_share=1.0)


def test_scaler_uses_only_training_statistics(spark, workspace):
    df = make_df(spark, "x int, constant double", [(1, 0.1), (3, 0.1), (5, 2.1)])
    scaler = Scaler.fit(df.filter("x < 5"), ["x", "constant"])
    assert_rows_equal(scaler.transform(df), [(-1.0, 0.0), (1.0, 0.0), (3.0, 2.0)])
    assert (
        Scaler.from_table(workspace.publish("scaler", scaler.to_table(spark))) == scaler
    )
    assert (
        collect_tuples(Scaler.fit(df.filter("x > 5"), ["x"]).transform(df), "x")
        == [(None,)] * 3
    )


def test_soft_vote_tie_resolves_to_first_class(spark):
    probabilities = [([0.75, 0.25], [0.25, 0.75]), ([0.75, 0.25], [0.0, 1.0])]
    votes_df = make_df(spark, "a array<double>, b array<double>", probabilities)
    assert collect_tuples(
        votes_df, most_probable_class(soft_vote("a", "b"), ["no", "yes"])
    ) == [("no",), ("yes",)]


def test_classification_report_matches_hand_computed_values(spark):
    df = make_df(
        spark,
        "popularity int, prediction int",
        [(1, 1), (1, 0), (1, 0), (0, 0), (0, 0)],
    )
    confusion_df = metrics.confusion_counts(df, classes=[0, 1])
    assert_rows_equal(confusion_df, [(0, 0, 2), (0, 1, 0), (1, 0, 2), (1, 1, 1)])
    assert_rows_equal(
        metrics.classification_report(confusion_df),
        [
            ("0", 2, 4, 2, 1 / 2, 1.0, 2 / 3, 0.6),
            ("1", 3, 1, 1, 1.0, 1 / 3, 1 / 2, 0.6),
            ("macro", 5, 5, 3, 3 / 4, 2 / 3, 7 / 12, 0.6),
            ("weighted", 5, 5, 3, 4 / 5, 0.6, 17 / 30, 0.6),
        ],
    )


def test_absent_class_has_zero_f1(spark):
    df = make_df(spark, "popularity int, prediction int", [(1, 1), (0, None)])
    report_df = metrics.classification_report(
        metrics.confusion_counts(df, classes=[0, 1])
    )
    expected = {"0": 0.0, "1": 1.0, "macro": 0.5, "weighted": 1.0}
    assert dict(collect_tuples(report_df, "scope", "f1")) == expected


def test_fit_rejects_single_class_and_missing_values(examples):
    with pytest.raises(SingleClassError, match="at least two classes of 'popularity'"):
        Ensemble.fit(examples.filter("popularity = 1"), ["id"], SETTINGS)
    with pytest.raises(ValueError, match="missing values"):
        Ensemble.fit(examples.withColumn("noise", lit(math.nan)), ["id"], SETTINGS)


def test_score_is_invariant_to_batch_reload_and_column_order(
    spark, model, examples, tmp_path
):
    model.save(spark, str(tmp_path))
    reloaded = Ensemble.load(spark, str(tmp_path))
    single_row_df = examples.filter("id = 7").select(*reversed(examples.columns))
    batch_scores = dict(collect_tuples(model.score(examples), "id", "score"))
    assert collect_tuples(reloaded.score(single_row_df), "score") == [
        (batch_scores[7],)
    ]


def test_fitting_does_not_depend_on_partitioning(model, examples):
    refitted = Ensemble.fit(examples.repartition(3), ["id"], SETTINGS)
    assert_rows_equal(refitted.score(examples), collect_tuples(model.score(examples)))


@pytest.mark.parametrize("count", [99, 5_000, 25_000])
def test_ensemble_members_are_fitted_on_all_rows(spark, monkeypatch, count):
    original_fit, input_sizes = Estimator.fit, {}

    def spy_fit(estimator, train_df):
        member = original_fit(estimator, train_df)
        input_sizes[member] = train_df.count(), train_df.rdd.getNumPartitions()
        return member

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    df = spark.range(count).selectExpr(
        "id", "int(id % 2) AS popularity", "id % 10 / 1 AS x"
    )
    fitted = Ensemble.fit(
        df, ["id"], replace(SMALL_MODEL, features=["x"], fitting_tasks=3)
    )
    assert (
        fitted.network in input_sizes and list(input_sizes.values()) == [(count, 3)] * 2
    )


def test_default_forest_can_predict_a_rare_class(spark):
    genre_expr = "CASE WHEN id BETWEEN 2000 AND 2004 THEN 'rare' ELSE string(id div 500) END AS genre"
    df = spark.range(5_000).selectExpr(
        "id", genre_expr, "id div 500 AS x", "int(genre = 'rare') AS y"
    )
    settings = TrainingSettings(
        ["x", "y"], "genre", trees=9, hidden_layers=(4,), max_iterations=1
    )
    fitted = Ensemble.fit(df, ["id"], settings)
    predictions_df = fitted.member_predictions(df.filter("genre = 'rare'"))
    assert (
        collect_tuples(predictions_df.filter("member != 'network'"), "prediction")
        == [("rare",)] * 10
    )


@pytest.mark.parametrize("grove_bytes", [forest.MAX_GROVE_BYTES, 8_000, 1])
def test_node_table_probabilities_match_fitted_forest(spark, monkeypatch, grove_bytes):
    monkeypatch.setattr(forest, "MAX_GROVE_BYTES", grove_bytes)
    monkeypatch.setattr(forest, "_POINTS_PER_TASK", 3)
    values_expr = "array(id % 7 / 1, hash(id) / 1) AS values"
    df = spark.range(200).selectExpr(
        "id", "double(pmod(hash(id, 1), 3)) AS label", values_expr
    )
    df = df.withColumn("features", array_to_vector("values"))
    fitted = members.fit_forest(df, replace(SMALL_MODEL, max_depth=6))
    actual_df = Forest.of(spark, fitted).with_probabilities(df, col("values"), "shares")
    expected_df = fitted.transform(df).select(
        "id", posexplode(vector_to_array("probability"))
    )
    assert_rows_equal(
        actual_df.select("id", posexplode("shares")), collect_tuples(expected_df)
    )


def test_oversized_forest_gives_same_scores_without_broadcast(
    model, examples, monkeypatch
):
    df = examples.union(examples.filter("id < 9"))
    expected = collect_tuples(model.score(df))
    monkeypatch.setattr(forest, "MAX_GROVE_BYTES", 500)
    monkeypatch.delattr(Forest, "_broadcast")
    oversized_model = replace(model, forest=Forest(model.forest.nodes))
    assert_rows_equal(oversized_model.score(df), expected)
    assert_rows_equal(oversized_model.score(df.filter("id < 0")), [])


def test_deduplicated_scoring_matches_per_row_scoring(model, examples):
    duplicated_df = examples.union(examples.withColumn("id", -col("id")))
    assert_rows_equal(
        model.score_shared(duplicated_df), collect_tuples(model.score(duplicated_df))
    )


def test_subdividing_oversized_histogram_bucket_gives_same_split(spark, monkeypatch):
    expected = collect_tuples(splitting.train_test_split(spark.range(3_000), ["id"]))
    monkeypatch.setattr(splitting, "_HISTOGRAM_BITS", 3)
    monkeypatch.setattr(splitting, "_MAX_SORTED_ROWS", 20)
    assert_rows_equal(splitting.train_test_split(spark.range(3_000), ["id"]), expected)


def test_any_column_can_be_the_target(examples):
    df = examples.withColumn("mood", expr("if(popularity = 1, 'bright', 'calm')"))
    scored_rows = records(
        Ensemble.fit(df, ["id"], replace(SETTINGS, target="mood")).score(df)
    )
    assert all(
        row["prediction"] == row["mood"] and row["score"] > 0.5 for row in scored_rows
    )


def test_listener_models_are_independent_and_skip_single_class_listeners(spark):
    rng = random.Random(0)
    label_fns = {1: lambda n: n % 2, 2: lambda n: 1 - n % 2, 3: lambda n: 1}
    tracks = [
        {name: rng.random() for name in MODEL_FEATURES}
        | {"energy": n % 2, "danceability": n % 2 + rng.random() / 9, "valence": 0.3}
        | {"listener_id": listener, "track": n, "popularity": label_fn(n)}
        for listener, label_fn in label_fns.items()
        for n in range(20)
    ]
    schema = "listener_id long, track int, popularity int"
    df = make_df(
        spark,
        ", ".join([schema, *(f"{name} double" for name in MODEL_FEATURES)]),
        tracks,
    )

    def fit_and_score(input_df):
        split_df = splitting.train_test_split_by_group(
            input_df, "listener_id", ["listener_id", "track"]
        )
        models = personal.fit_listener_models(splitting.filter_train_rows(split_df))
        scored_df = personal.score_with_listener_models(split_df, models).orderBy(
            "track"
        )
        return group_by_key(records(scored_df), "listener_id")

    rows_by_listener = fit_and_score(df)
    assert all(
        sum(r["split"] == "train" for r in rows) == 16
        for rows in rows_by_listener.values()
    )
    assert all(
        row["prediction"] == row["popularity"]
        for row in rows_by_listener[1] + rows_by_listener[2]
    )
    assert all(row["score"] is row["prediction"] is None for row in rows_by_listener[3])
    assert fit_and_score(df.filter("listener_id = 2"))[2] == rows_by_listener[2]
