"""Soft-voting ensemble of a random forest and a neural network."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    exists,
    get,
    inline,
    isnan,
    lit,
    struct,
    zip_with,
)

from listenlab.functions.evaluation import with_pushdown_barrier
from listenlab.models.forest import Forest
from listenlab.models.members import fit_base_models
from listenlab.models.scaling import Scaler
from listenlab.models.settings import DEFAULT_TRAINING, TrainingSettings
from listenlab.models.splitting import repartition_for_training
from listenlab.operators.joins import skew_join
from listenlab.session import cached, release_finished_jobs, run_concurrently
from listenlab.sources import filesystem
from listenlab.validation import require_columns

MODEL_NAMES = ("forest", "network", "vote")
MAX_CLASSES = 5_000

# A track is classified as liked if its class 1 probability exceeds this threshold.
LIKE_THRESHOLD = 0.5


class SingleClassError(ValueError):
    """Raised when the training data contains fewer than two classes."""


def soft_vote(first: Column | str, second: Column | str) -> Column:
    """Return the unweighted element-wise mean of two class probability arrays."""
    return zip_with(first, second, lambda a, b: (a + b) / 2)


def most_probable_class(probabilities: Column | str, classes: Sequence) -> Column:
    """Return the class with the highest probability, breaking ties by order in ``classes``."""
    position = array_position(probabilities, array_max(probabilities)).cast("int")
    return get(lit(list(classes)), position - 1)


def binarize_score(score: str) -> Column:
    """Return 1 if the score exceeds ``LIKE_THRESHOLD`` and 0 otherwise, preserving nulls."""
    return (col(score) > LIKE_THRESHOLD).cast("int")


@dataclass(frozen=True)
class Ensemble:
    """A fitted ensemble. It stores its scaler, so a row's score is independent of its batch."""

    settings: TrainingSettings
    scaler: Scaler
    classes: list
    forest: Forest
    network: MultilayerPerceptronClassificationModel

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        settings: TrainingSettings = DEFAULT_TRAINING,
    ) -> Self:
        """Fit the scaler and both base models on all ``rows``, uniquely identified by ``key``."""
        require_columns(rows, [*settings.features, settings.target, *key])
        classes, scaler = run_concurrently(
            rows.sparkSession,
            lambda: _get_validated_classes(rows, settings),
            lambda: Scaler.fit(rows, settings.features),
        )
        # A value can fall exactly on a split threshold, where floating-point noise would decide
        # which branch it takes.
        scaler = scaler.rounded()

        class_index = (array_position(lit(classes), col(settings.target)) - 1).cast(
            "double"
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        scaled_features = scaler.vector()
        label = class_index.alias("label", metadata=label_metadata)
        point_counts = (
            rows.select(scaled_features.alias("point"), label)
            .groupBy("point", "label")
            .count()
        )
        train_df = repartition_for_training(rows, key, settings.fitting_tasks).select(
            array_to_vector(scaled_features).alias("features"), label
        )
        with cached(train_df):
            forest, network = fit_base_models(
                train_df, point_counts, len(classes), settings
            )
        release_finished_jobs(rows.sparkSession)
        return cls(settings, scaler, classes, forest, network)

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a ``probabilities`` struct with a class-ordered array for each of ``MODEL_NAMES``."""
        require_columns(rows, self.settings.features)
        scaled_features = self.scaler.vector()
        scored = self.forest.with_probabilities(rows, scaled_features, "_forest")
        scored = scored.withColumn("_features", array_to_vector(scaled_features))
        probability_only_params = {
            self.network.featuresCol: "_features",
            self.network.probabilityCol: "_network",
            self.network.rawPredictionCol: "",
            self.network.predictionCol: "",
        }
        scored = self.network.transform(scored, probability_only_params)
        base_probabilities = struct(
            col("_forest").alias("forest"),
            vector_to_array(col("_network")).alias("network"),
        )
        scored = scored.select(
            *rows.columns,
            with_pushdown_barrier(base_probabilities).alias("probabilities"),
        )
        vote = soft_vote("probabilities.forest", "probabilities.network")
        return scored.withColumn(
            "probabilities", col("probabilities").withField("vote", vote)
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``forest_score``, ``network_score``, their mean ``score`` and the ``prediction``.

        For a binary 0/1 target, the scores are probabilities of class 1. For any other target,
        they are probabilities of the predicted class.
        """
        vote_col = "probabilities.vote"
        if self.classes == [0, 1]:
            class_index = 1
            prediction = get(lit(self.classes), binarize_score("score"))
        else:
            class_index = most_probable_class(vote_col, range(len(self.classes)))
            prediction = most_probable_class(vote_col, self.classes)
        scored = self.probabilities(rows).select(
            "*",
            get("probabilities.forest", class_index).alias("forest_score"),
            get("probabilities.network", class_index).alias("network_score"),
            get(vote_col, class_index).alias("score"),
        )
        return scored.withColumn("prediction", prediction).drop("probabilities")

    def score_shared(self, rows: DataFrame) -> DataFrame:
        """Like ``score``, but score each distinct feature combination once and join it back.

        Intended for materialized data with many duplicate feature values, such as the labels of
        all listeners.
        """
        features = list(self.settings.features)
        join_key = struct(*features).alias("_inputs")
        scores = (
            self.score(rows.select(*features).distinct())
            .select("*", join_key)
            .drop(*features)
        )
        return skew_join(rows.select("*", join_key), scores, ["_inputs"]).drop(
            "_inputs"
        )

    def member_predictions(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per ``member`` model, with that model's ``prediction``."""
        predictions = [
            struct(
                lit(model_name).alias("member"),
                most_probable_class(f"probabilities.{model_name}", self.classes).alias(
                    "prediction"
                ),
            )
            for model_name in MODEL_NAMES
        ]
        return self.probabilities(rows).select(
            *rows.columns, inline(array(*predictions))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder, usually one from ``Output.new_version()``."""
        metadata = {
            "settings": asdict(self.settings),
            "statistics": self.scaler.statistics,
            "classes": self.classes,
        }
        filesystem.write_text(spark, f"{folder}/ensemble.json", json.dumps(metadata))
        run_concurrently(
            spark,
            lambda: self.forest.nodes.write.parquet(f"{folder}/forest"),
            lambda: self.network.save(f"{folder}/network"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model version, usually from ``Output.latest()``."""
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/ensemble.json"))
        scaler = Scaler(
            {name: tuple(stats) for name, stats in metadata["statistics"].items()}
        )
        forest, network = run_concurrently(
            spark,
            lambda: Forest.load(spark, f"{folder}/forest"),
            lambda: MultilayerPerceptronClassificationModel.load(f"{folder}/network"),
        )
        settings = TrainingSettings(**metadata["settings"])
        return cls(settings, scaler, metadata["classes"], forest, network)


def _get_validated_classes(rows: DataFrame, settings: TrainingSettings) -> list:
    """Validate the training data and return its sorted class labels."""
    target = settings.target
    has_missing_value = col(target).isNull() | exists(
        array(*settings.features), lambda value: value.isNull() | isnan(value)
    )
    missing_by_class = (
        rows.groupBy(target).agg(count_if(has_missing_value)).take(MAX_CLASSES + 1)
    )
    if any(missing_count for _, missing_count in missing_by_class):
        raise ValueError(
            "the training rows have missing values; drop incomplete rows first"
        )
    if len(missing_by_class) > MAX_CLASSES:
        raise ValueError(f"{target!r} has more than {MAX_CLASSES} classes")
    classes = sorted(label for label, _ in missing_by_class)
    if len(classes) < 2:
        raise SingleClassError(
            f"training needs at least two classes of {target!r}, not {classes}"
        )
    return classes
