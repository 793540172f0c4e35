"""Fit the ensemble's two base models, each once on the full training set.

``train_df`` has a ``features`` vector column and a ``label`` column with the class index.
"""

from threading import Event

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from listenlab.models.forest import Forest
from listenlab.models.growing import train_distributed_forest
from listenlab.models.network import count_network_tasks, train_network
from listenlab.models.settings import TrainingSettings
from listenlab.session import run_concurrently
from listenlab.sources.filesystem import discard, materialize

# MLlib builds forests on the driver, so use it only if the worst-case size is within this limit.
MAX_DRIVER_FOREST_BYTES = 192 * 2**20
# Above this row count, MLlib's passes over the data cost more than launching weighted training.
MAX_UNWEIGHTED_ROWS = 40_000

_DRIVER_NODE_BYTES = 256


def fit_base_models(
    train_df: DataFrame, counts_df: DataFrame, classes: int, settings: TrainingSettings
) -> tuple[Forest, MultilayerPerceptronClassificationModel]:
    """Fit both base models concurrently, with MLlib for small inputs and weighted rows otherwise.

    ``counts_df`` holds each distinct ``point`` and ``label`` in the training set with its
    ``count``, so ``train_df`` is never evaluated for large inputs.
    """
    spark, counts_df = train_df.sparkSession, materialize(counts_df)
    num_distinct, total_count = counts_df.selectExpr("count(*)", "sum(count)").first()
    network_ready = Event()

    def get_reserved_cores() -> int:
        # Without reserved cores, the network's short tasks would queue behind the forest's long
        # ones and then leave most cores idle.
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = count_network_tasks(num_distinct, num_cores, settings)
        return (
            num_tasks
            if total_count > MAX_UNWEIGHTED_ROWS and 2 * num_tasks <= num_cores
            else 0
        )

    def run_forest_training() -> Forest:
        max_nodes = 2 * settings.trees * min(num_distinct, 2**settings.max_depth)
        if max_nodes * (_DRIVER_NODE_BYTES + 8 * classes) > MAX_DRIVER_FOREST_BYTES:
            network_ready.wait()
            return train_distributed_forest(
                counts_df, classes, settings, get_reserved_cores()
            )
        return Forest.of(spark, fit_forest(train_df, settings))

    def run_network_training() -> MultilayerPerceptronClassificationModel:
        try:
            if total_count > MAX_UNWEIGHTED_ROWS:
                return train_network(counts_df, classes, settings, network_ready.set)
        finally:
            network_ready.set()
        return fit_network(train_df, classes, settings)

    models = run_concurrently(spark, run_forest_training, run_network_training)
    discard(counts_df)
    return tuple(models)


def fit_forest(
    train_df: DataFrame, settings: TrainingSettings
) -> RandomForestClassificationModel:
    """Fit the random forest with MLlib, training each tree on a bootstrap sample."""
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minWeightFractionPerNode=settings.min_leaf_share,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=settings.seed,
    )
    return forest.fit(train_df)


def fit_network(
    train_df: DataFrame, classes: int, settings: TrainingSettings
) -> MultilayerPerceptronClassificationModel:
    """Fit the multilayer perceptron with MLlib's L-BFGS solver."""
    network = MultilayerPerceptronClassifier(
        layers=[len(settings.features), *settings.hidden_layers, classes],
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
        seed=settings.seed,
    )
    return network.fit(train_df)
