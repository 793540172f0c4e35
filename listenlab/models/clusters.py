"""K-means clustering of tracks by audio features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, struct

from listenlab.features import MODEL_FEATURES
from listenlab.functions.randomness import DEFAULT_SEED
from listenlab.models.scaling import Scaler
from listenlab.models.splitting import repartition_for_training
from listenlab.operators.joins import skew_join
from listenlab.session import cached
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_at_least

# K-means has converged once no centroid moves farther than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 200


def assign_clusters(
    tracks: DataFrame, num_clusters: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each track's ``uri``, standardized features and zero-based ``cluster`` id."""
    require_at_least("clusters", num_clusters, 2)
    scaler = Scaler.fit(tracks, MODEL_FEATURES)
    standardized = scaler.transform(tracks.select("uri", *MODEL_FEATURES))
    if tracks.isEmpty():
        return standardized.withColumn("cluster", lit(0))

    points = repartition_for_training(standardized, ["uri"])
    points = points.withColumn("features", array_to_vector(array(*MODEL_FEATURES)))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster",
    )
    with cached(points):
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) < num_clusters:
            # With many duplicates, the default two k-means|| initialization steps miss rare points.
            model = kmeans.setInitSteps(2 * num_clusters).fit(points)
        return materialize(model.transform(points).drop("features"))


def cluster_centres(assignments: DataFrame) -> DataFrame:
    """Return each cluster's number of ``tracks`` and the mean of each standardized feature."""
    means = (avg(name).alias(name) for name in MODEL_FEATURES)
    return assignments.groupBy("cluster").agg(count("*").alias("tracks"), *means)


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return each track's ``cluster`` and Euclidean ``distance`` to that cluster's centroid."""
    centroid_structs = centroids.select(
        "cluster", struct(*MODEL_FEATURES).alias("centre")
    )
    squared_distance = sum(
        (col(name) - col("centre")[name]) ** 2 for name in MODEL_FEATURES
    )
    with_centroid = skew_join(assignments, centroid_structs, ["cluster"])
    return with_centroid.select(
        "uri", "cluster", sqrt(squared_distance).alias("distance")
    )
