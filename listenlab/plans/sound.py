"""Audio feature jobs: summary statistics, distributions, nearest neighbours and clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from listenlab.features import MODEL_FEATURES, PROFILE_FEATURES
from listenlab.functions.randomness import DEFAULT_SEED
from listenlab.models import clusters, similarity
from listenlab.operators import popularity, profiles, sketches
from listenlab.operators.neighbours import DEFAULT_REACH
from listenlab.plans.enrichment import complete_cases
from listenlab.plans.inputs import LISTENER_KEY, Inputs
from listenlab.sources.filesystem import materialize
from listenlab.sources.outputs import Workspace


def feature_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    features: Sequence[str] = PROFILE_FEATURES,
    by: Sequence[str] = (),
    normalize: bool = True,
) -> DataFrame:
    """Compute each scaled feature's mean and stddev over the complete rows of the feature CSV."""
    tracks = complete_cases(spark, data_dir, output_dir=output_dir)
    return profiles.describe_features(tracks, features, by, normalize)


def feature_profile_by_popularity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    features: Sequence[str] = PROFILE_FEATURES,
    group: str = "popularity",
) -> DataFrame:
    """Compare the scaled features of the most and least played tracks."""
    return feature_profile(
        spark, data_dir, output_dir=output_dir, features=features, by=[group]
    )


def listener_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listener's most and least played tracks, min-max scaled per listener."""
    group_columns = [*LISTENER_KEY, "popularity"]
    training_df = materialize(
        Inputs(spark, data_dir).training_rows().select(*group_columns, *MODEL_FEATURES)
    )
    scaled = profiles.min_max_scale(training_df, MODEL_FEATURES, within=LISTENER_KEY)
    return profiles.compute_feature_stats(scaled, MODEL_FEATURES, group_columns)


def genre_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unscaled feature's mean and stddev per genre, over all played tracks."""
    inputs = Inputs(spark, data_dir)
    tracks = inputs.enrich(popularity.count_tracks(inputs.plays()))
    return profiles.compute_feature_stats(tracks, by=["genre"])


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the audio features of all tracks to [0, 1]."""
    return profiles.min_max_scale(materialize(Inputs(spark, data_dir).profiles()))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature-label and pairwise correlations to find predictive and redundant features."""
    training_df = Inputs(spark, data_dir).training_rows()
    return profiles.compute_correlations(training_df, [*MODEL_FEATURES, "popularity"])


def taste_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year drift in each listener's mean audio features."""
    inputs = Inputs(spark, data_dir)
    return profiles.compute_yearly_drift(inputs.plays(), inputs.profiles())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each audio feature per year, over all plays."""
    inputs = Inputs(spark, data_dir)
    return sketches.yearly_feature_quantiles(inputs.plays(), inputs.profiles())


def similar_tracks(
    spark: SparkSession, data_dir: str, *, count: int = 10, reach: float = DEFAULT_REACH
) -> DataFrame:
    """Find each catalog track's nearest neighbours by audio features. ``reach=1`` is exact."""
    candidates = materialize(
        Inputs(spark, data_dir).candidates().select("uri", *MODEL_FEATURES)
    )
    return similarity.find_similar_tracks(candidates, count, reach)


def sound_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster catalog tracks by audio features, as a basis for mood playlists."""
    candidates = materialize(
        Inputs(spark, data_dir).candidates().select("uri", *MODEL_FEATURES)
    )
    assignments = clusters.assign_clusters(candidates, count, seed)
    workspace = Workspace.open(spark, output_dir)
    centroids = workspace.publish(
        "cluster_centres", clusters.cluster_centres(assignments)
    )
    return clusters.compute_centroid_distances(assignments, centroids)
