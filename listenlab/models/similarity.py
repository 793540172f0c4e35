"""Track similarity based on the distance between standardized feature vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from listenlab.features import MODEL_FEATURES
from listenlab.models.scaling import Scaler
from listenlab.operators.joins import skew_join
from listenlab.operators.neighbours import DEFAULT_REACH, nearest
from listenlab.sources.filesystem import materialize


def _to_item_vectors(candidates: DataFrame, scaler: Scaler) -> DataFrame:
    return candidates.select(col("uri").alias("item"), scaler.vector().alias("vector"))


def find_similar_tracks(
    candidates: DataFrame, k: int = 10, reach: float = DEFAULT_REACH
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each track from ``get_scorable_tracks``."""
    items = _to_item_vectors(candidates, Scaler.fit(candidates, MODEL_FEATURES))
    self_pairs = items.select(col("item").alias("query"), "item")
    neighbours = nearest(
        items.withColumnRenamed("item", "query"), items, self_pairs, k, reach
    )
    return neighbours.withColumnsRenamed({"query": "uri", "item": "similar_uri"})


def recommend_from_favourites(
    favourites: DataFrame,
    plays: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Return the ``k`` unplayed candidates nearest to each listener's ``favourites`` centroid."""
    scaler = Scaler.fit(candidates, MODEL_FEATURES)
    query_col = col("listener_id").alias("query")
    means = favourites.groupBy(query_col).agg(
        *(avg(name).alias(name) for name in MODEL_FEATURES)
    )
    centroids = materialize(means.select("query", scaler.vector().alias("vector")))
    played = materialize(
        plays.select(query_col, col("track_uri").alias("item")).distinct()
    )

    neighbours = nearest(
        centroids, _to_item_vectors(candidates, scaler), played, k, reach
    )
    neighbours = neighbours.withColumnsRenamed({"query": "listener_id", "item": "uri"})
    return skew_join(neighbours, candidates, ["uri"]).select(
        "listener_id", "position", "uri", "track", "artist", "distance"
    )
