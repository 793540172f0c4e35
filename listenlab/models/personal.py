"""Per-listener preference models, all fitted in a single aggregation.

A listener has about as many labelled tracks as there are features, far too few for a random forest
or a neural network. Each model is a diagonal linear discriminant: a feature's weight is the
difference between its means for the listener's most and least played tracks, relative to its
within-class variance. A model is stored as one row, with an ``intercept`` and a struct of ``mean``,
``deviation`` and ``weight`` per feature.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from listenlab.features import MODEL_FEATURES
from listenlab.models.ensemble import LIKE_THRESHOLD, binarize_score
from listenlab.models.scaling import feature_statistics
from listenlab.operators import playlists
from listenlab.operators.joins import skew_join
from listenlab.sources.filesystem import materialize

# Added to each standardized variance so that a chance separation of a few tracks cannot dominate.
_REGULARIZATION = 1.0


def fit_listener_models(df: DataFrame) -> DataFrame:
    """Fit a ``model`` for each ``listener_id`` that has rows in both ``popularity`` classes."""
    stats_df = df.groupBy("listener_id").agg(
        avg("popularity").alias("share"),
        *map(feature_statistics, MODEL_FEATURES),
        *(
            expr(f"avg({x}) FILTER (WHERE popularity = 1) AS {x}_liked")
            for x in MODEL_FEATURES
        ),
    )

    # For standardized features, the difference in class means also gives the within-class variance.
    mean_diffs = (
        f"({x}_liked - {x}.mean) / {x}.deviation / (1 - share) AS {x}_gap"
        for x in MODEL_FEATURES
    )
    weights = (
        f"{x}_gap / (1 - share * (1 - share) * pow({x}_gap, 2) + {_REGULARIZATION}) AS {x}_weight"
        for x in MODEL_FEATURES
    )
    terms = ", ".join(
        f"struct({x}.*, {x}_weight AS weight) AS {x}" for x in MODEL_FEATURES
    )
    # Place the decision boundary midway between the class means, regardless of class imbalance.
    separation = " + ".join(f"{x}_weight * {x}_gap" for x in MODEL_FEATURES)
    model_expr = (
        f"struct({terms}, ({separation}) * (share - 0.5) AS intercept) AS model"
    )
    return (
        stats_df.filter("share > 0 AND share < 1")
        .selectExpr("*", *mean_diffs)
        .selectExpr("*", *weights)
        .selectExpr("listener_id", model_expr)
    )


def _to_raw_coefficients(models_df: DataFrame) -> DataFrame:
    """Fold each model's scaling into a ``bias`` and one slope per raw feature, for fast scoring."""
    slopes = (
        f"model.{x}.weight / model.{x}.deviation AS {x}_slope" for x in MODEL_FEATURES
    )
    mean_offset = " + ".join(f"{x}_slope * model.{x}.mean" for x in MODEL_FEATURES)
    bias = expr(f"model.intercept - ({mean_offset})")
    return models_df.selectExpr("*", *slopes).withColumn("bias", bias).drop("model")


def _probability_sql(prefix: str = "") -> str:
    """Build the SQL for the probability of class 1, qualifying feature columns with ``prefix``."""
    terms = " + ".join(f"{x}_slope * {prefix}{x}" for x in MODEL_FEATURES)
    return f"(1 / (1 + exp(-(bias + {terms}))))"


def score_with_listener_models(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``score`` and ``prediction`` columns. Both are null for listeners without a model."""
    joined_df = skew_join(df, _to_raw_coefficients(models_df), ["listener_id"])
    scored_df = joined_df.select(*df.columns, expr(_probability_sql()).alias("score"))
    return scored_df.withColumn("prediction", binarize_score("score"))


def recommend_with_listener_models(
    requests_df: DataFrame,
    models_df: DataFrame,
    catalog_df: DataFrame,
    candidates_df: DataFrame,
) -> DataFrame:
    """Return the top tracks from each request's candidate pool, ranked by its listener's model."""
    requests_df = playlists.prepare_requests(requests_df)
    matched_df = materialize(
        skew_join(
            requests_df, _to_raw_coefficients(models_df), ["listener_id"], "inner"
        )
    )
    tracks_df = candidates_df.select("uri", "track", "artist", *MODEL_FEATURES)
    pools_df = playlists.build_candidate_pools(matched_df, catalog_df, tracks_df)
    scored_tracks = expr(
        f"transform(pool, t -> struct(-{_probability_sql('t.')} AS rank, t.uri, t.track, t.artist))"
    )
    liked_tracks = F.filter(
        scored_tracks, lambda track: -track["rank"] > LIKE_THRESHOLD
    )
    selected_df = playlists.select_from_pools(
        matched_df, pools_df, liked_tracks
    ).withColumn("score", -col("rank"))
    return selected_df.select(
        "request_id", "position", "listener_id", *playlists.SONG_COLUMNS
    )
