"""Jobs that score the catalog and build playlists from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from listenlab.features import MODEL_FEATURES
from listenlab.functions.randomness import DEFAULT_SEED
from listenlab.models import personal, similarity
from listenlab.operators import discovery, merging, playlists
from listenlab.operators.joins import skew_join, disable_broadcast
from listenlab.operators.neighbours import DEFAULT_REACH
from listenlab.operators.playlists import (
    DEFAULT_NUM_SONGS,
    SONG_COLUMNS,
    PlaylistRequest,
)
from listenlab.plans import training
from listenlab.plans.inputs import LISTENER_KEY, Inputs
from listenlab.plans.saved_models import (
    LISTENER_MODELS,
    TASTE_MODEL,
    TasteModel,
    model_workspace,
)
from listenlab.session import release_finished_jobs, run_concurrently
from listenlab.sources.exports import URI_FIELD
from listenlab.sources.filesystem import materialize
from listenlab.sources.outputs import Workspace

DEFAULT_PLAYLIST = PlaylistRequest(genre="alternative")

_SONG_FEATURE_COLUMNS = ("uri", "track", "artist", *MODEL_FEATURES)


def _load_liked_candidates(
    inputs: Inputs, output_dir: str | None, model_name: str
) -> DataFrame:
    scores = (
        TasteModel(inputs, output_dir, model_name).load().score(inputs.candidates())
    )
    liked_tracks = materialize(playlists.filter_liked(scores).drop(*MODEL_FEATURES))
    release_finished_jobs(inputs.spark)
    return liked_tracks


def score_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = TASTE_MODEL,
) -> DataFrame:
    """Score every playable catalog track with the saved taste model."""
    inputs = Inputs(spark, data_dir)
    scores = (
        TasteModel(inputs, output_dir, model_name).load().score(inputs.candidates())
    )
    scores = scores.select(*SONG_COLUMNS, "prediction")
    return Workspace.open(spark, output_dir).publish("catalog_scores", scores)


def build_playlist(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = TASTE_MODEL,
    playlist: PlaylistRequest = DEFAULT_PLAYLIST,
) -> DataFrame:
    """Build a playlist of the saved model's top-scoring tracks for a genre, market and tags."""
    inputs = Inputs(spark, data_dir)
    model, candidates = run_concurrently(
        spark,
        TasteModel(inputs, output_dir, model_name).load,
        lambda: materialize(
            inputs.candidates().filter(playlist.admits()).select(*_SONG_FEATURE_COLUMNS)
        ),
    )
    return playlists.top_liked_tracks(model.score(candidates), playlist.num_songs)


def requested_playlists(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = TASTE_MODEL,
) -> DataFrame:
    """Build a playlist per request from the top-scoring liked tracks that match its filters."""
    inputs = Inputs(spark, data_dir)
    scores = _load_liked_candidates(inputs, output_dir, model_name)
    recommendations = playlists.build_requested_playlists(
        inputs.read("playlist_requests"), scores
    )
    return Workspace.open(spark, output_dir).publish(
        "requested_playlists", recommendations
    )


def draw_playlists(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = TASTE_MODEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill each requested playlist from random searches, keeping new tracks predicted as liked."""
    inputs = Inputs(spark, data_dir)
    scores = _load_liked_candidates(inputs, output_dir, model_name)
    requests = inputs.read("playlist_requests")
    catalog = inputs.read("music_catalog")
    return playlists.sample_playlists(requests, catalog, scores, seed)


def unheard_playlists(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = TASTE_MODEL,
    num_songs: int = DEFAULT_NUM_SONGS,
) -> DataFrame:
    """Recommend the top-scoring unplayed tracks in each listener's favourite genre."""
    inputs = Inputs(spark, data_dir)
    scores = _load_liked_candidates(inputs, output_dir, model_name)
    return discovery.recommend_unplayed_tracks(
        inputs.plays(), inputs.genres(), scores, num_songs
    )


def judge_playlists(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = TASTE_MODEL,
    num_songs: int = DEFAULT_NUM_SONGS,
    uri_field: str = URI_FIELD,
) -> DataFrame:
    """Evaluate the saved model's recommendations against implicit feedback (replays and skips).

    The holdout set is the delivered plays not yet in the history, so the model has not seen them.
    Totals across all listeners are published as ``playlist_judgement``.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    holdout_plays = merging.find_new_records(
        inputs.delivered_plays(workspace, uri_field), inputs.plays()
    )
    feedback = materialize(playlists.derive_implicit_feedback(holdout_plays))
    played_uris = disable_broadcast(feedback.select("uri").distinct())
    played_candidates = inputs.candidates().join(played_uris, "uri", "left_semi")
    scores = TasteModel(inputs, output_dir, model_name).load().score(played_candidates)
    counts = materialize(
        playlists.evaluate_recommendations(feedback, scores, num_songs)
    )

    totals = counts.agg(
        *(F.sum(name).alias(name) for name in counts.drop(*LISTENER_KEY).columns)
    )
    workspace.publish("playlist_judgement", playlists.with_precision_recall(totals))
    return playlists.with_precision_recall(counts)


def personal_playlists(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build each requested playlist with its listener's model and report requests with no model."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    model_store = model_workspace(inputs, output_dir)
    if not model_store.output(LISTENER_MODELS).exists():
        training.listener_taste_models(spark, data_dir, output_dir=output_dir)
    models = model_store.read(LISTENER_MODELS)
    requests = inputs.read("playlist_requests")

    unmatched_requests = skew_join(
        requests.distinct(), models, LISTENER_KEY, "left_anti"
    )
    workspace.report("requests_without_model", unmatched_requests)
    catalog = inputs.read("music_catalog")
    recommendations = personal.recommend_with_listener_models(
        requests, models, catalog, inputs.candidates()
    )
    return workspace.publish("personal_playlists", recommendations)


def similar_sound_playlists(
    spark: SparkSession,
    data_dir: str,
    *,
    num_songs: int = DEFAULT_NUM_SONGS,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Recommend unplayed tracks by audio similarity to a listener's favourites, without a model."""
    inputs = Inputs(spark, data_dir)
    favourites = inputs.training_rows().filter(col("popularity") == 1)
    candidates = materialize(
        inputs.candidates().select("uri", "track", "artist", *MODEL_FEATURES)
    )
    plays = inputs.plays()
    return similarity.recommend_from_favourites(
        favourites, plays, candidates, num_songs, reach
    )
