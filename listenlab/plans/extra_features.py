"""Jobs that use audio feature fields outside the standard schema, such as tempo."""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline

from listenlab.features import PROFILE_FEATURES
from listenlab.models.ensemble import SingleClassError
from listenlab.models.evaluation import unscored
from listenlab.models.settings import DEFAULT_TRAINING, TrainingSettings
from listenlab.models.splitting import train_test_split
from listenlab.operators import enrichment, extra_fields, popularity, profiles
from listenlab.operators.joins import skew_join
from listenlab.plans.inputs import LISTENER_TRACK_KEY, Inputs
from listenlab.plans.saved_models import TasteModel
from listenlab.session import cached
from listenlab.sources import responses
from listenlab.sources.filesystem import materialize
from listenlab.sources.outputs import Workspace

EXTENDED_MODEL = "extended_taste_model"


def _load_extra_features(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Load the ``extras`` for each track ID and report responses that cannot be parsed."""
    response_log = inputs.read("lookup_responses")
    endpoint = responses.AUDIO_FEATURES
    with cached(
        responses.parse_responses(response_log, endpoint, keep_body=True)
    ) as parsed:
        workspace.report(
            f"unparsable_{endpoint}", responses.unparsable_responses(parsed)
        )
        return materialize(extra_fields.extra_features(parsed))


def add_extra_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Enrich each played track with all extra fields from its latest audio feature record.

    Writes the ``tracks_with_extras`` CSV, with the 13 standard features and one column per extra
    field. As with the standard features, tracks without an audio analysis get no extra fields.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    extras = _load_extra_features(inputs, workspace)
    extras = extras.join(inputs.read("audio_analysis"), "track_uri", "left_semi")
    tracks = popularity.count_tracks(inputs.plays()).select("track_artist", "uri")
    tracks = enrichment.with_audio_features(tracks, inputs.profiles())
    tracks = materialize(skew_join(tracks, extras, ["track_uri"]))

    key_columns = ["track_artist", "track_uri"]
    fields_col = extra_fields.extras_as_text().alias("fields")
    wide_df, _ = extra_fields.spread_fields(
        tracks.select(*key_columns, *PROFILE_FEATURES, fields_col), "fields"
    )
    workspace.publish_csv("tracks_with_extras", wide_df)
    return tracks.select(*key_columns, inline("extras"))


def train_with_extra_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    extra_features: Sequence[str] = ("tempo",),
    model_name: str = EXTENDED_MODEL,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Profile the data and train a model with extra numeric features, then score all rows.

    Rows missing any of the extra features are dropped. Non-word characters in field names become
    underscores in column names. Scores are null if the training split has fewer than two classes.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    extras = _load_extra_features(inputs, workspace)
    labels = inputs.training_rows()
    column_to_field = {re.sub(r"\W", "_", field): field for field in extra_features}
    _validate_fields(extras, extra_features)
    if len(set(map(str.lower, column_to_field)) - set(labels.columns)) < len(
        extra_features
    ):
        raise ValueError(
            f"the names of {list(extra_features)} clash with those of other columns"
        )

    numeric_cols = (
        extra_fields.extra_number(field).alias(name)
        for name, field in column_to_field.items()
    )
    dataset = skew_join(
        labels,
        extras.select("track_uri", *numeric_cols).dropna(),
        ["track_uri"],
        "inner",
    )
    dataset = workspace.publish("extended_training_set", dataset.drop("has_profile"))
    profile = profiles.describe_features(
        dataset, [*PROFILE_FEATURES, *column_to_field], [settings.target]
    )
    workspace.publish("extended_feature_profile", profile)

    settings = replace(settings, features=(*settings.features, *column_to_field))
    dataset = train_test_split(
        dataset, LISTENER_TRACK_KEY, settings.train_share, settings.seed
    )
    taste_model = TasteModel(inputs, workspace.root, model_name)
    try:
        taste_model.train_on(dataset, settings)
        scored = taste_model.load().score_shared(dataset)
    except SingleClassError:
        scored = unscored(dataset, settings.target)
    return scored.select(
        *LISTENER_TRACK_KEY,
        "track_uri",
        settings.target,
        *column_to_field,
        "split",
        "score",
        "prediction",
    )


def _validate_fields(extras: DataFrame, required_fields: Sequence[str]) -> None:
    fields = extras.select(explode("extras.field").alias("field"))
    found_fields = (
        fields.filter(col("field").isin(list(required_fields))).distinct().collect()
    )
    if missing_fields := set(required_fields) - {field for (field,) in found_fields}:
        raise ValueError(f"no feature record has the fields {sorted(missing_fields)}")
