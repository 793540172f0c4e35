"""Tests for fields outside the schemas. Files and responses are synthetic, some deliberately malformed."""

import csv
from pathlib import Path

import numpy as np
import pytest

from listenlab.models.ensemble import Ensemble
from listenlab.plans import extra_features
from tests.support import (
    SMALL_MODEL,
    assert_rows_equal,
    group_by_key,
    records,
    collect_tuples,
)
from tests.worked_tables import append_rows, make_response, write_example_tables


def read_csv_rows(workspace, name):
    rows = []
    for path in Path(workspace.output(name).latest()).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_extra_features_use_only_latest_valid_record(spark, tmp_path, workspace):
    def make_features_response(response_id, track_id, record):
        return make_response(
            response_id, "audio_features", track_id, f'{{"audio_features": [{record}]}}'
        )

    latest_record = """{"energy": 0.1, "tempo": 120, "key": "7", "live": false, "gap": null, "odd": NaN,
                 "mix.bass": 1, "mix": {"bass": 2, "tags": [ {"z": "é", "a": 1} ]}}"""
    responses = [
        make_features_response(10, "1", '{"older": 1}'),
        make_features_response(11, "1", latest_record),
        make_features_response(12, "1", "{cut"),
    ]
    responses += [
        make_features_response(13, "2", '{"tempo": 90}'),
        make_features_response(14, "2", "null"),
        make_features_response(15, "4", latest_record),
    ]
    append_rows(spark, tmp_path, "lookup_responses", responses)
    input_dir = write_example_tables(spark, tmp_path)

    extras_df = extra_features.add_extra_features(
        spark, input_dir, output_dir=workspace.root
    )
    expected = [("tempo", 120.0, None), ("key", None, "7"), ("live", None, "false")]
    expected += [("mix.bass", 2.0, None), ("mix.tags", None, '[{"z":"é","a":1}]')]
    assert_rows_equal(extras_df, [("a - X", "1", *extra) for extra in expected])
    tempos = {
        row["track_uri"]: row["tempo"]
        for row in read_csv_rows(workspace, "tracks_with_extras")
    }
    assert tempos == dict.fromkeys("2345", "") | {"1": "120.0"}
    assert collect_tuples(
        workspace.read("unparsable_audio_features"), "response_id"
    ) == [(12,)]

    single_class_df = extra_features.train_with_extra_features(
        spark, input_dir, extra_features=["mix.bass"]
    )
    assert_rows_equal(
        single_class_df.select("listener_id", "mix_bass", "score"),
        [(1, 2, None), (2, 2, None)],
    )
    with pytest.raises(ValueError, match="no feature record has the fields"):
        extra_features.train_with_extra_features(
            spark, input_dir, extra_features=["speed"]
        )


def test_model_with_tempo_is_saved_separately_and_beats_random_baseline(
    spark, data_dir, workspace
):
    options = {"output_dir": workspace.root, "settings": SMALL_MODEL}
    rows = records(extra_features.train_with_extra_features(spark, data_dir, **options))
    splits = group_by_key(rows, "split")
    assert len(splits["train"]) == len(rows) * 82 // 100
    assert (
        np.mean([row["prediction"] == row["popularity"] for row in splits["test"]])
        >= 0.6
    )
    model = Ensemble.load(
        spark, workspace.output(extra_features.EXTENDED_MODEL).latest()
    )
    assert (
        model.settings.features[-1] == "tempo"
        and not workspace.output("taste_model").exists()
    )
    assert (
        workspace.read("extended_feature_profile").filter("feature = 'tempo'").count()
        == 2
    )
