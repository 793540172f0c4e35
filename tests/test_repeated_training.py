"""Test that repeated training does not accumulate models in driver memory. All data is synthetic."""

import time

from listenlab.models import ensemble
from listenlab.models.settings import TrainingSettings


def test_fit_releases_finished_jobs(spark, monkeypatch):
    release_calls = []
    monkeypatch.setattr(ensemble, "release_finished_jobs", release_calls.append)
    df = spark.range(20).selectExpr("id", "id / 1 AS x", "int(id % 2) AS popularity")
    settings = TrainingSettings(["x"], trees=1, hidden_layers=(2,), max_iterations=1)
    ensemble.Ensemble.fit(df, ["id"], settings)
    assert release_calls == [spark]
