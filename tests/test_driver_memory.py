"""Check that driver memory is released during long sequences of jobs."""

import logging

import pytest

from listenlab import session
from tests.support import collect_tuples


def test_release_finished_jobs_trims_native_heap(spark, caplog):
    with caplog.at_level(logging.DEBUG, session.__name__):
        session.release_finished_jobs(spark)
    [message] = [
        record.getMessage() for record in caplog.records if record.module == "session"
    ]
    assert "native heap" in message and "Exception" not in message


@pytest.fixture
def releases(monkeypatch):
    gc_calls = []
    monkeypatch.setattr(session.gc, "collect", lambda: gc_calls.append(None))
    return gc_calls
