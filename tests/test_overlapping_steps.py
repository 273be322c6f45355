"""Tests that concurrent analysis steps compute shared results only once."""

import time

import pytest
from wellcast.session import run_concurrently
from wellcast.study import Study


def test_concurrent_steps_share_cached_forest(spark, study, monkeypatch):
    def slow_fit(*_):
        time.sleep(0.3)
        return object()

    monkeypatch.setattr(Study, "fit", slow_fit)
    uncached_study = Study(study.records, study.labels)
    assert len(set(run_concurrently(spark, [lambda: uncached_study.forest] * 3))) == 1
