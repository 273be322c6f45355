"""Test that computing feature importances does not collect a deep forest to the driver."""

from dataclasses import replace

import pytest

from tests.test_learners import make_noisy_rows
from wellcast import waterpoints as wp
from wellcast.models import explain, trees


def test_feature_importances_are_computed_on_executors(spark, monkeypatch):
    monkeypatch.delattr(trees, "RandomForestClassifier")
    model = replace(wp.FOREST, n_trees=5).fit(*make_noisy_rows(spark, 3000))
    importances = dict(
        explain.feature_importance(spark, model, 5).drop("place").collect()
    )
    assert (
        sum(importances.values()) == pytest.approx(1) and min(importances.values()) > 0
    )
    assert min(importances["a"], importances["b"]) > 0.35
