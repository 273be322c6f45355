"""Tests for boosting shallow trees over many iterations."""

from dataclasses import replace

import numpy as np

from tests.test_deep_boosting import assert_scores_like_mllib, jobs_of
from wellcast import waterpoints as wp
from wellcast.models import shallow_boosting


def test_one_vs_rest_shares_one_job_per_level_and_matches_mllib(
    spark, study, monkeypatch
):
    monkeypatch.setattr(shallow_boosting, "ITERATIONS_PER_CHECKPOINT", 2)
    learner = replace(
        wp.LONG_BOOSTING, n_iterations=5, min_leaf_rows=20, one_vs_rest=True
    )
    train_df, problem = study.examples, study.problem
    with jobs_of(spark) as jobs:
        model = learner.fit(train_df, problem)
    assert 0 < len(jobs) < problem.n_classes * learner.n_iterations * learner.max_depth
    assert_scores_like_mllib(learner, model, train_df)


def test_tree_aggregation_sums_partial_histograms(spark, monkeypatch):
    monkeypatch.setattr(shallow_boosting, "FAN_IN", 3)
    partials = spark.sparkContext.parallelize(list(np.eye(11)), 13)
    assert shallow_boosting._sum_partials(partials).tolist() == [1] * 11
