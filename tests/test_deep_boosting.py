"""Test that deep boosted trees match MLlib's scores with far fewer Spark jobs."""

import uuid
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col

from tests.test_learners import make_noisy_rows
from wellcast import waterpoints as wp
from wellcast.models import mllib


@contextmanager
def jobs_of(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    group_id, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


def assert_scores_like_mllib(learner, model, df):
    features_col = mllib.features(model.problem.encoder.scaled_vector, model.problem)
    df = df.select("*", features_col, mllib.label(col("label") == 2, 2))
    classifier = GBTClassifier(
        maxDepth=learner.max_depth,
        maxIter=learner.n_iterations,
        stepSize=learner.learning_rate,
        minInstancesPerNode=learner.min_leaf_rows,
        **mllib.SETTINGS,
    )
    scored_rows = model.score(
        classifier.fit(df).transform(df).drop("_features")
    ).collect()
    expected = [row.probability[1] for row in scored_rows]
    assert np.array([row.score_2 for row in scored_rows]) == pytest.approx(
        expected, abs=1e-7
    )


def test_scores_match_mllib_without_column_subsampling(study):
    learner = replace(wp.DEEP_BOOSTING, n_iterations=3, column_share=1.0)
    assert_scores_like_mllib(learner, study.refit(learner), study.examples)


def test_deep_tree_runs_fewer_jobs_than_levels(spark):
    df, problem = make_noisy_rows(spark, 9000)
    with jobs_of(spark) as job_ids:
        model = replace(wp.DEEP_BOOSTING, n_iterations=1, min_leaf_rows=1).fit(
            df, problem
        )
    assert (
        0
        < len(job_ids)
        < sum(class_model.trees[0].depth for class_model in model.per_class)
    )
