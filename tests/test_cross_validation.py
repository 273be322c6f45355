"""Test that cross-validation keeps executor cache usage low."""

import time

from pyspark.sql.functions import col

from tests.test_learners import make_noisy_rows
from wellcast.models import mllib, tuning
from wellcast.models.base import Learner, UniformModel
from wellcast.session import cached
from wellcast.study import Study


def test_folds_that_saturate_cores_are_fitted_sequentially(spark):
    active_fits, concurrency = [], []

    class SpyLearner(Learner):
        def _fit(self, df, problem, n_rows):
            active_fits.append(n_rows)
            time.sleep(0.3)
            concurrency.append(len(active_fits))
            active_fits.pop()
            return UniformModel(problem)

    df, problem = make_noisy_rows(
        spark, 250_000 * spark.sparkContext.defaultParallelism
    )
    trials = tuning.cross_validate(SpyLearner(), df, col("id") % 3, 3, problem)
    assert concurrency == [1, 1, 1] and [trial.setting for trial in trials] == [0, 1, 2]


def test_fit_reads_expected_vectors_without_caching_them(
    spark, awkward_dir, monkeypatch
):
    study = Study.open(spark, awkward_dir)
    cached_dtypes = []
    monkeypatch.setattr(
        mllib, "cached", lambda df: cached_dtypes.extend(df.dtypes) or cached(df)
    )
    df, problem = study.examples, study.problem
    expected = sorted(
        map(tuple, df.select("label", problem.encoder.unscaled_vector).collect())
    )
    with mllib.examples(df, problem, len(expected), None) as examples_df:
        assert (
            sorted((label, list(vector)) for label, vector in examples_df.collect())
            == expected
        )
    assert cached_dtypes and not any(
        dtype.startswith(("vector", "array", "string")) for _, dtype in cached_dtypes
    )
