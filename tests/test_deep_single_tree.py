"""Test that the decision tree used for depth sweeps trains on all rows and matches MLlib."""

from dataclasses import replace

from pyspark.sql.functions import col, floor

from tests.support import collect_sorted_rows
from tests.test_learners import make_noisy_rows
from wellcast.models import tuning
from wellcast.models.deep_single_tree import DeepTree
from wellcast.models.store import load_model, save_model
from wellcast.models.trees import DecisionTree


def test_saved_tree_matches_mllib_at_full_and_truncated_depth(spark, study, tmp_path):
    save_model(spark, study.fit(DeepTree(25)), str(tmp_path))
    for depth in (4, 25):
        model = replace(load_model(spark, str(tmp_path)), max_depth=depth)
        expected_df = study.fit(DecisionTree(depth)).score(study.examples)
        assert collect_sorted_rows(model.score(study.examples)) == collect_sorted_rows(
            expected_df
        )


def test_depth_sweep_uses_over_a_million_rows_without_sampling(spark):
    """A single row determines the majority class in each of 20 synthetic groups."""
    df, problem = make_noisy_rows(spark, 20 * 55_001)
    group = col("id") % 20
    label = ((floor(col("id") / 20) + (group < 10).cast("int")) % 2).cast("int")
    df = df.withColumns({**dict.fromkeys("abcde", group), "label": label})
    trials = tuning.sweep_depths([20], df, df.filter("id < 20"), problem)
    assert trials == [tuning.Trial(20, 20, 20)]
