"""Tests that the best model is evaluated as fitted, then refitted on the full dataset."""

from tests.test_learners import make_noisy_rows
from wellcast import waterpoints as wp
from wellcast.models import deep_trees


def test_best_tree_is_refitted_on_over_a_million_rows(spark):
    model = wp.build_learner("tree", 5).fit(*make_noisy_rows(spark, 1_100_000))
    (uri,) = deep_trees.list_tree_files(spark, model.folder, 1)
    assert deep_trees.read_tree(uri).totals[0].sum() == 1_100_000
