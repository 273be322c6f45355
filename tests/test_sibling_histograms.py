"""Tests for histogram subtraction: scanning only the smaller sibling must yield the same trees."""

from dataclasses import replace

import numpy as np

from tests.support import collect_sorted_rows
from tests.test_learners import make_noisy_rows
from wellcast import waterpoints as wp
from wellcast.models import deep_trees
from wellcast.models.bins import Bins
from wellcast.models.gradient_splits import GradientSplitter
from wellcast.models.gradient_splits import Tests as Splits
from wellcast.models.splits import OPEN, Nodes


def grow(use_subtraction):
    """Return a tree grown on synthetic data and the number of rows scanned for its histograms."""
    rng = np.random.default_rng(0)
    bins = Bins([np.arange(31.0)] * 3, [4])
    row_counts = []

    class CountingSplitter(GradientSplitter):
        subtracts = use_subtraction

        def count(self, candidates, cells, rows, *args):
            row_counts.append(len(rows))
            return super().count(candidates, cells, rows, *args)

    columns = rng.integers(0, bins.column_widths[:, None], (4, 5000)).astype(np.uint8)
    splitter = CountingSplitter(
        bins, Splits.of(bins), 30, 5, 0.5, False, 0, np.uint64(1)
    )
    root = Nodes(*map(np.array, ([1], [OPEN], [0], [[0]])))
    train_data = (
        bins.features(columns),
        columns,
        np.zeros(5000, int),
        rng.integers(-99, 99, 5000),
    )
    return Nodes.join(deep_trees._grow_levels(splitter, root, *train_data)), sum(
        row_counts
    )


def test_histogram_subtraction_builds_same_tree_scanning_under_half_the_rows():
    (expected, n_baseline), (tree, n_scanned) = grow(False), grow(True)
    assert all(map(np.array_equal, tree, expected)) and len(tree.number) > 500
    assert n_scanned < n_baseline / 2


def test_boosting_scores_match_for_local_and_distributed_splits(spark, monkeypatch):
    df, problem = make_noisy_rows(spark, 3000)
    learner = replace(wp.DEEP_BOOSTING, max_depth=8, n_iterations=2)
    expected = collect_sorted_rows(learner.fit(df, problem).score(df))
    monkeypatch.setattr(deep_trees, "TASK_VALUES", 5 * 300)
    assert collect_sorted_rows(learner.fit(df, problem).score(df)) == expected
    monkeypatch.setattr(deep_trees, "FAN_IN", 1)
    assert collect_sorted_rows(learner.fit(df, problem).score(df)) == expected
