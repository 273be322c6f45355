"""Test file-backed random forests trained with shuffles."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from tests.test_learners import make_noisy_rows
from wellcast import waterpoints as wp
from wellcast.models import deep_trees
from wellcast.models.gini_splits import GiniSplitter
from wellcast.models.splits import OPEN, Nodes
from wellcast.models.store import load_model, save_model

FEW_TREES = replace(wp.FOREST, n_trees=3)


def test_each_node_selects_best_split_among_candidate_features():
    rng = np.random.default_rng(0)
    n_bins = np.array([7, 2, 5, 1, 2, 9, 2, 2, 3])
    features = rng.integers(0, n_bins[:, None], (9, 900))
    labels = rng.integers(0, 3, 900)
    splitter = GiniSplitter(n_bins, 3, 20, np.uint64(1), np.uint64(2))
    nodes = Nodes(
        np.arange(4, 8), np.full(4, OPEN), np.zeros(4, int), np.zeros((4, 3), int)
    )
    rows, weights = splitter.draw([np.arange(900)])
    candidates = splitter.candidates(nodes)
    cells = splitter.cells(features, features, labels)
    splits, _ = splitter.split(
        nodes, candidates, splitter.count(candidates, cells, rows, rows % 4, weights)
    )

    def gini_impurity(node_index, feature, threshold):
        node_rows = rows[rows % 4 == node_index]
        children = [
            node_rows[features[feature, node_rows] <= threshold],
            node_rows[features[feature, node_rows] > threshold],
        ]
        counts = [
            np.bincount(labels[child], weights[child])
            for child in children
            if len(child)
        ]
        return sum(n.sum() - (n**2).sum() / n.sum() for n in counts)

    assert candidates.shape == (3, 4)
    for node_index, node_features in enumerate(candidates.T):
        min_impurity = min(
            gini_impurity(node_index, n, threshold)
            for n in node_features
            for threshold in range(n_bins[n])
        )
        assert gini_impurity(
            node_index, splits.feature[node_index], splits.cut[node_index]
        ) == pytest.approx(min_impurity)


def test_forest_scores_are_unchanged_by_repartitioning_and_reloading(
    spark, monkeypatch, tmp_path
):
    df, problem = make_noisy_rows(spark, 3000)
    expected = collect_sorted_rows(FEW_TREES.fit(df, problem).score(df))
    monkeypatch.setattr(deep_trees, "TASK_VALUES", 5 * 100)
    save_model(spark, FEW_TREES.fit(df.repartition(3), problem), f"{tmp_path}/a model")
    assert (
        collect_sorted_rows(load_model(spark, f"{tmp_path}/a model").score(df))
        == expected
    )


def test_forest_trained_on_one_row_scores_all_rows(spark):
    df, problem = make_noisy_rows(spark, 50)
    model = replace(wp.FOREST, n_trees=20).fit(df.filter("id = 0"), problem)
    label = df.first().label
    assert (
        collect_sorted_rows(model.score(df).select("score_0", "score_1"))
        == [(1 - label, label)] * 50
    )


def test_forest_trains_on_over_a_million_rows_and_stores_trees_in_files(spark):
    model = FEW_TREES.fit(*make_noisy_rows(spark, 1_100_000))
    for uri in deep_trees.list_tree_files(spark, model.folder, 3):
        counts, _ = deep_trees.find_leaves(uri, np.zeros((5, 1), np.uint8))
        assert (
            counts.sum() == pytest.approx(1_100_000, rel=0.005) and len(counts) > 1000
        )
