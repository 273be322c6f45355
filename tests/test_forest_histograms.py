"""Test that forest histograms are exact for all node sizes and use little memory."""

import tracemalloc

import numpy as np
import pytest

from wellcast.models.gini_splits import GiniSplitter
from wellcast.models.splits import Nodes


def make_synthetic_level(node_sizes, max_bins):
    rng = np.random.default_rng(0)
    n_bins = np.array([max_bins, 32, 1, 20, *[2] * 12])
    node_indices = np.repeat(np.arange(len(node_sizes)), node_sizes)
    features = rng.integers(0, n_bins[:, None], (len(n_bins), len(node_indices)))
    labels, weights = rng.integers(0, 3, (2, len(node_indices)))
    splitter = GiniSplitter(n_bins, 3, 20, np.uint64(1), np.uint64(2))
    candidates = splitter.candidates(
        Nodes(np.arange(len(node_sizes)), None, None, None)
    )
    count_args = (
        candidates,
        splitter.cells(features, features, labels),
        np.arange(len(node_indices)),
    )
    return splitter, features, labels, (*count_args, node_indices, weights)


@pytest.mark.parametrize("widest", [32, 1000])
def test_histograms_are_exact_for_large_and_small_nodes(widest):
    splitter, features, labels, count_args = make_synthetic_level(
        [5000, 7, 0, 6000] * 6, widest
    )
    candidates, _, _, node_indices, weights = count_args
    expected = [
        np.bincount(
            3 * features[n] + labels,
            weights * (node_indices == node_index),
            3 * splitter.widths[n],
        )
        for feature_by_node in candidates
        for node_index, n in enumerate(feature_by_node)
    ]
    assert np.array_equal(splitter.count(*count_args).ravel(), np.concatenate(expected))


def test_level_histograms_use_under_four_bytes_per_row():
    splitter, *_, count_args = make_synthetic_level([10_000] * 40, 32)
    tracemalloc.start()
    try:
        splitter.count(*count_args)
        assert tracemalloc.get_traced_memory()[1] < 4 * 400_000
    finally:
        tracemalloc.stop()
