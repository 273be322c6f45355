"""Test on synthetic data that the CSV submission forest is never held fully in memory."""

from dataclasses import replace

import numpy as np
from tests.test_jobs import write_csv
from wellcast.models import deep_trees, trees
from wellcast.models.gini_splits import GiniSplitter
from wellcast.models.splits import OPEN, Nodes


def test_wide_tree_level_is_split_in_batches():
    batch_sizes, n_nodes = [], 5000

    class SpySplitter(GiniSplitter):
        def count(self, candidates, *args):
            batch_sizes.append(candidates.shape[1])
            return super().count(candidates, *args)

    splitter = SpySplitter(np.array([2]), 2, 20, *np.uint64([1, 2]))
    zeros = np.zeros(n_nodes, int)
    nodes = Nodes(
        2**13 + np.arange(n_nodes), zeros + OPEN, zeros, np.ones((n_nodes, 2), int)
    )
    node_indices, labels = np.divmod(np.arange(2 * n_nodes), 2)
    row_arrays = (
        labels[None],
        splitter.cells(None, labels[None], labels),
        node_indices,
        np.ones_like(labels),
    )
    grown_nodes = Nodes.join(deep_trees._grow_levels(splitter, nodes, *row_arrays))
    assert len(grown_nodes.number) == 3 * n_nodes and max(batch_sizes) < n_nodes / 4
