"""Split finding for one level of a random forest tree, using class histograms and Gini impurity."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wellcast.models.splits import (
    ALL_ROWS,
    LEAF,
    OPEN,
    Nodes,
    sample_features,
    splitmix64,
)

_POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**64 / math.e / math.factorial(n) for n in range(12)]
).astype("uint64")

# Nodes with at least _JOINT_ROWS rows get their own joint histograms of up to _JOINT_CELLS cells.
_JOINT_ROWS, _JOINT_CELLS = 4000, 2048

# Smaller nodes are counted together, in chunks of this many values to fit in the CPU cache.
_CHUNK_SIZE = 16_000


class GiniSplitter(NamedTuple):
    """Splitter for one bootstrapped tree, whose ``totals`` are the sampled row counts per class.

    ``widths`` is the number of bins of each feature.
    """

    widths: np.ndarray
    n_classes: int
    max_depth: int
    row_seed: np.uint64
    node_seed: np.uint64

    subtracts = False

    def draw(
        self, block: Sequence[np.ndarray], rows: np.ndarray | slice = ALL_ROWS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled positions in ``rows`` and each row's Poisson(1) bootstrap weight."""
        hashes = splitmix64(block[0][rows].view(np.uint64) + self.row_seed)
        weights = sum(
            (hashes >= threshold).view(np.uint8)
            for threshold in _POISSON_CDF_THRESHOLDS
        )
        return np.flatnonzero(weights > 0), weights

    def sizes(self, nodes: Nodes) -> np.ndarray:
        return nodes.totals.sum(axis=1)

    def candidates(self, nodes: Nodes) -> np.ndarray:
        n_features = len(self.widths)
        return sample_features(
            nodes, self.node_seed, n_features, math.ceil(math.sqrt(n_features))
        )

    def cells(
        self, columns: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the flattened (bin, class) histogram index for each row and feature."""
        dtype = np.min_scalar_type(self.widths.max() * self.n_classes)
        return (
            features.astype(dtype, copy=False) * self.n_classes + labels.astype(dtype)
        ).T.copy()

    def count(
        self,
        candidates: np.ndarray,
        cells: np.ndarray,
        rows: np.ndarray,
        node_indices: np.ndarray,
        row_stats: np.ndarray,
    ) -> np.ndarray:
        """Return the concatenated class histograms of all candidate features."""
        if (node_indices[:-1] > node_indices[1:]).any():
            rows = rows[node_indices.argsort()]
            node_indices = np.sort(node_indices)
        sizes = self.widths[candidates] * self.n_classes
        offsets = sizes.cumsum().reshape(sizes.shape) - sizes
        histograms = np.zeros(sizes.sum(), np.int32)
        bounds = np.searchsorted(node_indices, np.arange(candidates.shape[1] + 1))
        is_large = np.diff(bounds) >= _JOINT_ROWS
        for node_index in np.flatnonzero(is_large):
            node_rows = rows[bounds[node_index] : bounds[node_index + 1]]
            node_histograms = self._count_node(
                candidates[:, node_index],
                cells.take(node_rows, 0),
                row_stats.take(node_rows),
            )
            for offset, counts in zip(offsets[:, node_index].tolist(), node_histograms):
                histograms[offset : offset + counts.size] = counts.ravel()

        in_small_node = np.repeat(~is_large, np.diff(bounds))
        rows = rows[in_small_node]
        node_indices = node_indices[in_small_node]
        n_candidates = len(candidates)
        features = candidates.T.copy()
        offsets = offsets.T.copy()
        step = _CHUNK_SIZE // n_candidates + 1
        for start in range(0, len(rows), step):
            node_rows = rows[start : start + step]
            chunk_nodes = node_indices[start : start + step]
            value_indices = features.take(chunk_nodes, 0).ravel()
            histogram_indices = offsets.take(chunk_nodes, 0).ravel()
            value_indices += (node_rows * cells.shape[1]).repeat(n_candidates)
            histogram_indices += cells.take(value_indices)
            np.add.at(
                histograms,
                histogram_indices,
                row_stats.take(node_rows).astype(np.int32).repeat(n_candidates),
            )
        return histograms.astype(np.int64).reshape(-1, self.n_classes)

    def _count_node(
        self, features: np.ndarray, cells: np.ndarray, weights: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one class histogram per feature for a single node.

        Most features have two bins, so several are counted jointly and then marginalized.
        """
        stack = list(zip(features.tolist(), self.widths[features].tolist()))[::-1]
        while stack:
            feature, width = stack.pop()
            joint_indices = cells[:, feature].astype(
                np.promote_types(cells.dtype, np.uint16)
            )
            labels = joint_indices - joint_indices // self.n_classes * self.n_classes
            widths, size = [width], width * self.n_classes
            while stack and size * stack[-1][1] <= _JOINT_CELLS:
                feature, width = stack.pop()
                joint_indices += (cells[:, feature] - labels) * (size // self.n_classes)
                widths.append(width)
                size *= width
            joint = (
                np.bincount(joint_indices, weights, size).reshape(-1, self.n_classes).T
            )
            marginals = []
            for width in reversed(widths):
                joint = np.ascontiguousarray(joint).reshape(self.n_classes, width, -1)
                marginals.append(joint.sum(axis=2).T)
                joint = joint.sum(axis=1)
            yield from reversed(marginals)

    def merits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Score splits from their left and right class counts. Higher is better."""
        return _weighted_purity(left) + _weighted_purity(right)

    def least_merits(self, totals: np.ndarray) -> np.ndarray:
        """Return the score a split must exceed, with a tolerance so rounding error is not a gain."""
        return _weighted_purity(totals) * (1 + 1e-14)

    def split(
        self, nodes: Nodes, candidates: np.ndarray, histograms: np.ndarray
    ) -> tuple[Nodes, Nodes]:
        n_nodes = len(nodes.number)
        widths = self.widths[candidates].ravel()
        offsets = np.cumulative_sum(widths, include_initial=True)
        # Skip empty bins, which duplicate the previous split, but keep at least one split per node.
        is_split_bin = sum(histograms.T) > 0
        is_split_bin[offsets[:n_nodes]] = True
        split_bins = np.flatnonzero(is_split_bin)
        candidate_indices = np.repeat(np.arange(len(widths)), widths).take(split_bins)
        bounds = np.cumulative_sum(
            np.bincount(candidate_indices, minlength=len(widths)), include_initial=True
        )
        prefix_sums = np.zeros((self.n_classes, len(split_bins) + 1), np.int64)
        np.cumsum(histograms.take(split_bins, 0).T, axis=1, out=prefix_sums[:, 1:])
        left = (
            prefix_sums[:, 1:] - prefix_sums.take(bounds.take(candidate_indices), 1)
        ).T
        node_indices = candidate_indices % n_nodes
        totals = np.diff(prefix_sums.take(bounds[: n_nodes + 1], 1)).T
        right = totals.T.take(node_indices, 1).T - left

        scores = self.merits(left, right)
        best_scores = np.zeros(n_nodes)
        np.maximum.at(best_scores, node_indices, scores)
        tied = np.flatnonzero(scores == best_scores[node_indices])
        best = tied[np.unique(node_indices[tied], return_index=True)[1]]
        has_gain = best_scores > self.least_merits(totals)
        split_features = np.where(
            has_gain, candidates.ravel()[candidate_indices[best]], LEAF
        )
        resolved_nodes = Nodes(
            nodes.number,
            split_features,
            split_bins[best] - offsets[candidate_indices[best]],
            totals,
        )

        child_ids = (2 * nodes.number[has_gain, None] + [0, 1]).ravel()
        counts = np.stack([left[best[has_gain]], right[best[has_gain]]], 1).reshape(
            -1, self.n_classes
        )
        is_open = (child_ids < 2**self.max_depth) & (
            np.count_nonzero(counts, axis=1) > 1
        )
        return resolved_nodes, Nodes(
            child_ids, np.where(is_open, OPEN, LEAF), np.zeros_like(child_ids), counts
        )

    def complete(self, tree: Nodes) -> tuple[Nodes, np.ndarray]:
        """Return the pruned tree and each feature's fraction of the total impurity decrease."""
        tree = merge_redundant_leaves(tree)
        is_internal = tree.feature >= 0
        purity = _weighted_purity(tree.totals)
        gains = purity[1::2] + purity[2::2] - purity[is_internal]
        return tree, np.bincount(tree.feature[is_internal], gains, len(self.widths)) / (
            gains.sum() or 1
        )


def merge_redundant_leaves(tree: Nodes) -> Nodes:
    """Prune the tree by repeatedly merging sibling leaves that predict the same class."""
    split_features = tree.feature.copy()
    majority_classes = tree.totals.argmax(axis=1)
    parents = np.flatnonzero(split_features >= 0)
    keep_mask = np.ones(len(split_features), bool)
    left_children = 1 + 2 * np.flatnonzero(
        majority_classes[1::2] == majority_classes[2::2]
    )
    while (
        can_merge := (split_features[left_children] < 0)
        & (split_features[left_children + 1] < 0)
    ).any():
        pruned = left_children[can_merge]
        left_children = left_children[~can_merge]
        split_features[parents[pruned // 2]] = LEAF
        keep_mask[pruned] = keep_mask[pruned + 1] = False
    return tree._replace(feature=split_features).pick(keep_mask)


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return the row count multiplied by (1 - Gini impurity)."""
    class_counts = [count.astype(float) for count in counts.T]
    return sum(count * count for count in class_counts) / np.maximum(
        sum(class_counts), 1
    )
