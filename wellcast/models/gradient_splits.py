"""Split finding for one level of a boosted tree, using gradient histograms and variance reduction.

The loss and leaf values match MLlib's gradient-boosted trees: the first tree fits labels encoded as
-1 and 1, later trees fit the gradient of the logistic loss, and a leaf predicts the mean of its rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wellcast.models.bins import Bins
from wellcast.models.splits import ALL_ROWS, LEAF, OPEN, Nodes, sample_features

# Deep trees quantize gradients to this step size, so that their sums are exact in any order.
GRADIENT_QUANTIZATION_STEP = 2.0**-28

# Tolerances that keep rounding error from counting as a gain or breaking a tie.
_LEAST_GAIN, _TIED = 1e-18, 1 - 1e-10


def gradients(
    is_positive: np.ndarray, margins: np.ndarray, is_first: bool
) -> np.ndarray:
    """Return the next tree's one-vs-rest targets: signed labels first, then pseudo-residuals."""
    signs = 2.0 * is_positive - 1
    return signs if is_first else 4 * signs / (1 + np.exp(2 * signs * margins))


def means(totals: np.ndarray) -> np.ndarray:
    """Return mean gradients from ``totals``, whose last axis is (row count, gradient sum)."""
    return totals[..., 1] / np.maximum(totals[..., 0], 1)


def build_histograms(
    columns: np.ndarray,
    widths: np.ndarray,
    rows: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    row_gradients: np.ndarray,
) -> np.ndarray:
    """Aggregate ``rows`` into a row count and gradient sum per node and bin."""
    # Pack the count and gradient into one complex number to accumulate both in a single step.
    sums = np.zeros(n_nodes * widths.sum(), complex)
    increments = 1 + 1j * row_gradients
    node_offsets = node_indices * widths.sum()
    for values, column_offset in zip(columns, widths.cumsum() - widths):
        np.add.at(sums[column_offset:], node_offsets + values.take(rows), increments)
    return sums.view(float).reshape(n_nodes, widths.sum(), 2)


class Tests(NamedTuple):
    """All candidate splits. Each sends bins ``low`` to ``high`` of its ``column`` to the right.

    These correspond to ``feature`` values above ``threshold``, or feature bins above ``cut``.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    cut: np.ndarray

    @classmethod
    def of(cls, bins: Bins) -> Tests:
        """Enumerate the splits for ``bins``. Index 0 represents a leaf and sends no rows right."""
        splits, feature = [(0, 1, 0, LEAF, 0.0, 0)], len(bins.cuts)
        for column, cuts in enumerate(bins.cuts):
            splits += [
                (column, i + 1, len(cuts), column, cut, i) for i, cut in enumerate(cuts)
            ]
        for column, size in enumerate(bins.n_indicators, len(bins.cuts)):
            splits += [(column, i + 1, i + 1, feature + i, 0.5, 0) for i in range(size)]
            feature += size
        return cls(*map(np.array, zip(*splits)))

    def routes(self, split_indices: np.ndarray) -> list:
        return np.stack([self.column, self.low, self.high], axis=-1)[
            split_indices
        ].tolist()

    def best(
        self,
        histograms: np.ndarray,
        widths: np.ndarray,
        min_leaf_rows: int,
        allowed: np.ndarray | bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each histogram's best split, its variance reduction and its left/right totals."""
        column_offsets = (widths.cumsum() - widths)[self.column]
        starts = column_offsets + self.low
        ends = column_offsets + self.high + 1
        prefix_sums = np.zeros(
            (2, *histograms.shape[:-2], histograms.shape[-2] + 1), histograms.dtype
        )
        np.cumsum(np.moveaxis(histograms, -1, 0), axis=-1, out=prefix_sums[..., 1:])

        def get_child_totals(
            node_indices: np.ndarray, split_indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            flat = prefix_sums.reshape(2, -1)
            offsets = node_indices * prefix_sums.shape[-1]
            right = flat.take(offsets + ends.take(split_indices), 1) - flat.take(
                offsets + starts.take(split_indices), 1
            )
            return (flat.take(offsets + widths[0], 1) - right).T, right.T

        right_counts = prefix_sums[0].take(ends, -1) - prefix_sums[0].take(starts, -1)
        max_right_counts = prefix_sums[0].take(widths[:1], -1) - min_leaf_rows
        valid_splits = np.flatnonzero(
            allowed
            & (right_counts >= min_leaf_rows)
            & (right_counts <= max_right_counts)
        )
        node_indices = valid_splits // len(ends)
        left, right = get_child_totals(
            node_indices, valid_splits - node_indices * len(ends)
        )
        n_left = left[:, 0]
        n_right = right[:, 0]
        n_rows = left[:, 0] + right[:, 0]
        variance_reduction = (
            (n_left / n_rows) * (n_right / n_rows) * (means(left) - means(right)) ** 2
        )
        gains = np.zeros(right_counts.shape)
        gains.reshape(-1)[valid_splits] = variance_reduction * (
            variance_reduction > _LEAST_GAIN
        )
        best_gains = gains.max(axis=-1)
        best = (gains >= best_gains[..., None] * _TIED).argmax(axis=-1)
        totals = np.stack(get_child_totals(np.arange(best.size), best.ravel()), axis=1)
        return best, best_gains, totals.reshape(*best.shape, 2, 2)


class GradientSplitter(NamedTuple):
    """Splitter for one boosted tree. The last array of each block must hold per-class margins."""

    bins: Bins
    tests: Tests
    max_depth: int
    min_leaf_rows: int
    column_share: float
    is_first: bool
    class_no: int
    seed: np.uint64

    subtracts = True

    def draw(
        self, block: Sequence[np.ndarray], rows: np.ndarray | slice = ALL_ROWS
    ) -> tuple[np.ndarray, np.ndarray]:
        labels = block[-2][rows]
        margins = block[-1][self.class_no][rows]
        raw_gradients = gradients(labels == self.class_no, margins, self.is_first)
        return np.arange(len(labels)), np.rint(
            raw_gradients / GRADIENT_QUANTIZATION_STEP
        ).astype(np.int32)

    def sizes(self, nodes: Nodes) -> np.ndarray:
        return nodes.totals[:, 0]

    def candidates(self, nodes: Nodes) -> np.ndarray:
        n_features = len(self.bins.feature_widths)
        n_candidates = math.ceil(self.column_share * n_features)
        return sample_features(nodes, self.seed, n_features, n_candidates)

    def cells(
        self, columns: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        return columns

    def count(
        self,
        candidates: np.ndarray,
        cells: np.ndarray,
        rows: np.ndarray,
        node_indices: np.ndarray,
        row_stats: np.ndarray,
    ) -> np.ndarray:
        widths = self.bins.column_widths
        row_gradients = row_stats.take(rows).astype(float)
        return build_histograms(
            cells, widths, rows, node_indices, candidates.shape[1], row_gradients
        ).astype(np.int64)

    def split(
        self, nodes: Nodes, candidates: np.ndarray, histograms: np.ndarray
    ) -> tuple[Nodes, Nodes]:
        splits = self.tests
        widths = self.bins.column_widths
        feature_mask = np.zeros(
            (len(nodes.number), len(self.bins.feature_widths)), bool
        )
        feature_mask[np.arange(len(feature_mask)), candidates] = (
            nodes.number < 2**self.max_depth
        )
        best, _, child_totals = splits.best(
            histograms, widths, self.min_leaf_rows, feature_mask[:, splits.feature]
        )
        resolved_nodes = Nodes(
            nodes.number,
            splits.feature[best],
            splits.cut[best],
            child_totals.sum(axis=1),
        )

        child_ids = (2 * nodes.number[best > 0, None] + [0, 1]).ravel()
        totals = child_totals[best > 0].reshape(-1, 2)
        is_open = (child_ids < 2**self.max_depth) & (
            totals[:, 0] >= 2 * self.min_leaf_rows
        )
        return resolved_nodes, Nodes(
            child_ids, np.where(is_open, OPEN, LEAF), np.zeros_like(child_ids), totals
        )

    def complete(self, tree: Nodes) -> tuple[Nodes, np.ndarray]:
        """Return the tree unchanged, along with its node count and depth."""
        return tree, np.array(
            [len(tree.number), int(tree.number[-1]).bit_length() - 1], float
        )
