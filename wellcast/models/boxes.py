"""A k-d tree with bounding boxes, used within a task to route points or to search one cell."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Round squared distances before comparing them so that floating-point error cannot break ties.
DECIMALS = 9

# Distances that could tie with the radius at that precision count as within the radius.
DISTANCE_TOLERANCE = 2 * 10.0**-DECIMALS

_CENTRE_WEIGHT = 1e-6
_ROWS_PER_LEAF = 512
_QUERIES_PER_PRODUCT = 2048

# Copy vectors in chunks of this size to bound memory use regardless of cell size.
_ROWS_PER_COPY = 4096


class BoxTree(NamedTuple):
    """A k-d tree stored as parallel arrays with one entry per node.

    Points at or below ``cut`` on ``axis`` go to node ``child``, the rest to ``child + 1``.
    Leaves have ``child == 0``. ``low`` and ``high`` are the corners of the node's bounding box.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, max_leaf_rows: int) -> BoxTree:
        """Build a tree by splitting each node at the mean of its highest-variance axis.

        Splitting stops when a node has at most ``max_leaf_rows`` points or only identical points.
        """
        nodes, node_rows = [], [np.arange(len(points))]
        for rows in node_rows:
            extents = [
                (chunk.min(axis=0), chunk.max(axis=0))
                for chunk in _iter_vector_chunks(points, rows)
            ]
            low = np.min(extents, axis=(0, 1))
            high = np.max(extents, axis=(0, 1))
            axis, threshold, child = 0, 0.0, 0
            if len(rows) > max_leaf_rows and (low < high).any():
                mean = sum(
                    chunk.sum(axis=0) for chunk in _iter_vector_chunks(points, rows)
                ) / len(rows)
                sum_squares = sum(
                    ((chunk - mean) ** 2).sum(axis=0)
                    for chunk in _iter_vector_chunks(points, rows)
                )
                axis = int(np.where(low < high, sum_squares / len(rows), -1).argmax())
                values = points[rows, axis]
                threshold = np.clip(
                    values.mean(), low[axis], np.nextafter(high[axis], -np.inf)
                )
                child = len(node_rows)
                node_rows += [rows[values <= threshold], rows[values > threshold]]
            nodes.append((axis, threshold, child, low, high))
        return cls(*map(np.array, zip(*nodes)))

    def around(
        self, leaves: np.ndarray, leaf_low: np.ndarray, leaf_high: np.ndarray
    ) -> BoxTree:
        """Return a tree with the same splits and the given leaf bounds propagated to the root."""
        low = np.full_like(self.low, np.inf)
        high = np.full_like(self.high, -np.inf)
        low[leaves], high[leaves] = leaf_low, leaf_high
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return self._replace(low=low, high=high)

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points that the splits assign to it."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and self.child[node]:
                is_left = points[rows, self.axis[node]] <= self.cut[node]
                stack += [
                    (self.child[node], rows[is_left]),
                    (self.child[node] + 1, rows[~is_left]),
                ]
            elif len(rows):
                yield node, rows

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of points within squared ``radius`` of its bounding box.

        The caller may shrink ``radius`` in place during iteration to prune the remaining leaves.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            distances = []
            for offsets in _iter_vector_chunks(points, rows):
                offsets -= np.minimum(
                    np.maximum(offsets, self.low[node]), self.high[node]
                )
                distances.append(np.einsum("ri,ri->r", offsets, offsets))
            rows = rows[np.concatenate(distances) <= radius[rows] + DISTANCE_TOLERANCE]
            if len(rows) and self.child[node]:
                stack += [(self.child[node], rows), (self.child[node] + 1, rows)]
            elif len(rows):
                yield node, rows

    def closest(
        self, points: np.ndarray, radius: np.ndarray, n_leaves: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Like ``within``, but limit each point to its leaf and the ``n_leaves`` next nearest."""
        assigned_leaf = np.zeros(len(points), np.intp)
        for leaf, rows in self.homes(points):
            assigned_leaf[rows] = leaf
        best_leaves = np.full((len(points), n_leaves + 1), -1)
        best_distances = np.full(best_leaves.shape, np.inf)
        for leaf, rows in self.within(points, radius):
            vectors = points[rows]
            low = self.low[leaf]
            high = self.high[leaf]
            # Break ties between equidistant boxes in favour of the one with the nearer centre.
            distances = ((vectors - vectors.clip(low, high)) ** 2).sum(axis=1)
            distances += _CENTRE_WEIGHT * ((vectors - (low + high) / 2) ** 2).sum(
                axis=1
            )
            distances[assigned_leaf[rows] == leaf] = -1
            farthest = best_distances[rows].argmax(axis=1)
            is_closer = distances < best_distances[rows, farthest]
            best_leaves[rows[is_closer], farthest[is_closer]] = leaf
            best_distances[rows[is_closer], farthest[is_closer]] = distances[is_closer]
        for leaf in np.unique(best_leaves[best_leaves >= 0]):
            yield leaf, np.flatnonzero((best_leaves == leaf).any(axis=1))


def nearest(
    points: np.ndarray,
    keys: np.ndarray,
    queries: np.ndarray,
    radius: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` nearest points within each query's squared radius, lowest key first on ties.

    Returns the query indices, point indices and squared distances of the matching pairs.
    """
    tree = BoxTree.grow(points, _ROWS_PER_LEAF)
    rows_by_leaf = dict(tree.homes(points))
    radius = radius.copy()
    best_points = np.zeros((len(queries), k), np.intp)
    best_distances = np.full((len(queries), k), np.inf)

    def scan_leaf(leaf: int, rows: np.ndarray) -> None:
        leaf_points = points[rows_by_leaf[leaf]]
        for start in range(0, len(rows), _QUERIES_PER_PRODUCT):
            batch_rows = rows[start : start + _QUERIES_PER_PRODUCT]
            query_idx, point_idx = _candidates(
                queries[batch_rows], leaf_points, radius[batch_rows], k
            )
            update_top_k(batch_rows[query_idx], rows_by_leaf[leaf][point_idx])

    def update_top_k(query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        updated_idx = np.unique(query_idx)
        chunk_pairs = zip(
            _iter_vector_chunks(queries, query_idx),
            _iter_vector_chunks(points, point_idx),
        )
        distances = np.concatenate([((q - p) ** 2).sum(axis=1) for q, p in chunk_pairs])
        query_idx = np.concatenate([query_idx, np.repeat(updated_idx, k)])
        point_idx = np.concatenate([point_idx, best_points[updated_idx].ravel()])
        distances = np.concatenate([distances, best_distances[updated_idx].ravel()])
        order = np.lexsort((keys[point_idx], distances.round(DECIMALS), query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        best_points[updated_idx], best_distances[updated_idx] = (
            point_idx[top_k],
            distances[top_k],
        )
        radius[updated_idx] = np.minimum(
            radius[updated_idx], best_distances[updated_idx, -1]
        )

    assigned_leaf = np.zeros(len(queries), np.intp)
    for leaf, rows in tree.homes(queries):
        assigned_leaf[rows] = leaf
        scan_leaf(leaf, rows)
    for leaf, rows in tree.within(queries, radius):
        scan_leaf(leaf, rows[assigned_leaf[rows] != leaf])
    found = np.isfinite(best_distances)
    return np.nonzero(found)[0], best_points[found], best_distances[found]


def _iter_vector_chunks(vectors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield ``vectors[rows]`` in chunks, or one empty chunk if ``rows`` is empty."""
    for start in range(0, max(len(rows), 1), _ROWS_PER_COPY):
        yield vectors[rows[start : start + _ROWS_PER_COPY]]


def _candidates(
    queries: np.ndarray, points: np.ndarray, radius: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (query, point) indices for the ``k`` nearest, via a fast matrix product."""
    partial_distances = queries @ (-2 * points.T)
    partial_distances += (points**2).sum(axis=1)
    limit = radius - (queries**2).sum(axis=1)
    rows_over_k = np.flatnonzero((partial_distances <= limit[:, None]).sum(axis=1) > k)
    if len(rows_over_k):
        limit[rows_over_k] = np.partition(
            partial_distances[rows_over_k], k - 1, axis=1
        )[:, k - 1]
    return np.nonzero(partial_distances <= limit[:, None] + DISTANCE_TOLERANCE)
