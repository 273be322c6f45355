"""Tree node arrays and the interface that each tree type implements to grow by one level.

Histograms are additive integers, and all random sampling is derived from row keys and node IDs, so
a tree is identical regardless of how its rows and nodes are partitioned across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Protocol

import numpy as np

# Sentinel feature values: the node has no split, or has not been evaluated for one yet.
LEAF, OPEN = -1, -2

ALL_ROWS = slice(None)


class Nodes(NamedTuple):
    """Tree nodes. Node n routes ``feature`` bins up to ``cut`` to node 2n and the rest to 2n + 1."""

    number: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    totals: np.ndarray

    @classmethod
    def join(cls, parts: Iterable[Iterable[np.ndarray]]) -> Nodes:
        """Concatenate the nodes from all parts and sort them by node ID."""
        nodes = cls(*map(np.concatenate, zip(*parts)))
        return nodes.pick(np.argsort(nodes.number, kind="stable"))

    def pick(self, indexer: np.ndarray) -> Nodes:
        return self._make(field[indexer] for field in self)


class Splitter(Protocol):
    """Split strategy for one tree. Each row contributes a *value*, such as its weight or gradient.

    If ``subtracts`` is true, ``count`` returns one histogram per node regardless of its candidates.
    Only the smaller sibling is then aggregated; the other is derived by subtraction from the parent.
    """

    subtracts: bool

    def draw(
        self, block: Sequence[np.ndarray], rows: np.ndarray | slice = ALL_ROWS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``rows`` sampled for training, and the values of all ``rows``."""

    def sizes(self, nodes: Nodes) -> np.ndarray:
        """Return the row count of each node."""

    def candidates(self, nodes: Nodes) -> np.ndarray:
        """Return the candidate split features, one column per node."""

    def cells(
        self, columns: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Convert binned rows to the format that ``count`` expects."""

    def count(
        self,
        candidates: np.ndarray,
        cells: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
        row_values: np.ndarray,
    ) -> np.ndarray:
        """Build histograms for a batch of nodes. ``node_idx`` maps each of ``rows`` to its node."""

    def split(
        self, nodes: Nodes, candidates: np.ndarray, histograms: np.ndarray
    ) -> tuple[Nodes, Nodes]:
        """Return the nodes with their best splits (the first on ties) and the resulting children."""

    def complete(self, tree: Nodes) -> tuple[Nodes, np.ndarray]:
        """Return the finalized tree and its summary statistics."""


def sample_features(
    nodes: Nodes, seed: np.uint64, n_features: int, n_sampled: int
) -> np.ndarray:
    """Sample ``n_sampled`` distinct features per node, as one column per node in ascending order."""
    seeds = splitmix64(nodes.number.view(np.uint64) + seed)
    hashes = splitmix64(seeds[:, None] + np.arange(n_features, dtype=np.uint64))
    return np.sort(hashes.argpartition(n_sampled - 1)[:, :n_sampled]).T.copy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute the SplitMix64 hash of each value."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)
