"""A single deep Gini tree trained on all rows. See :mod:`wellcast.models.deep_trees`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from wellcast.models.base import Learner, Model, ClassificationProblem
from wellcast.models.bins import Bins, build_binned_blocks
from wellcast.models.deep_trees import (
    copy_trees,
    traverse_tree,
    grow_trees,
    read_tree,
    list_tree_files,
    score_binned_features,
)
from wellcast.models.gini_splits import GiniSplitter, merge_redundant_leaves
from wellcast.models.splits import ALL_ROWS, LEAF, Nodes
from wellcast.session import cached, new_scratch_path
from wellcast.sources import files


@dataclass(frozen=True)
class DeepTree(Learner):
    """A file-backed ``DecisionTree`` that needs no limit on the number of training rows.

    Both produce the same tree from the same bin edges. Above 10,000 rows, each estimates its own
    quantiles.
    """

    max_depth: int
    max_bins: int = 32

    def _fit(
        self, df: DataFrame, problem: ClassificationProblem, n_rows: int
    ) -> DeepTreeModel:
        if not 0 <= self.max_depth <= 30:
            raise ValueError(f"The depth must be 0 to 30, not {self.max_depth}.")
        numeric_features = problem.encoder.unscaled_numbers
        folder = new_scratch_path(df.sparkSession, "tree")
        bins = Bins.fit(df, problem, numeric_features, n_rows, self.max_bins)
        splitter_args = bins.feature_widths, problem.n_classes, self.max_depth
        with cached(
            build_binned_blocks(df, problem, numeric_features, n_rows, bins)
        ) as blocks:
            grow_trees(
                blocks,
                bins,
                [_DeterministicSplitter(*splitter_args, None, None)],
                n_rows,
                folder,
            )
        return DeepTreeModel(problem, bins, folder, self.max_depth)


@dataclass(frozen=True)
class DeepTreeModel(Model):
    """A decision tree stored in ``folder``.

    A newly fitted model must be saved to outlive the shared scratch directory.
    """

    bins: Bins
    folder: str
    max_depth: int

    def scores_at(self, spark: SparkSession, depths: Sequence[int]) -> Column:
        """Return one array column of class probabilities for the tree truncated at each depth."""
        (uri,), encoder = list_tree_files(spark, self.folder, 1), self.problem.encoder
        score_fn = partial(_shares, uri, depths)
        return score_binned_features(
            self.bins, encoder.unscaled_numbers, encoder.codes, score_fn
        )

    def _with_scores(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_scores", self.scores_at(df.sparkSession, [self.max_depth])
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        copy_trees(spark, self.folder, f"{folder}/trees")
        metadata = {"bins": self.bins.to_dict(), "max_depth": self.max_depth}
        files.write_json(spark, f"{folder}/tree.json", metadata)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> DeepTreeModel:
        metadata = files.read_json(spark, f"{folder}/tree.json")
        return cls(
            problem,
            Bins.from_dict(metadata["bins"]),
            f"{folder}/trees",
            metadata["max_depth"],
        )


class _DeterministicSplitter(GiniSplitter):
    """A splitter without sampling: every row has weight 1 and every node considers all features."""

    def draw(
        self, block: Sequence[np.ndarray], rows: np.ndarray | slice = ALL_ROWS
    ) -> tuple[np.ndarray, np.ndarray]:
        n_rows = len(block[0][rows])
        return np.arange(n_rows), np.ones(n_rows, np.uint8)

    def candidates(self, nodes: Nodes) -> np.ndarray:
        return np.arange(len(self.widths))[:, None].repeat(len(nodes.number), axis=1)

    def merits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each split's impurity gain. Rounding matches MLlib so ties break the same way."""
        n_left, n_right = sum(left.T), sum(right.T)
        partial_gain = _impurity(left + right) - n_left / (
            n_left + n_right
        ) * _impurity(left)
        return partial_gain - n_right / (n_left + n_right) * _impurity(right)

    def least_merits(self, totals: np.ndarray) -> np.ndarray:
        return np.zeros(len(totals))


def _impurity(counts: np.ndarray) -> np.ndarray:
    impurity = np.ones(len(counts))
    for probability in counts.T / np.maximum(sum(counts.T), 1):
        impurity -= probability * probability
    return impurity


def _shares(uri: str, depths: Sequence[int], features: np.ndarray) -> np.ndarray:
    full_tree, probabilities = read_tree(uri), []
    for depth in depths:
        truncated = full_tree.pick(full_tree.number < 2 ** (depth + 1))
        truncated.feature[truncated.number >= 2**depth] = LEAF
        tree = merge_redundant_leaves(truncated)
        counts = tree.totals[tree.feature < 0]
        leaves = traverse_tree(tree.feature, tree.cut[tree.feature >= 0], features)
        probabilities.append(
            (counts / counts.sum(axis=1, keepdims=True)).take(leaves, axis=0)
        )
    return np.hstack(probabilities)
