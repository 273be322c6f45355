"""Random forests too large to fit in memory. See :mod:`wellcast.models.deep_trees`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wellcast.models.base import Model, ClassificationProblem
from wellcast.models.bins import Bins, build_binned_blocks
from wellcast.models.deep_trees import (
    copy_trees,
    find_leaves,
    grow_trees,
    list_tree_files,
    score_binned_features,
)
from wellcast.models.gini_splits import GiniSplitter
from wellcast.session import cached, new_scratch_path
from wellcast.sources import files


@dataclass(frozen=True)
class DeepForestModel(Model):
    """A random forest whose trees are stored in ``folder``.

    A newly fitted model must be saved to outlive the shared scratch directory.
    """

    bins: Bins
    folder: str
    n_trees: int
    feature_shares: Sequence[float]

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over the trees."""
        return np.array(self.feature_shares)

    def _with_scores(self, df: DataFrame) -> DataFrame:
        encoder = self.problem.encoder
        score_fn = partial(
            _mean_class_probabilities,
            list_tree_files(df.sparkSession, self.folder, self.n_trees),
        )
        scores = score_binned_features(
            self.bins, encoder.unscaled_numbers, encoder.codes, score_fn
        )
        return df.withColumn("_scores", scores)

    def write(self, spark: SparkSession, folder: str) -> None:
        copy_trees(spark, self.folder, f"{folder}/trees")
        metadata = {"n_trees": self.n_trees, "feature_shares": self.feature_shares}
        files.write_json(
            spark, f"{folder}/forest.json", {"bins": self.bins.to_dict(), **metadata}
        )

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> DeepForestModel:
        metadata = files.read_json(spark, f"{folder}/forest.json")
        bins = Bins.from_dict(metadata.pop("bins"))
        return cls(problem, bins, f"{folder}/trees", **metadata)


def grow_forest(
    df: DataFrame,
    problem: ClassificationProblem,
    n_rows: int,
    n_trees: int,
    max_depth: int,
    max_bins: int,
    seed: int,
) -> DeepForestModel:
    """Fit bootstrapped Gini trees on all rows and write them to the shared scratch directory."""
    if not 0 < max_depth <= 30:
        raise ValueError(f"The depth must be 1 to 30, not {max_depth}.")
    spark = df.sparkSession
    numeric_features = problem.encoder.unscaled_numbers
    bins = Bins.fit(df, problem, numeric_features, n_rows, max_bins)
    seeds = np.random.SeedSequence(seed % 2**64).generate_state(2 * n_trees, np.uint64)
    splitter_args = bins.feature_widths, problem.n_classes, max_depth
    splitters = [
        GiniSplitter(*splitter_args, *seed_pair) for seed_pair in seeds.reshape(-1, 2)
    ]
    folder = new_scratch_path(spark, "forest")
    with cached(
        build_binned_blocks(df, problem, numeric_features, n_rows, bins)
    ) as blocks:
        importances = np.sum(
            grow_trees(blocks, bins, splitters, n_rows, folder), axis=0
        )
    return DeepForestModel(
        problem,
        bins,
        folder,
        n_trees,
        (importances / (importances.sum() or 1)).tolist(),
    )


def _mean_class_probabilities(trees: Sequence[str], features: np.ndarray) -> np.ndarray:
    """Average class probabilities over the trees, ignoring those with an empty bootstrap sample.

    Falls back to a uniform distribution if every sample was empty.
    """
    total = 0
    for uri in trees:
        counts, leaves = find_leaves(uri, features)
        total += (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).take(
            leaves, axis=0
        )
    total[~total.any(axis=1)] = 1
    return total / total.sum(axis=1, keepdims=True)
