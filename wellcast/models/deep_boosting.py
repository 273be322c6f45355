"""Gradient boosting with file-backed trees. See :mod:`wellcast.models.deep_trees`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wellcast.models.base import ClassificationProblem
from wellcast.models.bins import Bins, build_binned_blocks
from wellcast.models.deep_trees import (
    find_leaves,
    grow_trees,
    list_tree_files,
    unpack_blocks,
)
from wellcast.models.gradient_splits import (
    GRADIENT_QUANTIZATION_STEP,
    GradientSplitter,
    Tests,
    means,
)
from wellcast.models.shards import pack_arrays
from wellcast.session import materialize

ITERATIONS_PER_CHECKPOINT = 4


def fit_boosted_trees(
    df: DataFrame,
    problem: ClassificationProblem,
    n_rows: int,
    bins: Bins,
    weights: Sequence[float],
    max_depth: int,
    min_leaf_rows: int,
    feature_fraction: float,
    seed: int,
    folder: str,
) -> np.ndarray:
    """Fit a tree per weight and class, write to a new folder, and return node counts and depths."""
    spark = df.sparkSession
    n_classes = problem.n_classes
    splitter_args = bins, Tests.of(bins), max_depth, min_leaf_rows, feature_fraction
    seeds = np.random.SeedSequence(seed % 2**64).generate_state(
        len(weights) * n_classes, np.uint64
    )
    blocks = build_binned_blocks(
        df, problem, problem.encoder.scaled_numbers, n_rows, bins
    )
    prev_blocks = blocks
    update_fn = partial(_init_margins, n_classes)
    tree_stats = []
    try:
        for iteration, class_seeds in enumerate(seeds.reshape(-1, n_classes)):
            prev_blocks, blocks = blocks, blocks.mapInArrow(update_fn, blocks.schema)
            if (iteration + 1) % ITERATIONS_PER_CHECKPOINT:
                blocks.persist()
            else:
                blocks = materialize(blocks)
            splitters = [
                GradientSplitter(*splitter_args, not iteration, *s)
                for s in enumerate(class_seeds)
            ]
            tree_stats.append(
                grow_trees(
                    blocks,
                    bins,
                    splitters,
                    n_rows,
                    _iteration_folder(folder, iteration),
                )
            )
            prev_blocks.unpersist()
            trees = list_iteration_files(spark, folder, iteration, n_classes)
            update_fn = partial(_update_margins, bins, trees, weights[iteration])
    finally:
        prev_blocks.unpersist()
        blocks.unpersist()
    return np.array(tree_stats, int)


def list_iteration_files(
    spark: SparkSession, folder: str, iteration: int, n_classes: int
) -> list[str]:
    return list_tree_files(spark, _iteration_folder(folder, iteration), n_classes)


def margins(
    trees: Sequence[Sequence[str]], weights: Sequence[float], features: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of leaf values per row and class, given tree files per iteration."""
    total_margins = np.zeros((len(trees[0]), features.shape[1]))
    for weight, class_uris in zip(weights, trees):
        for class_margins, uri in zip(total_margins, class_uris):
            leaf_totals, leaves = find_leaves(uri, features)
            class_margins += (
                weight * GRADIENT_QUANTIZATION_STEP * means(leaf_totals)
            ).take(leaves)
    return total_margins.T


def _iteration_folder(folder: str, iteration: int) -> str:
    return f"{folder}/iteration={iteration}"


def _init_margins(
    n_classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in unpack_blocks(batches):
        yield pa.record_batch(
            {"block": [pack_arrays([*block, np.zeros((n_classes, len(block[0])))])]}
        )


def _update_margins(
    bins: Bins, trees: Sequence[str], weight: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, columns, labels, prev_margins in unpack_blocks(batches):
        new_margins = (
            prev_margins + margins([trees], [weight], bins.features(columns)).T
        )
        yield pa.record_batch(
            {"block": [pack_arrays([keys, columns, labels, new_margins])]}
        )
