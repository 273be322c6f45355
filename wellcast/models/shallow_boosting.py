"""Histogram-based gradient boosting of shallow trees.

All classes are trained in the same passes, each a single stage with no shuffle. Every shard caches
its binned rows and their margins on the executors. A pass aggregates the current gradients by
class, node and bin, and the driver selects one level of splits from those histograms. The trees are
small, so they are exported as MLlib models.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from wellcast.models.base import ClassificationProblem
from wellcast.models.bins import Bins, build_binned_blocks
from wellcast.models.gradient_splits import Tests, gradients, build_histograms, means
from wellcast.models.shards import FAN_IN, unpack
from wellcast.session import (
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
    create_small_dataframe,
)
from wellcast.sources import files

ITERATIONS_PER_CHECKPOINT = 25

_SAVED_NODE = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


class _Trees(NamedTuple):
    """Tree arrays indexed by class and node, where node n has children 2n and 2n + 1.

    The last axis of ``totals`` holds the row count and the gradient sum.
    """

    test: np.ndarray
    gain: np.ndarray
    totals: np.ndarray


def boost(
    rows: DataFrame,
    problem: ClassificationProblem,
    n_rows: int,
    bins: Bins,
    weights: Sequence[float],
    max_depth: int,
    min_leaf_rows: int,
) -> list[GBTClassificationModel]:
    """Train a logistic GBT model for each class, with one tree per entry in ``weights``."""
    spark = rows.sparkSession
    numeric_features = problem.encoder.scaled_numbers
    n_classes = problem.n_classes
    get_shared_folder(spark)
    tests = Tests.of(bins)
    grown = []
    checkpoint_path = None
    blocks = build_binned_blocks(rows, problem, numeric_features, n_rows, bins)
    # Use RDDs because DataFrame query planning would take longer than the pass itself.
    shards = previous_shards = blocks.rdd.map(partial(_init_shard, n_classes))
    try:
        for iteration, weight in enumerate(weights):
            shards.persist(StorageLevel.MEMORY_AND_DISK)
            if should_checkpoint := iteration % ITERATIONS_PER_CHECKPOINT == 0:
                shards.checkpoint()
            trees = _grow_trees(
                shards, not iteration, bins, tests, n_classes, max_depth, min_leaf_rows
            )
            grown.append(trees)
            if iteration:
                previous_shards.unpersist()
            if should_checkpoint:
                if checkpoint_path:
                    files.remove_folder(spark, checkpoint_path)
                checkpoint_path = shards.getCheckpointFile()
            routes = tests.routes(trees.test[:, : 2**max_depth])
            update_margins = partial(
                _update_margins, routes, weight * means(trees.totals)
            )
            previous_shards, shards = shards, shards.map(update_margins)
    finally:
        previous_shards.unpersist()
        shards.unpersist()
        if checkpoint_path:
            files.remove_folder(spark, checkpoint_path)
    export_model = partial(
        _to_mllib_model, spark, problem.n_features, tests, grown, weights
    )
    return run_concurrently(
        spark, [partial(export_model, class_no) for class_no in range(n_classes)]
    )


def _grow_trees(
    shards: RDD,
    is_first: bool,
    bins: Bins,
    tests: Tests,
    n_classes: int,
    max_depth: int,
    min_leaf_rows: int,
) -> _Trees:
    """Grow one tree per class using histogram subtraction.

    Only the smaller sibling's histogram is computed. The other is derived from their parent's.
    """
    shape = (n_classes, 2 ** (max_depth + 1))
    widths = bins.column_widths
    trees = _Trees(np.zeros(shape, np.intp), np.zeros(shape), np.zeros((*shape, 2)))
    parent_histograms = None
    for depth in range(max_depth):
        level_start = 2**depth
        level = slice(level_start, 2 * level_start)
        counted = np.ones((n_classes, level_start), bool)
        if depth:
            row_counts = trees.totals[:, level, 0]
            counted[:, ::2] = row_counts[:, ::2] <= row_counts[:, 1::2]
            counted[:, 1::2] = ~counted[:, ::2]
        routes = tests.routes(trees.test[:, :level_start])
        histograms = _sum_partials(
            shards.map(partial(_compute_histograms, is_first, routes, counted, widths))
        )
        if depth:
            sibling_histograms = (parent_histograms - histograms).repeat(2, axis=1)
            histograms = np.where(
                counted[..., None, None],
                histograms.repeat(2, axis=1),
                sibling_histograms,
            )

        best_splits, gains, child_totals = tests.best(
            histograms, widths, min_leaf_rows, allowed=True
        )
        trees.test[:, level], trees.gain[:, level] = best_splits, gains
        trees.totals[:, level] = child_totals.sum(axis=2)
        trees.totals[:, 2 * level_start : 4 * level_start] = child_totals.reshape(
            n_classes, -1, 2
        )
        parent_histograms = histograms
    return trees


def _sum_partials(partials: RDD) -> np.ndarray:
    """Sum the per-shard arrays in shard order so that the result is bitwise reproducible."""
    while (n_shards := partials.getNumPartitions()) > FAN_IN:
        keyed = partials.mapPartitionsWithIndex(
            lambda i, arrays: [(i // FAN_IN, (i, sum(arrays)))]
        )
        groups = keyed.groupByKey(-(-n_shards // FAN_IN), int).values()
        partials = groups.map(lambda group: sum(part for _, part in sorted(group)))
    return sum(partials.collect())


def _init_shard(n_classes: int, row: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    _, columns, labels = unpack(row[0])
    return columns, labels, np.zeros((n_classes, len(labels)))


def _update_margins(
    routes: list, steps: np.ndarray, shard: tuple
) -> tuple[np.ndarray, ...]:
    columns, labels, margins = shard
    deltas = [
        class_steps.take(_route_to_nodes(tree, columns))
        for tree, class_steps in zip(routes, steps)
    ]
    return columns, labels, margins + deltas


def _route_to_nodes(routes: list, columns: np.ndarray) -> np.ndarray:
    """Return the node each row reaches after traversing every level in ``routes``."""
    nodes = np.ones(columns.shape[1], np.min_scalar_type(2 * len(routes)))
    for depth in range(len(routes).bit_length() - 1):
        goes_right = np.zeros(len(nodes), bool)
        for node, (column, low, high) in enumerate(
            routes[2**depth : 2 ** (depth + 1)], 2**depth
        ):
            goes_right |= (
                (nodes == node) & (columns[column] >= low) & (columns[column] <= high)
            )
        nodes += nodes + goes_right
    return nodes


def _compute_histograms(
    is_first: bool, routes: list, counted: np.ndarray, widths: np.ndarray, shard: tuple
) -> np.ndarray:
    """Compute row counts and gradient sums by class, node and bin for the ``counted`` nodes."""
    columns, labels, margins = shard
    level_start, histograms = counted.shape[1], []
    for class_no, tree in enumerate(routes):
        node_offsets = _route_to_nodes(tree, columns) - level_start
        rows = np.flatnonzero(counted[class_no].take(node_offsets))
        pair_indices = (node_offsets.take(rows) // 2).astype(np.intp)
        row_gradients = gradients(
            labels.take(rows) == class_no, margins[class_no].take(rows), is_first
        )
        histograms.append(
            build_histograms(
                columns,
                widths,
                rows,
                pair_indices,
                (level_start + 1) // 2,
                row_gradients,
            )
        )
    return np.array(histograms)


def _to_mllib_model(
    spark: SparkSession,
    n_features: int,
    tests: Tests,
    grown: Sequence[_Trees],
    weights: Sequence[float],
    class_no: int,
) -> GBTClassificationModel:
    """Write one class's trees in MLlib's persistence format and load them back as a model."""

    def build_metadata(class_name: str, **extra_fields: int) -> dict:
        identifiers = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"boosted_class_{class_no}",
        }
        params = {"featuresCol": "_features", "impurity": "variance"}
        provenance = {"timestamp": 0, "sparkVersion": version}
        return {
            **identifiers,
            **provenance,
            "paramMap": params,
            "defaultParamMap": {},
            **extra_fields,
        }

    version = spark.version
    model_dir = new_scratch_path(spark, "boosted")
    sizes = {"numFeatures": n_features, "numTrees": len(grown)}
    model_metadata = build_metadata("classification.GBTClassificationModel", **sizes)
    tree_metadata = json.dumps(build_metadata("regression.DecisionTreeRegressionModel"))
    metadata_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    nodes = (
        (tree_id, node)
        for tree_id, trees in enumerate(grown)
        for node in _iter_node_records(tests, *[field[class_no] for field in trees])
    )
    try:
        files.write_json(spark, f"{model_dir}/metadata/part-00000", model_metadata)
        metadata_df = create_small_dataframe(
            spark, metadata_rows, "treeID int, metadata string, weights double"
        )
        metadata_df.write.parquet(f"{model_dir}/treesMetadata")
        create_small_dataframe(spark, nodes, _SAVED_NODE).write.parquet(
            f"{model_dir}/data"
        )
        return GBTClassificationModel.read().session(spark).load(model_dir)
    finally:
        files.remove_folder(spark, model_dir)


def _iter_node_records(
    tests: Tests, split_ids: np.ndarray, gains: np.ndarray, totals: np.ndarray
) -> Iterator[tuple]:
    """Yield a tree's MLlib node records in breadth-first order.

    Split selection does not need the sum of squares, so it is not tracked and is written as NaN.
    """
    queue = [1]
    for record_id, node in enumerate(queue):
        split_id, (n_rows, gradient_sum) = split_ids[node], totals[node]
        node_fields = (
            record_id,
            gradient_sum / n_rows,
            np.nan,
            [n_rows, gradient_sum, np.nan],
            int(n_rows),
        )
        if split_id:
            split = int(tests.feature[split_id]), [tests.threshold[split_id]], -1
            yield *node_fields, gains[node], len(queue), len(queue) + 1, split
            queue += [2 * node, 2 * node + 1]
        else:
            yield *node_fields, -1.0, -1, -1, (-1, [], -1)
