"""Inspection of fitted trees: node tables, truncation by depth and feature importance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wellcast.functions.labels import per_class
from wellcast.models.base import Model
from wellcast.models.deep_forest import DeepForestModel
from wellcast.models.trees import ForestModel, TreeModel
from wellcast.operators.cuts import gini
from wellcast.operators.ordering import top_k
from wellcast.session import new_scratch_path, create_small_dataframe
from wellcast.sources import files


@dataclass(frozen=True)
class Node:
    """A tree node with training row counts per class. Values <= ``threshold`` go to the left."""

    counts: Sequence[int]
    feature: str | None = None
    threshold: float | None = None
    children: Sequence[Node] = ()
    n_fitted_leaves: int = 1

    def walk(self, node_id: int = 1) -> Iterator[tuple[int, Node]]:
        """Yield (ID, node) pairs in preorder, where node n has children 2n and 2n + 1."""
        yield node_id, self
        for side, child in enumerate(self.children):
            yield from child.walk(2 * node_id + side)

    def leaves(self) -> list[Node]:
        return [node for _, node in self.walk() if not node.children]

    def cut_at(self, depth: int) -> Node:
        """Return the tree that fitting with this maximum depth would have produced.

        Trees are grown greedily from the root, so it is enough to truncate this tree and merge
        sibling leaves that predict the same class.
        """
        children = [child.cut_at(depth - 1) for child in self.children] if depth else []
        majority_classes = {np.argmax(child.counts) for child in children}
        if len(majority_classes) > 1 or any(child.children for child in children):
            return replace(self, children=children)
        return Node(self.counts, n_fitted_leaves=self.n_fitted_leaves)


def load_root_node(spark: SparkSession, model: TreeModel) -> Node:
    """Load a tree from MLlib's saved node table, whose size is bounded by depth or ``max_fit_rows``."""
    scratch_path = new_scratch_path(spark, "tree")
    model.write(spark, scratch_path)
    nodes_df = spark.read.parquet(f"{scratch_path}/data").select(
        "id", "impurityStats", "leftChild", "rightChild", "split.*"
    )
    rows_by_id = {row["id"]: row for row in nodes_df.toArrow().to_pylist()}
    files.remove_folder(spark, scratch_path)
    feature_names = model.problem.encoder.names

    def build_node(node_id: int) -> Node:
        row = rows_by_id[node_id]
        counts = [int(count) for count in row["impurityStats"]]
        if row["leftChild"] < 0:
            return Node(counts)
        children = [build_node(row["leftChild"]), build_node(row["rightChild"])]
        n_leaves = sum(child.n_fitted_leaves for child in children)
        feature = feature_names[row["featureIndex"]]
        threshold = row["leftCategoriesOrThreshold"][0]
        return Node(counts, feature, threshold, children, n_leaves)

    return build_node(0)


def tree_nodes(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per tree node with its split, training class counts and ``gini`` impurity."""
    n_classes = model.problem.n_classes
    nodes = load_root_node(spark, model).walk() if isinstance(model, TreeModel) else ()
    rows = [
        (
            node_id,
            node_id.bit_length() - 1,
            node.feature,
            node.threshold,
            sum(node.counts),
            *node.counts,
        )
        for node_id, node in nodes
    ]
    count_fields = ", ".join(f"n_{class_id} bigint" for class_id in range(n_classes))
    schema = f"node_no int, depth int, feature string, threshold double, n_rows bigint, {count_fields}"
    return create_small_dataframe(spark, rows, schema).withColumn(
        "gini", gini(per_class("n", n_classes))
    )


def feature_importance(spark: SparkSession, model: Model, k: int) -> DataFrame:
    """Return a forest's top ``k`` features with their normalized impurity-based importances.

    If the forest has no splits, all features get equal importance.
    """
    feature_names = model.problem.encoder.names
    is_forest = isinstance(model, ForestModel | DeepForestModel)
    weights = model.importances() if is_forest else np.zeros(len(feature_names))
    importances = (
        weights / weights.sum()
        if weights.any()
        else np.full(len(feature_names), 1 / len(feature_names))
    )
    importance_df = create_small_dataframe(
        spark, zip(feature_names, importances), "feature string, importance double"
    )
    return top_k(importance_df, k, "importance", "feature").select(
        "place", "feature", "importance"
    )
