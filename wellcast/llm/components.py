"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from wellcast.llm.storage import Materializer
from wellcast.operators.skew import join_group_aggregates


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node id in its component.

    ``edges`` has two integer columns. Direction, duplicates, self-loops and nulls are ignored. The
    edge count never grows, the iteration count is logarithmic in component size, and no step
    collects all neighbours of a node in one task.
    """
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    edges = materialize(edges.select(*endpoints).filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    aggregates = [count("*").alias("degree"), F.min("neighbour").alias("lowest")]
    node_stats = _symmetrize_edges(edges).groupBy("node").agg(*aggregates)
    return node_stats.filter("lowest < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = join_group_aggregates(
        _symmetrize_edges(edges), "node", {"lowest": F.min("neighbour")}, "neighbour"
    )
    new_edges = edges_with_min.filter("neighbour > node").select(
        "neighbour", least("node", "lowest")
    )
    return new_edges.toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = join_group_aggregates(
        edges, "node", {"lowest": F.min("root")}, "root"
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges_with_min.select(source_node, "lowest").toDF("node", "root").distinct()
