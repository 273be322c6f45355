"""Spatial partitioning of points into cells, so that a search can prune most of them.

As in range partitioning, splits are learned from a bounded sample. One k-d tree produces a few
thousand cells. If these are still too large for a task, each is split recursively with its own
tree. Only the root tree is broadcast; deeper trees stay in DataFrames and are cogrouped with their
rows in a shuffle.

A points DataFrame has a unique ``key``, plus ``numbers`` and ``codes`` columns; see
``ClassificationProblem.points``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from wellcast.functions.hashing import shuffle_key
from wellcast.models.boxes import BoxTree
from wellcast.models.shards import pack_arrays, to_dense, to_matrix, unpack
from wellcast.operators.joins import join_summary
from wellcast.session import materialize, shuffle_partitions

# Approximate limit on the feature values a task holds per input: 128 MB of doubles.
TASK_VALUES = 2**24

_SAMPLE_ROWS_PER_CELL = 32
_MIN_CELLS = 16

# Takes a tree and a table of points, and yields each leaf with the row indices routed to it.
Router = Callable[[BoxTree, pa.Table], Iterator[tuple[int, np.ndarray]]]


@dataclass(frozen=True)
class VectorSpace:
    """The feature dimensions of the points and the maximum number of rows per task."""

    n_numbers: int
    n_codes: int
    n_features: int
    task_rows: int

    @property
    def stride(self) -> int:
        """Strict upper bound on nodes per tree. A cell ID is ``parent_id * stride + leaf``."""
        return 4 * self.task_rows

    def vectors(self, points: pa.Table) -> np.ndarray:
        return to_dense(
            to_matrix(points["numbers"]), to_matrix(points["codes"]), self.n_features
        )

    def to_home(
        self, tree: BoxTree, points: pa.Table
    ) -> Iterator[tuple[int, np.ndarray]]:
        return tree.homes(self.vectors(points))

    def to_reached(
        self, tree: BoxTree, points: pa.Table
    ) -> Iterator[tuple[int, np.ndarray]]:
        return tree.within(self.vectors(points), points["radius"].to_numpy())

    def to_closest(
        self, n_cells: int, tree: BoxTree, points: pa.Table
    ) -> Iterator[tuple[int, np.ndarray]]:
        return tree.closest(self.vectors(points), points["radius"].to_numpy(), n_cells)


@dataclass(frozen=True)
class CellIndex:
    """A spatial index: materialized ``points`` with ``cell`` IDs and a table of trees per level."""

    space: VectorSpace
    points: DataFrame
    levels: Sequence[DataFrame]

    @classmethod
    def build(cls, points: DataFrame, space: VectorSpace) -> CellIndex:
        """Index a non-empty DataFrame. Each group of identical points must fit in one task."""
        points = materialize(_assign_root_cell(points))
        max_cell_rows = points.count()
        target_cell_rows = min(
            max(max_cell_rows // _MIN_CELLS, 4 * _SAMPLE_ROWS_PER_CELL),
            space.task_rows // 4,
        )
        levels = []
        while not levels or max_cell_rows > space.task_rows:
            trees = materialize(
                _fit_cell_trees(points, space, target_cell_rows, seed=len(levels))
            )
            points = materialize(
                _route_to_child_cells(points, trees, len(levels), space, space.to_home)
            )
            levels.append(materialize(_with_bounding_boxes(trees, points, space)))
            max_cell_rows = levels[-1].agg(F.max("largest")).first()[0]
        return cls(space, points, levels)

    def home_cells(self, queries: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the ID of the cell that contains each query."""
        return self._route(queries, self.space.to_home)

    def reached_cells(
        self, queries: DataFrame, n_cells: int | None = None
    ) -> DataFrame:
        """Return a row per query and ``cell`` whose bounding box is within its squared ``radius``.

        If ``n_cells`` is set, each tree routes a query only to its containing cell and at most
        ``n_cells`` others.
        """
        space = self.space
        router = (
            space.to_reached if n_cells is None else partial(space.to_closest, n_cells)
        )
        return self._route(queries, router)

    def _route(self, queries: DataFrame, router: Router) -> DataFrame:
        queries = _assign_root_cell(queries)
        for depth, trees in enumerate(self.levels):
            queries = _route_to_child_cells(queries, trees, depth, self.space, router)
        return queries


def meet(
    probe_df: DataFrame,
    build_df: DataFrame,
    max_probe_rows: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two DataFrames by ``cell`` and apply ``func`` to the cells present in both.

    To handle skew, each cell's probe rows are salted by ``key`` into buckets of about
    ``max_probe_rows`` or fewer, and its build rows are replicated to every bucket.
    """

    def apply_to_group(probe_table: pa.Table, build_table: pa.Table) -> pa.Table:
        return func(probe_table.drop_columns("_lane"), build_table)

    probe_df = materialize(probe_df)
    n_buckets = col("_n_lanes")
    bucket_counts = probe_df.groupBy("cell").agg(
        ceil(count("*") / max_probe_rows).alias("_n_lanes")
    )
    bucket_counts = materialize(bucket_counts)
    probe_salt = pmod(xxhash64("key"), n_buckets)
    build_salt = explode(sequence(lit(0).cast("bigint"), n_buckets - 1))
    # An explicit partition count stops Spark from coalescing these small but CPU-heavy partitions.
    n_groups = bucket_counts.agg(F.sum(n_buckets)).first()[0] or 1
    n_partitions = min(n_groups, shuffle_partitions(probe_df.sparkSession))
    probe_groups, build_groups = (
        join_summary(df, bucket_counts, ["cell"], "inner")
        .select(*df.columns, salt.alias("_lane"))
        .repartition(n_partitions, "cell", "_lane")
        .groupBy("cell", "_lane")
        for df, salt in ((probe_df, probe_salt), (build_df, build_salt))
    )
    return probe_groups.cogroup(build_groups).applyInArrow(apply_to_group, schema)


def _assign_root_cell(points: DataFrame) -> DataFrame:
    return points.withColumn("cell", lit(0).cast("bigint"))


def _deserialize_tree(trees: pa.Table) -> BoxTree:
    return BoxTree(*unpack(trees["tree"][0].as_py()))


def _fit_cell_trees(
    points: DataFrame, space: VectorSpace, target_cell_rows: int, seed: int
) -> DataFrame:
    """Fit one tree per cell that splits it into child cells of about ``target_cell_rows`` rows.

    The sample must fit in one task, which limits the number of child cells.
    """

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree = BoxTree.grow(space.vectors(sample.sort_by("key")), _SAMPLE_ROWS_PER_CELL)
        return pa.table({"cell": sample["cell"][:1], "tree": [pack_arrays(tree)]})

    sample_rate = least(
        lit(_SAMPLE_ROWS_PER_CELL / target_cell_rows), space.task_rows / count("*")
    )
    sample_rates = points.groupBy("cell").agg(
        sample_rate.alias("_rate"), F.min("key").alias("_first")
    )
    uniform_hash = shuffle_key(col("key"), seed) / 2.0**64 + 0.5
    is_sampled = (uniform_hash < col("_rate")) | (col("key") == col("_first"))
    sample = join_summary(points, sample_rates, ["cell"], "inner").filter(is_sampled)
    return sample.groupBy("cell").applyInArrow(fit_tree, "cell bigint, tree binary")


def _with_bounding_boxes(
    trees: DataFrame, points: DataFrame, space: VectorSpace
) -> DataFrame:
    """Recompute each tree's bounding boxes from all points rather than just the sample.

    Also adds ``largest``, the row count of the tree's largest child cell.
    """

    def update_bounds(cells: pa.Table, tree_table: pa.Table) -> pa.Table:
        low, high = np.zeros((2, len(cells), space.n_features))
        low[:, : space.n_numbers] = to_matrix(cells["low"])
        high[:, : space.n_numbers] = to_matrix(cells["high"])
        for cell_idx, code_sets in enumerate(cells["codes"].to_pylist()):
            for codes in code_sets:
                one_hot_idx = [space.n_numbers + code for code in codes if code >= 0]
                low[cell_idx, one_hot_idx], high[cell_idx, one_hot_idx] = (
                    len(codes) == 1,
                    1,
                )
        tree = _deserialize_tree(tree_table).around(
            cells["cell"].to_numpy() % space.stride, low, high
        )
        max_cell_rows = cells["n_points"].to_numpy().max()
        return pa.table(
            {
                "cell": tree_table["cell"],
                "tree": [pack_arrays(tree)],
                "largest": [max_cell_rows],
            }
        )

    numeric_cols = [col("numbers")[i] for i in range(space.n_numbers)]
    code_cols = [col("codes")[i] for i in range(space.n_codes)]
    extents = points.groupBy("cell").agg(
        count("*").alias("n_points"),
        array(*map(F.min, numeric_cols)).cast("array<double>").alias("low"),
        array(*map(F.max, numeric_cols)).cast("array<double>").alias("high"),
        array(*map(collect_set, code_cols)).cast("array<array<int>>").alias("codes"),
    )
    parent_id = call_function("div", col("cell"), lit(space.stride))
    cogrouped = (
        extents.withColumn("parent", parent_id)
        .groupBy("parent")
        .cogroup(trees.groupBy("cell"))
    )
    return cogrouped.applyInArrow(
        update_bounds, "cell bigint, tree binary, largest bigint"
    )


def _route_to_child_cells(
    df: DataFrame, trees: DataFrame, depth: int, space: VectorSpace, router: Router
) -> DataFrame:
    """Reassign rows from their current cells to the child cells selected by ``router``."""

    def route_table(tree: BoxTree, table: pa.Table) -> Iterator[pa.Table]:
        col_idx = table.schema.get_field_index("cell")
        for leaf, rows in router(tree, table):
            cell_ids = np.full(
                len(rows), table["cell"][0].as_py() * space.stride + leaf
            )
            yield table.take(rows).set_column(
                col_idx, table.schema.field(col_idx), [cell_ids]
            )

    def route_group(table: pa.Table, tree_table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        return pa.concat_tables(
            [table[:0], *route_table(_deserialize_tree(tree_table), table)]
        )

    def route_root_batches(
        tree: BoxTree, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for routed in route_table(tree, pa.table(batch)):
                yield from routed.to_batches()

    if depth:
        return meet(df, trees, space.task_rows // 4, route_group, df.schema)
    return df.mapInArrow(
        partial(route_root_batches, BoxTree(*unpack(trees.first().tree))), df.schema
    )
