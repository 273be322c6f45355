"""k-nearest-neighbour search by squared Euclidean distance on scaled features, with no cross join.

The training rows are partitioned into cells. Each query first searches its home cell. The distance
to the k-th neighbour found there is an upper bound on the search radius, so the query then scans
only the cells whose bounding box lies within that radius. The result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    get,
    lit,
    min_by,
    rint,
    row_number,
    sort_array,
    xxhash64,
)

from wellcast.functions.labels import alias_by_class, per_class
from wellcast.models.base import Learner, Model, ClassificationProblem
from wellcast.models.boxes import DECIMALS, nearest
from wellcast.models.cells import TASK_VALUES, CellIndex, VectorSpace, meet
from wellcast.session import materialize, create_small_dataframe

_PAIRS = "key bigint, cell bigint, neighbour bigint, neighbour_label int, squared_distance double"


def find_nearest_neighbours(
    queries: DataFrame,
    training_df: DataFrame,
    problem: ClassificationProblem,
    k: int,
    max_extra_cells: int | None = None,
    task_values: int = TASK_VALUES,
) -> DataFrame:
    """Return the ``k`` nearest training rows for each query, or all of them if there are fewer.

    The output columns are the query key, ``place`` (rank), ``neighbour`` (key), ``neighbour_label``
    and ``squared_distance``. Distances are compared to nine decimals, with ties going to the lower key.

    Setting ``max_extra_cells`` makes the search approximate: besides its home cell, a query scans
    at most that many of the nearest cells per index level. It still gets ``k`` rows with exact
    distances.
    """
    spec = problem.encoder.spec
    task_rows = task_values // problem.n_features
    space = VectorSpace(
        len(spec.numeric_names), len(spec.categories), problem.n_features, task_rows
    )
    if not 0 < k <= task_rows:
        raise ValueError(f"There must be 1 to {task_rows} neighbours, not {k}.")

    if training_df.isEmpty():
        pairs_df = create_small_dataframe(training_df.sparkSession, [], _PAIRS)
    else:
        index = CellIndex.build(
            _limit_duplicate_points(problem.points(training_df), k), space
        )
        pairs_df = _find_candidate_neighbours(
            index, problem.points(queries, labelled=False), k, max_extra_cells
        )

    distance_window = Window.partitionBy("key").orderBy(
        rint(col("squared_distance") * 10**DECIMALS), "neighbour"
    )
    ranked_df = pairs_df.withColumn("place", row_number().over(distance_window)).filter(
        col("place") <= k
    )
    return ranked_df.select(
        col("key").alias(problem.key),
        "place",
        "neighbour",
        "neighbour_label",
        "squared_distance",
    )


def count_votes(
    queries: DataFrame, neighbours: DataFrame, problem: ClassificationProblem
) -> DataFrame:
    """Add each query's ``nearest`` neighbour and its neighbour count per class, ``votes_<i>``."""
    votes = [count_if(col("neighbour_label") == i) for i in range(problem.n_classes)]
    vote_counts_df = neighbours.groupBy(problem.key).agg(
        min_by("neighbour", "place").alias("nearest"), *alias_by_class("votes", votes)
    )
    vote_columns = [f"votes_{class_no}" for class_no in range(problem.n_classes)]
    return queries.join(vote_counts_df, problem.key, "left").fillna(0, vote_columns)


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """k-NN classifier that scores a row by the class proportions of its ``k`` nearest neighbours."""

    k: int = 5

    def _fit(
        self, rows: DataFrame, problem: ClassificationProblem, n_rows: int
    ) -> NeighbourModel:
        training_df = rows.select(
            problem.key, problem.label, *problem.encoder.spec.inputs
        )
        return NeighbourModel(problem, training_df, self.k)


@dataclass(frozen=True)
class NeighbourModel(Model):
    """k-NN model that stores the training rows. Rows being scored also need a unique key."""

    training: DataFrame
    k: int

    def _with_scores(self, rows: DataFrame) -> DataFrame:
        neighbours_df = find_nearest_neighbours(
            rows, self.training, self.problem, self.k
        )
        votes = per_class("votes", self.problem.n_classes)
        vote_fractions = array(*[class_votes / sum(votes) for class_votes in votes])
        return count_votes(rows, neighbours_df, self.problem).withColumn(
            "_scores", vote_fractions
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        self.training.withColumn("_k", lit(self.k)).write.parquet(folder)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, problem: ClassificationProblem
    ) -> NeighbourModel:
        saved_df = spark.read.parquet(folder)
        return cls(problem, saved_df.drop("_k"), saved_df.first()["_k"])


def _limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest keys among duplicate points; the rest can never rank in the top ``k``.

    Spark applies this limit before the shuffle, so heavily duplicated points do not cause skew. The
    hash is only there to avoid array comparisons in the sort.
    """
    duplicate_window = Window.partitionBy(
        xxhash64("codes", "numbers"), "codes", "numbers"
    ).orderBy("key")
    ranked_df = points.withColumn("_copy", row_number().over(duplicate_window))
    return ranked_df.filter(col("_copy") <= k).drop("_copy")


def _find_candidate_neighbours(
    index: CellIndex, queries: DataFrame, k: int, max_extra_cells: int | None
) -> DataFrame:
    """Return candidate pairs that include each query's ``k`` nearest, up to ``k`` per scanned cell."""

    def scan_cells(query_cells_df: DataFrame) -> DataFrame:
        probes_df = query_cells_df.select("cell", "key", "numbers", "codes", "radius")
        scan_fn = partial(_scan_cell, index.space, k)
        return meet(
            probes_df, index.points, index.space.task_rows // 4, scan_fn, _PAIRS
        )

    def with_search_radius(candidates_df: DataFrame) -> DataFrame:
        radius = get(sort_array(collect_list("squared_distance")), k - 1)
        agg_exprs = [
            coalesce(radius, unbounded).alias("radius"),
            collect_set("cell").alias("seen"),
        ]
        return queries.join(candidates_df.groupBy("key").agg(*agg_exprs), "key")

    def scan_unvisited_cells(queries_df: DataFrame, max_cells: int | None) -> DataFrame:
        query_cells_df = index.reached_cells(queries_df, max_cells)
        return scan_cells(query_cells_df.filter(~array_contains("seen", col("cell"))))

    unbounded = lit(float("inf"))
    candidates_df = materialize(
        scan_cells(index.home_cells(queries).withColumn("radius", unbounded))
    )
    if not candidates_df.groupBy("key").count().filter(col("count") < k).isEmpty():
        # A home cell with under k points gives no radius. No cell is empty, so k more cells suffice.
        unbounded_df = with_search_radius(candidates_df).filter(
            col("radius") == unbounded
        )
        candidates_df = materialize(
            candidates_df.unionByName(scan_unvisited_cells(unbounded_df, k))
        )
    return candidates_df.unionByName(
        scan_unvisited_cells(with_search_radius(candidates_df), max_extra_cells)
    )


def _scan_cell(
    space: VectorSpace, k: int, queries: pa.Table, points: pa.Table
) -> pa.Table:
    keys = points["key"].to_numpy()
    radius = queries["radius"].to_numpy()
    query_idx, point_idx, distances = nearest(
        space.vectors(points), keys, space.vectors(queries), radius, k
    )
    return pa.table(
        {
            "key": queries["key"].take(query_idx),
            "cell": queries["cell"].take(query_idx),
            "neighbour": keys[point_idx],
            "neighbour_label": points["label"].take(point_idx),
            "squared_distance": distances,
        }
    )
