"""Tests for cell-based nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, lit, pmod, xxhash64

from tests.support import assert_rows
from wellcast.models import boxes, neighbours
from wellcast.models.base import ClassificationProblem
from wellcast.models.cells import CellIndex, VectorSpace, meet
from wellcast.models.neighbours import find_nearest_neighbours
from wellcast.operators.features import FeatureEncoder, FeatureSpec
from wellcast.plans import modelling
from wellcast.session import create_small_dataframe
from wellcast.study import Study


def vectors(df, problem):
    vector = concat(
        problem.encoder.scaled_numbers, problem.encoder.vocabulary.indicators()
    )
    rows = sorted(df.select(problem.key, vector).collect())
    return np.array([row[0] for row in rows]), np.array([row[1] for row in rows])


def brute_force_knn(queries_df, training_df, problem, k):
    keys, points = vectors(training_df, problem)
    for key, query in zip(*vectors(queries_df, problem)):
        distances = ((points - query) ** 2).sum(axis=1)
        for rank, i in enumerate(np.lexsort((keys, distances.round(9)))[:k], 1):
            yield int(key), rank, int(keys[i]), float(distances[i])


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate points on a coarse grid to force distance ties. A third are duplicates of one point."""
    rng = np.random.default_rng(5)

    def make_point():
        if rng.random() < 1 / 3:
            return 3, 3, "a", "x"
        x, y = rng.integers(0, 30, 2).tolist()
        return (
            x or None,
            y,
            rng.choice(["a"] * 9 + ["b", None]),
            rng.choice(["x", "y", ""]),
        )

    rows = [(key, key % 3, *make_point()) for key in range(2500)] + [
        (-5, 0, 99, 99, "rare", None)
    ]
    df = create_small_dataframe(
        spark, rows, "n bigint, label int, x int, y int, kind string, use string"
    )
    encoder = FeatureEncoder.fit(df, FeatureSpec(["x", "y"], ["kind", "use"]))
    return (
        df.filter("n % 5 = 0"),
        df.filter("n % 5 != 0"),
        ClassificationProblem(encoder, "abc", "n"),
    )


@pytest.mark.parametrize(
    ("k", "task_values"), [(30, 2**24), (3, 1500)], ids=["flat", "nested"]
)
def test_search_matches_brute_force(crowd, k, task_values):
    neighbours_df = find_nearest_neighbours(*crowd, k, task_values=task_values)
    assert_rows(neighbours_df.drop("neighbour_label"), brute_force_knn(*crowd, k))


def test_fewer_training_rows_than_neighbours(crowd):
    queries_df, training_df, problem = crowd
    knn_args = queries_df, training_df.filter("n < 4"), problem
    assert_rows(
        find_nearest_neighbours(*knn_args, 5).drop("neighbour_label"),
        brute_force_knn(*knn_args, 5),
    )


def test_index_splits_cells_to_task_size_and_prunes_most_cells(spark):
    x, y = (pmod(xxhash64("id", lit(axis)), 1000) / 1000 for axis in range(2))
    points_df = spark.range(4000).select(
        col("id").alias("key"),
        array(x, y).alias("numbers"),
        array().cast("array<int>").alias("codes"),
    )
    index = CellIndex.build(
        points_df, VectorSpace(n_numbers=2, n_codes=0, n_features=2, task_rows=200)
    )
    sizes = [row["count"] for row in index.points.groupBy("cell").count().collect()]
    assert len(index.levels) > 1 and max(sizes) <= 200 and sum(sizes) == 4000
    assert (
        index.reached_cells(points_df.withColumn("radius", lit(0.02**2))).count()
        < 2 * 4000
    )


@pytest.mark.parametrize("k", [1, 7, 600])
def test_search_within_a_cell(k):
    rng = np.random.default_rng(k)
    points = rng.integers(0, 9, (3000, 4)) / 7
    queries = rng.integers(0, 9, (200, 4)) / 7
    keys = rng.permutation(3000)
    radius = rng.choice([0, 2 / 49, np.inf], 200)
    query_idx, point_idx, _ = boxes.nearest(points, keys, queries, radius, k)
    for i, vector in enumerate(queries):
        distances = ((points - vector) ** 2).sum(axis=1).round(9)
        nearest = np.lexsort((keys, distances))[:k]
        assert list(point_idx[query_idx == i]) == list(
            nearest[distances[nearest] <= radius[i] + 1e-9]
        )


@pytest.fixture
def visits(monkeypatch):
    """Record the number of cells and candidate points searched per query in each cell scan."""
    scans = []

    def record_scan(queries_df, points_df, *args):
        cells_by_query = queries_df.join(
            points_df.groupBy("cell").count(), "cell"
        ).groupBy("key")
        scans.append(
            [
                row[1:]
                for row in cells_by_query.agg(count("*"), F.sum("count")).collect()
            ]
        )
        return meet(queries_df, points_df, *args)

    monkeypatch.setattr(neighbours, "meet", record_scan)
    return scans


def test_approximate_search_scans_fewer_candidates(spark, medium_dir, visits):
    study = Study.open(spark, medium_dir)

    def count_candidate_pairs(extra_cells):
        visits.clear()
        find_nearest_neighbours(
            study.holdout, study.training, study.problem, 5, extra_cells
        )
        return sum(n_points for scan in visits for _, n_points in scan)

    assert 0.7 * count_candidate_pairs(None) > count_candidate_pairs(
        modelling.EXTRA_CELLS
    )
    assert max(n_cells for n_cells, _ in visits[-1]) <= modelling.EXTRA_CELLS


def test_approximate_search_meets_recall_target_with_exact_distances(spark, medium_dir):
    study = Study.open(spark, medium_dir)
    exact_neighbours = brute_force_knn(study.holdout, study.training, study.problem, 5)
    kth_distances = {
        key: distance for key, rank, _, distance in exact_neighbours if rank == 5
    }
    vectors_by_key = dict(zip(*vectors(study.examples, study.problem)))

    approx_neighbours = modelling.knn_approx(spark, medium_dir).collect()
    pairs = {(row.row_no, row.neighbour_row_no) for row in approx_neighbours}
    assert len(pairs) == len(approx_neighbours) == 5 * len(kth_distances)
    assert (
        np.mean(
            [
                row.squared_distance <= kth_distances[row.row_no] + 1e-9
                for row in approx_neighbours
            ]
        )
        >= 0.9
    )
    for row in approx_neighbours:
        true_distance = (
            (vectors_by_key[row.row_no] - vectors_by_key[row.neighbour_row_no]) ** 2
        ).sum()
        assert row.squared_distance == pytest.approx(true_distance, abs=1e-12)
