"""Test that nearest-neighbour search within a cell has low memory overhead."""

import tracemalloc

import numpy as np

from wellcast.models.boxes import nearest


def measure_peak_bytes(points, queries, k):
    tracemalloc.start()
    try:
        neighbours = nearest(
            points, np.arange(len(points)), queries, np.full(len(queries), np.inf), k
        )
        assert len(neighbours[0]) == k * len(queries)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_search_does_not_copy_entire_large_cell():
    points = np.random.default_rng(0).random((100_000, 80))
    assert measure_peak_bytes(points, points[:20], 30) < points.nbytes / 2


def test_tied_neighbours_are_not_all_copied_at_once():
    points = np.eye(200)
    queries = np.zeros((1000, 200))
    assert measure_peak_bytes(points, queries, 30) < len(queries) * points.nbytes / 4
