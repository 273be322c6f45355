import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_final_plan, collect_sorted_rows
from wellcast.llm import sharding
from wellcast.llm.arrays import lengths_to_offsets


def test_sampler_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 4, 2])
    sample_counts = Counter(
        tuple(sharding.multivariate_hypergeometric(population, 4, rng))
        for _ in range(10_000)
    )
    for sample, count in sample_counts.items():
        probability = math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        assert count / 10_000 == pytest.approx(probability, abs=0.015)


def test_allocation_matrix_has_exact_margins_for_trillions_of_rows():
    part_sizes = [10**12, 7, 0, 3 * 10**11, 5]
    piece_sizes = np.array([10**12, 3 * 10**11 + 11, 1])
    matrix = np.array(
        [
            sharding.sample_allocation_row(
                n, lengths_to_offsets(part_sizes), piece_sizes, 1
            )
            for n in range(5)
        ]
    )
    assert (
        matrix.sum(axis=1).tolist() == part_sizes
        and (matrix.sum(axis=0) == piece_sizes).all()
    )
    assert matrix.min() >= 0


def test_row_assignments_are_uniformly_distributed():
    part_offsets = lengths_to_offsets([1, 3, 1])
    piece_sizes = np.array([2, 2, 1])
    assignment_counts = Counter(
        tuple(
            np.concatenate(
                [
                    sharding.assign_rows_to_pieces(
                        part, part_offsets, piece_sizes, seed
                    )
                    for part in range(3)
                ]
            )
        )
        for seed in range(3000)
    )
    assert len(assignment_counts) == 30
    assert sum((count - 100) ** 2 / 100 for count in assignment_counts.values()) < 60


@pytest.mark.parametrize("n_shards", [1, 4, 100])
def test_edge_case_rows_produce_balanced_shards_with_contiguous_slots(
    spark, tmp_path, n_shards
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "same")] * 30,
        (None, None),
        (99, prose(0, 300_000)),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    shuffled_df = sharding.shuffle_into_shards(
        docs, n_shards, part_rows=2, piece_rows=4
    )
    written_df = sharding.write_shards(shuffled_df, str(tmp_path / "shards"))
    assert written_df.columns == docs.columns
    assert_rows(written_df.select("doc_id", "text"), rows)
    expected = [(n % n_shards, n // n_shards) for n in range(len(rows))]
    assert_rows(written_df.select("shard", "slot"), expected)
    for path in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_shuffle_uses_one_exchange_and_order_depends_only_on_seed(
    spark, tmp_path, settings
):
    path = str(tmp_path / "numbers")
    spark.range(0, 20_000, 1, 3).write.option("parquet.block.size", 4096).parquet(path)
    shuffled_df = sharding.shuffle_table(spark, path, 5, piece_rows=1500)
    assert get_final_plan(shuffled_df).split("Initial Plan")[0].count("Exchange") == 1
    baseline_rows = collect_sorted_rows(shuffled_df)
    assert np.abs(np.corrcoef(np.array(baseline_rows).T)[0, 1:]).max() < 0.03

    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert (
        collect_sorted_rows(sharding.shuffle_table(spark, path, 5, piece_rows=1500))
        == baseline_rows
    )
    assert (
        collect_sorted_rows(
            sharding.shuffle_table(spark, path, 5, seed=1, piece_rows=1500)
        )
        != baseline_rows
    )
