"""Tests for order-dependent operators against plain Python, across many range partitions."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc

from tests.support import assert_rows, collect_sorted_rows
from wellcast.operators import ordering, sampling
from wellcast.plans import exploration, inspection, preparation
from wellcast.session import create_small_dataframe


@pytest.fixture
def rows():
    """Generate rows with position gaps, a skewed group, a null group and a long run of null values."""
    rng = random.Random(3)
    return [
        (
            rng.choice([1] * 20 + [0, 2, 3, None]),
            position,
            (
                rng.randrange(9)
                if rng.random() < 0.1 and not 2000 < position < 7000
                else None
            ),
        )
        for position in sorted(rng.sample(range(10_000), 1500))
    ]


@pytest.fixture
def table(spark, rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return create_small_dataframe(
        spark, rows, "grp int, position bigint, value bigint"
    ).repartition(5)


def test_row_numbers_are_consecutive_in_sort_order(table, rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], -row[1]))
    numbered_df = ordering.add_row_numbers(
        table, [asc_nulls_last("grp"), desc("position")], "n", 0
    )
    assert_rows(numbered_df, [(*row, row_no) for row_no, row in enumerate(sorted_rows)])


def test_running_sums_span_partitions_and_reset_per_group(table, rows):
    totals, expected = Counter(), []
    for group, position, value in rows:
        totals[group] += position
        expected.append((group, position, value, totals[group]))
    sums_df = ordering.add_running_sums(
        table, ["grp"], ["position"], {"total": col("position")}
    )
    assert_rows(sums_df, expected)


def test_forward_fill_spans_all_null_partitions(table, rows):
    last_values, expected = {}, []
    for group, position, value in rows:
        last_values[group] = last_values.get(group) if value is None else value
        expected.append((group, position, last_values[group]))
    filled_df = ordering.forward_fill(
        table, ["grp"], ["position"], {"value": col("value")}
    )
    assert_rows(filled_df, expected)


@pytest.mark.parametrize("n", [0, 1, 700, 5000])
def test_first_rows(table, rows, n):
    assert_rows(ordering.first_rows(table, n, col("position")), rows[:n])


def test_top_k_breaks_ties_by_name_descending(spark):
    scores_df = create_small_dataframe(
        spark, [(0.4, "a"), (0.4, "b"), (0.2, "c")], "score double, name string"
    )
    assert_rows(
        ordering.top_k(scores_df, 2, "score", "name"), [(0.4, "b", 1), (0.4, "a", 2)]
    )


def test_sample_depends_on_seed_but_not_partitioning(table, rows):
    sample = collect_sorted_rows(sampling.sample_n(table, 200, "position", seed=1))
    assert len(set(sample)) == 200 and set(sample) <= set(rows)
    assert (
        collect_sorted_rows(
            sampling.sample_n(table.repartition(2), 200, "position", seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_rows(sampling.sample_n(table, 200, "position", seed=2)) != sample
    )


@pytest.mark.parametrize("n_rows", [0, 1, 5, 15, 5001])
def test_split_has_exact_size(spark, n_rows):
    split_df = sampling.exact_split(spark.range(n_rows), 0.2, "id", seed=1)
    assert split_df.filter("split = 'test'").count() == math.ceil(n_rows / 5)


def test_split_is_independent_of_pass_count_and_partitioning(spark, monkeypatch):
    expected = collect_sorted_rows(
        sampling.exact_split(spark.range(30_000), 0.2, "id", seed=1)
    )
    monkeypatch.setattr(sampling, "_MAX_ROWS_TO_SORT", 1)
    repartitioned_df = spark.range(30_000).repartition(3)
    assert (
        collect_sorted_rows(sampling.exact_split(repartitioned_df, 0.2, "id", seed=1))
        == expected
    )


def test_train_test_split_is_independent_of_class_and_position(spark, medium_dir):
    split_pdf = (
        preparation.train_test_split(spark, medium_dir).toPandas().sort_values("row_no")
    )
    is_test = (split_pdf["split"] == "test").reset_index(drop=True)
    assert is_test.sum() == math.ceil(len(split_pdf) / 5)
    for groups in (
        split_pdf["status_group"].to_numpy(),
        is_test.index * 4 // len(split_pdf),
    ):
        assert is_test.groupby(groups).mean().between(0.15, 0.25).all()


def test_sampled_records_span_entire_file(spark, small_dir, study):
    records = collect_sorted_rows(study.records)
    sample = collect_sorted_rows(inspection.sample_n(spark, small_dir))
    assert len(set(sample)) == 200 and set(sample) <= set(records)
    quartile_counts = Counter((row[0] - 1) * 4 // len(records) for row in sample)
    assert all(20 <= quartile_counts[quartile] <= 80 for quartile in range(4))


def test_map_points_match_source_color_and_hover_text(spark, awkward_dir):
    points_df = exploration.map_points(spark, awkward_dir).select(
        "row_no", "color", "hover_text"
    )
    all_points_df = inspection.lookup_first(spark, awkward_dir).join(
        exploration.map_captions(spark, awkward_dir), "row_no"
    )
    sample = collect_sorted_rows(points_df)
    assert len(set(sample)) == len(sample) == 200
    assert set(sample) <= set(
        collect_sorted_rows(all_points_df.select(*points_df.columns))
    )
