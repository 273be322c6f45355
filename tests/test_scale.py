"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.support import assert_matches_sql, get_final_plan
from wellcast import study
from wellcast import waterpoints as wp
from wellcast.operators import joins, skew
from wellcast.operators.merge import upsert
from wellcast.plans import exploration, inspection, runs, streams
from wellcast.plans.catalog import get_equivalent_sql
from wellcast.sources.tables import read_table

N_ROWS = 120_000


@pytest.fixture
def skewed(spark, settings, monkeypatch):
    """A DataFrame where a third of the rows share one id, with auto-broadcast and AQE disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 1000)
    key = when(col("row_no") % 3 == 0, 0).otherwise(col("row_no"))
    return spark.range(0, N_ROWS, 1, 16).toDF("row_no").withColumn("id", key)


def largest_task_share(df):
    partition_sizes = dict(
        df.groupBy(spark_partition_id()).agg(count("row_no")).collect()
    )
    return max(partition_sizes.values()) / N_ROWS


def test_label_join_spreads_hot_key_across_partitions(skewed):
    labels = skewed.withColumn("status_group", lit("functional"))
    labelled_df = wp.with_labels(skewed, labels).filter("label + row_no >= 0")
    assert largest_task_share(labelled_df) < 0.1


@pytest.mark.parametrize("hot_side", [0, 1])
def test_full_outer_join_handles_skew_on_either_side(spark, skewed, hot_side):
    join_inputs = [spark.range(N_ROWS)]
    join_inputs.insert(hot_side, skewed)
    assert largest_task_share(joins.full_outer_join_skewed(*join_inputs, "id")) < 0.1


@pytest.mark.parametrize(
    "query",
    [
        inspection.attach_labels,
        inspection.lookup_first,
        inspection.duplicate_rows,
        inspection.drop_invalid,
        exploration.class_density,
        runs.accuracy_by_region,
        streams.stream_accuracy,
    ],
)
def test_large_table_code_paths_match_sql(spark, awkward_dir, monkeypatch, query):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(
        study, "read_table", lambda *args: read_table(*args).repartition(5)
    )
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, get_equivalent_sql(query)
    )


def test_salting_preserves_column_pruning(spark, awkward_dir, monkeypatch, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 20)
    plan = get_final_plan(exploration.status_summary(spark, awkward_dir))
    assert "_left_lane" in plan and "funder" not in plan


def test_small_upsert_uses_broadcast_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10KB"})
    target, updates = (
        spark.range(n).withColumn("day", col("id") % 7) for n in (20_000, 5)
    )
    plan = get_final_plan(upsert(target, updates, "id", ["day"]))
    assert re.search("BroadcastHashJoin .*LeftOuter", plan)


def test_filters_are_pushed_down_to_scan(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(inspection.filter_rows(spark, small_dir))
    assert (
        "EqualTo(quantity_group,dry)" in plan
        and "LessThanOrEqual(longitude,40.35)" in plan
    )


def test_unused_columns_are_pruned(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(exploration.status_summary(spark, small_dir))
    assert "funder" not in plan and "SortAggregate" not in plan


def test_top_k_applies_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 50, Partial" in get_final_plan(
        inspection.top_k(spark, small_dir)
    )


def test_global_row_numbering_avoids_single_partition(spark, small_dir):
    assert "SinglePartition" not in get_final_plan(
        inspection.sort_rows(spark, small_dir)
    )


def test_duplicate_count_shuffles_hashes_instead_of_full_rows(spark, small_dir):
    exchanges = re.findall(
        "Exchange .*", get_final_plan(inspection.duplicate_count(spark, small_dir))
    )
    assert exchanges and not any("funder" in exchange for exchange in exchanges)


@pytest.mark.parametrize(
    "query",
    [
        exploration.pair_density,
        exploration.wide_target_correlation,
        exploration.best_splits,
    ],
)
def test_label_join_is_not_recomputed(spark, small_dir, query):
    assert "FileScan" not in get_final_plan(query(spark, small_dir))


@pytest.mark.parametrize("query", [inspection.head, inspection.distinct_counts_approx])
def test_scans_are_not_coalesced(spark, small_dir, query):
    assert "Coalesce " not in get_final_plan(query(spark, small_dir))
