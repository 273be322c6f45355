"""Queries for inspecting the records: selection, profiling and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if

from wellcast import waterpoints as wp
from wellcast.functions.values import is_true
from wellcast.jobs import cleaning
from wellcast.operators import joins, ordering, profile, quality, sampling
from wellcast.session import ensure_min_partitions, new_scratch_path
from wellcast.sources.tables import read_table
from wellcast.study import (
    Study,
    count_record_duplicates,
    flag_valid_coordinates,
    profile_columns,
    find_duplicate_locations,
)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric and categorical columns used for exploration."""
    return _read_records(spark, data_dir).select(
        "row_no", "id", *wp.NUMERICAL, *wp.CATEGORICAL
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the exploration columns for dry water points with valid coordinates."""
    dry_df = _read_records(spark, data_dir).filter(
        (col("quantity_group") == "dry") & wp.in_country()
    )
    return dry_df.select("row_no", "id", *wp.NUMERICAL, *wp.CATEGORICAL)


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first records in file order, as a small training set for a quick run."""
    records = _read_records(spark, data_dir).select(*wp.STORED_RECORD)
    return ordering.first_rows(records, wp.QUICK_RUN_ROWS, col("row_no"))


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample a fixed number of records without replacement."""
    records = _read_records(spark, data_dir).select(*wp.STORED_RECORD)
    return sampling.sample_n(records, wp.MAP_POINTS, "row_no", wp.SEED)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the records in water point name order, so equal and similar names are adjacent."""
    names = _read_records(spark, data_dir).select("row_no", "id", "wpt_name")
    numbered = ordering.add_row_numbers(
        names, [asc_nulls_last("wpt_name"), "row_no"], "sort_no"
    )
    return numbered.select("sort_no", *names.columns)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of each categorical column, as candidates for encoding."""
    counts = profile.value_counts(_read_records(spark, data_dir), wp.CATEGORICAL)
    top_values = ordering.top_k(
        counts, wp.TOP_PLACES, "n_rows", "category", ["column_name"]
    )
    return top_values.select("column_name", "place", "category", "n_rows")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    return profile_columns(_read_records(spark, data_dir))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of every numeric column."""
    return profile.describe(
        ensure_min_partitions(_read_records(spark, data_dir)), wp.NUMBER_COLUMNS
    )


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric column in a single scan."""
    return profile.describe_approx(_read_records(spark, data_dir), wp.NUMBER_COLUMNS)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, to help choose which to one-hot encode."""
    return profile.distinct_counts_approx(
        _read_records(spark, data_dir), wp.TEXT_COLUMNS
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that duplicate an earlier id, location or entire record."""
    return count_record_duplicates(_read_records(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that duplicate earlier coordinates, along with the first occurrence."""
    return find_duplicate_locations(_read_records(spark, data_dir))


def bbox_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record's coordinates lie within the country's bounding box."""
    return flag_valid_coordinates(_read_records(spark, data_dir))


def invalid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with a missing or out-of-range longitude, latitude, or either."""
    return flag_valid_coordinates(_read_records(spark, data_dir)).agg(
        count("*").alias("n_rows"),
        count_if(~col("lon_in_range")).alias("n_invalid_longitudes"),
        count_if(~col("lat_in_range")).alias("n_invalid_latitudes"),
        count_if(~col("in_range")).alias("n_invalid_coordinates"),
    )


def region_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records failing each quality check per region, to show where cleaning is needed."""
    year = col("construction_year")
    checks = {
        "n_invalid_coordinates": ~wp.in_country(),
        "n_unknown_year": ~is_true(year >= wp.EARLIEST_CONSTRUCTION_YEAR),
        "n_negative_lifetime": year > F.year("date_recorded"),
        "n_unlabelled": col("label").isNull(),
    }
    unique_keys = {"n_duplicate_ids": ["id"], "n_duplicate_locations": wp.LOCATION}
    study = Study.open(spark, data_dir)
    report = quality.quality_report(
        study.records,
        ["region_code"],
        checks,
        unique_keys,
        "row_no",
        enriched=study.with_labels,
    )
    coordinate_check, *other_checks = checks
    return report.select(
        "region_code", "n_rows", coordinate_check, *unique_keys, *other_checks
    )


def scoring_category_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories that appear only in the training data or only in the scoring data."""
    test_df = read_table(spark, data_dir, "test_values")
    return quality.compare_categories(
        _read_records(spark, data_dir), test_df, wp.FEATURES.categories
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join records and labels on id, keeping unmatched rows from both sides."""
    study = Study.open(spark, data_dir)
    records = study.records.select("id", "row_no", *wp.NUMERICAL)
    labels = study.labels.select(col("row_no").alias("label_row_no"), *wp.LABEL)
    joined_df = joins.full_outer_join_skewed(records, labels, "id")
    return joined_df.select(
        "id", "row_no", "label_row_no", *wp.NUMERICAL, "status_group"
    )


def label_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check where a positional join would give a record another water point's label."""
    study = Study.open(spark, data_dir)
    records = study.records.select("row_no", "id")
    labels = study.labels.select(*wp.STORED_LABEL)
    return joins.align_by_position(records, labels, "row_no", "id")


def lookup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's first matching label, valid or not, and its map colour."""
    color = wp.status_color(col("status_group")).alias("color")
    records = Study.open(spark, data_dir).with_labels
    return records.select("row_no", "id", "label_row_no", "status_group", color)


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with an impossibly early construction year; write the rest and their labels."""
    study = Study.open(spark, data_dir)
    valid_dfs = cleaning.drop_undated(
        study.records, study.labels, new_scratch_path(spark, "dated")
    )
    return wp.with_labels(*valid_dfs).select(
        "row_no", "id", "construction_year", "status_group"
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every record's numeric values, coordinates and spellings, recording each repair."""
    return cleaning.clean_records(ensure_min_partitions(_read_records(spark, data_dir)))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning corrects, imputes and sets to null in each column."""
    return cleaning.count_repairs(clean_records(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_values")
