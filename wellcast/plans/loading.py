"""Queries that load uploads and merge them into the stored tables.

Uploads are archived as tables with one row per line: ``line_no``, ``file_name`` and ``line_text``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellcast import waterpoints as wp
from wellcast.jobs import ingest, merging
from wellcast.jobs.submission import write_submission
from wellcast.operators.profile import compute_column_stats
from wellcast.operators.reshape import stack
from wellcast.session import run_concurrently, ensure_min_partitions, new_scratch_path
from wellcast.sources import csv
from wellcast.sources.outputs import VersionedOutput
from wellcast.sources.tables import read_table

UPLOADS = {
    "upload_training_lines": wp.RECORD,
    "upload_label_lines": wp.LABEL,
    "upload_test_lines": wp.RECORD,
}


def unpack_upload(spark: SparkSession, data_dir: str, name: str) -> str:
    """Restore the CSV files of an archived upload and return their directory."""
    return csv.write_lines_to_files(
        read_table(spark, data_dir, name), new_scratch_path(spark, name)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the label upload into typed rows, with missing values as nulls."""
    return csv.read_csv(
        spark, unpack_upload(spark, data_dir, "upload_label_lines"), wp.LABEL, "id"
    )


def csv_scan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the training upload into typed rows, including the visit date."""
    upload_dir = unpack_upload(spark, data_dir, "upload_training_lines")
    return csv.read_csv(spark, upload_dir, wp.RECORD, "id")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labels as CSV and read them back. Empty strings are read back as null."""
    labels = read_table(spark, data_dir, "training_labels")
    return write_submission(labels, new_scratch_path(spark, "labels-csv"))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for each file in the training upload."""
    lines = ensure_min_partitions(read_table(spark, data_dir, "upload_training_lines"))
    return csv.infer_types(
        lines, list(wp.RECORD), dates=["date_recorded"], by=["file_name"]
    )


def csv_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three uploads with schema inference and compute statistics for each column."""
    scratch_dir = new_scratch_path(spark, "inferred")

    def load_and_profile(name: str) -> DataFrame:
        # Sort so that each file's header is written to its first part file.
        lines = read_table(spark, data_dir, name).orderBy("line_no")
        csv_dir = csv.write_lines_to_files(lines, f"{scratch_dir}/{name}-files")
        df = ingest.load_inferred(
            spark, csv_dir, f"{scratch_dir}/{name}", dates=["date_recorded"]
        )
        stats = compute_column_stats(df or spark.range(0).select())
        return stats.select(lit(name).alias("table_name"), "*")

    return stack(
        run_concurrently(spark, [partial(load_and_profile, name) for name in UPLOADS])
    )


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid upload lines with the rejection reason and the offending column."""

    def find_bad_lines(name: str) -> DataFrame:
        lines = ensure_min_partitions(read_table(spark, data_dir, name))
        parsed = csv.parse_lines(lines, UPLOADS[name], "id").withColumn(
            "table_name", lit(name)
        )
        return csv.bad_lines(parsed, "table_name", "line_no")

    return VersionedOutput(spark, new_scratch_path(spark, "quarantine")).write(
        stack(map(find_bad_lines, UPLOADS))
    )


def load_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both record uploads and count their bad lines, duplicates and invalid coordinates."""
    names = ["upload_training_lines", "upload_test_lines"]
    upload_dirs = run_concurrently(
        spark, [partial(unpack_upload, spark, data_dir, name) for name in names]
    )
    return ingest.load_and_validate(
        spark, dict(zip(names, upload_dirs)), new_scratch_path(spark, "load")
    )


def record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the upload into the stored records and return the latest record per water point."""
    scratch_dir = new_scratch_path(spark, "records")
    merging.init_records_table(
        read_table(spark, data_dir, "training_values"), f"{scratch_dir}/current"
    )
    lines = ensure_min_partitions(read_table(spark, data_dir, "upload_training_lines"))
    return merging.merge_upload(
        lines, "line_no", f"{scratch_dir}/current", f"{scratch_dir}/upload"
    )


def label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the status reports into the labels and return the current label per water point."""
    table_path = new_scratch_path(spark, "labels")
    merging.init_labels_table(
        read_table(spark, data_dir, "training_labels"), table_path
    )
    merged = merging.merge_reports(
        read_table(spark, data_dir, "status_reports"), table_path
    )
    return merged.drop("reported_at")
