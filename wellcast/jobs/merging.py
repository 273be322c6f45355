"""Upsert uploads and field reports into tables with one current row per water point.

A merge reads the current table version and writes a new one, so an interrupted merge leaves the
table unchanged. The ``action`` column records how the latest merge affected each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wellcast import waterpoints as wp
from wellcast.functions.values import case_when
from wellcast.jobs.ingest import write_upload
from wellcast.operators.joins import get_last_per_key
from wellcast.operators.merge import upsert
from wellcast.sources.outputs import VersionedOutput


def init_records_table(records: DataFrame, table_path: str) -> DataFrame:
    """Initialize a table with the latest record per id, breaking ties by highest ``row_no``."""
    latest_records = get_last_per_key(records, ["id"], ["date_recorded", "row_no"])
    initial_rows = latest_records.select(*wp.RECORD, lit("inserted").alias("action"))
    return VersionedOutput(records.sparkSession, table_path).write(initial_rows)


def merge_upload(
    lines: DataFrame, order_by: str, table_path: str, upload_output: str
) -> DataFrame:
    """Upsert uploaded CSV lines into the current records table and return the result.

    The record with the latest ``date_recorded`` is kept. Ties prefer uploaded records over stored
    ones, then the last line by ``order_by``. The upload itself, including quarantined lines, is
    written to ``upload_output``.
    """
    target = VersionedOutput(lines.sparkSession, table_path)
    updates = write_upload(lines, wp.RECORD, upload_output).records
    merged = upsert(
        target.read().select(*wp.RECORD), updates, "id", ["date_recorded"], [order_by]
    )
    action_cases = [
        (col("before").isNull(), "inserted"),
        (col("from_changes"), "updated"),
    ]
    return target.write(
        merged.select(*wp.RECORD, case_when(action_cases, "kept").alias("action"))
    )


def init_labels_table(labels: DataFrame, table_path: str) -> DataFrame:
    """Initialize a table with the first label per id, without validating its value."""
    initial_rows = wp.get_first_labels(labels).select(
        *wp.LABEL,
        *[
            lit(None).cast(wp.REPORT[name]).alias(name)
            for name in ("report_id", "reported_at")
        ],
        lit("inserted").alias("action"),
    )
    return VersionedOutput(labels.sparkSession, table_path).write(initial_rows)


def merge_reports(reports: DataFrame, table_path: str) -> DataFrame:
    """Upsert field reports into the current labels table and return the result.

    The latest valid report is kept, with ties broken by highest ``report_id``. The table stores its
    id and timestamp, so an older, late-arriving report cannot overwrite it in a later merge.
    """
    target = VersionedOutput(reports.sparkSession, table_path)
    valid_reports = reports.filter(wp.is_valid_report())
    merged = upsert(
        target.read().drop("action"), valid_reports, "id", ["reported_at", "report_id"]
    )
    action_cases = [
        (col("before").isNull(), "inserted"),
        (col("status_group").eqNullSafe(col("before.status_group")), "unchanged"),
    ]
    action = case_when(action_cases, "updated")
    return target.write(
        merged.withColumn("action", action).drop("from_changes", "before")
    )
