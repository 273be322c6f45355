"""Streaming job entry points. Each processes all available rows of its source tables and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellcast import waterpoints as wp
from wellcast.jobs.training import train_model
from wellcast.plans.loading import unpack_upload
from wellcast.session import new_scratch_path
from wellcast.sources.tables import Schema, read_table, table_path
from wellcast.streaming import monitors, records
from wellcast.streaming.runner import read_line_stream, read_table_stream
from wellcast.study import Study


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each uploaded CSV file exactly once and return a per-file summary."""
    lines = read_line_stream(
        spark, unpack_upload(spark, data_dir, "upload_training_lines")
    )
    return records.ingest_lines(lines, new_scratch_path(spark, "ingest")).catch_up()


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count duplicates and invalid coordinates per region."""
    record_stream = _read_stream(spark, data_dir, "training_values", wp.STORED_RECORD)
    return records.validate_records(
        record_stream, new_scratch_path(spark, "validation")
    ).catch_up()


def stream_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach labels to records with a stream-stream join."""
    job = records.join_with_labels(
        _read_stream(spark, data_dir, "training_values", wp.STORED_RECORD),
        _read_stream(spark, data_dir, "training_labels", wp.STORED_LABEL),
        new_scratch_path(spark, "pairs"),
    )
    return job.catch_up()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it to predict the status of each streamed record."""
    scratch_dir = new_scratch_path(spark, "scoring")
    train_model(Study.open(spark, data_dir), f"{scratch_dir}/model")
    record_stream = _read_stream(spark, data_dir, "test_values", wp.STORED_RECORD)
    return records.score_records(
        record_stream, f"{scratch_dir}/model", f"{scratch_dir}/predictions"
    ).catch_up()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each water point's latest status from the stream of field reports."""
    reports = _read_stream(spark, data_dir, "status_reports", wp.REPORT)
    latest_df = monitors.track_latest_status(
        reports, new_scratch_path(spark, "latest-status")
    ).catch_up()
    return latest_df.drop("reported_at")


def stream_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count field reports per day and status, assigning late reports to their event date."""
    reports = _read_stream(spark, data_dir, "status_reports", wp.REPORT)
    return monitors.count_daily_status(
        reports, new_scratch_path(spark, "daily-status")
    ).catch_up()


def stream_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each model run's accuracy from the stream of scores."""
    scores = _read_stream(spark, data_dir, "run_scores", wp.RUN_SCORE)
    labels = read_table(spark, data_dir, "training_labels")
    return monitors.track_accuracy(
        scores, labels, new_scratch_path(spark, "accuracy")
    ).catch_up()


def _read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: Schema
) -> DataFrame:
    return read_table_stream(spark, table_path(data_dir, name), schema)
