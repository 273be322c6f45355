"""Streaming ingestion, validation, labeling and scoring of water point records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from wellcast import waterpoints as wp
from wellcast.jobs.ingest import IngestResult
from wellcast.jobs.submission import predict
from wellcast.models.store import load_version
from wellcast.operators.reshape import explode_variants
from wellcast.operators.skew import join_on_salt_grid
from wellcast.sources import csv, headers
from wellcast.sources.outputs import VersionedOutput, get_or_persist_value
from wellcast.streaming.runner import (
    StreamJob,
    append_transformed_batches,
    append_to_table,
)
from wellcast.streaming.running import deduplicate_stream, maintain_incremental_table


def ingest_lines(lines: DataFrame, output_dir: str) -> StreamJob:
    """Append valid CSV lines to a typed table and invalid lines to a quarantine table.

    Columns are resolved by each file's header, and a file with a missing column is quarantined
    entirely. For a multipart file, the header applies to the parts in the same micro-batch.
    The result summarizes both tables per file: record count, bad line count and date range.
    """

    def classify(df: DataFrame) -> DataFrame:
        return IngestResult.sort(df.drop("position"), wp.RECORD).lines

    def classify_batch(batch_df: DataFrame) -> DataFrame:
        return classify(
            headers.match_headers(csv.add_line_positions(batch_df), list(wp.RECORD))[0]
        )

    job = append_transformed_batches(
        lines, classify_batch, classify(lines).schema, output_dir, "table"
    )

    def summarize_files() -> DataFrame:
        return (
            job.result()
            .groupBy("file_name")
            .agg(
                count_if(col("table") == "records").alias("n_records"),
                count_if(col("table") == "quarantine").alias("n_bad_lines"),
                F.min("date_recorded").alias("first_date"),
                F.max("date_recorded").alias("last_date"),
            )
        )

    return replace(job, result=summarize_files)


def validate_records(records: DataFrame, output_dir: str) -> StreamJob:
    """Maintain per-region counts of rows, invalid coordinates, and duplicate ids and locations."""
    null_id = lit(None).cast("bigint")
    null_coordinate = lit(None).cast("double")
    null_keys = {
        "id": null_id,
        "longitude": null_coordinate,
        "latitude": null_coordinate,
    }
    # The state store compares keys bitwise. Adding zero normalizes -0.0 to 0.0.
    location = {name: col(name) + 0.0 for name in wp.LOCATION}
    dedup_keys = [
        {"is_id": lit(1), **null_keys, "id": col("id")},
        {"is_id": lit(0), **null_keys, **location},
    ]
    count_cols = [
        "n_rows",
        "n_invalid_coordinates",
        "n_duplicate_ids",
        "n_duplicate_locations",
    ]

    def select_deltas(df: DataFrame, *deltas: Column | int) -> DataFrame:
        return df.select(
            "region_code", *[lit(d).alias(c) for d, c in zip(deltas, count_cols)]
        )

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("region_code").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )

    # Count every row as a duplicate id and location, then subtract each key's first occurrence.
    increments_df = select_deltas(records, 1, (~wp.in_country()).cast("int"), 1, 1)
    distinct_keys_df = deduplicate_stream(
        records.select("region_code", explode_variants(dedup_keys))
    )
    decrements_df = select_deltas(
        distinct_keys_df, 0, 0, -col("is_id"), col("is_id") - 1
    )
    return maintain_incremental_table(
        increments_df.union(decrements_df), merge, merge, output_dir
    )


def join_with_labels(
    records: DataFrame, labels: DataFrame, output_dir: str, n_salts: int = 4
) -> StreamJob:
    """Join records to valid labels on id and append every match, regardless of arrival order.

    Every id is salted, so a key that becomes hot at any time spreads over ``n_salts`` squared keys.
    Existing state cannot be re-salted, so the stream keeps the salt count from its first run.
    """
    valid_labels_df = labels.filter(col("status_group").isin(*wp.CLASSES))
    joined_df = join_on_salt_grid(
        records.select("row_no", "id", "date_recorded"),
        valid_labels_df.select(col("row_no").alias("label_row_no"), *wp.LABEL),
        "id",
        get_or_persist_value(records.sparkSession, f"{output_dir}/lanes", n_salts),
    )
    columns = ["row_no", "label_row_no", "id", "date_recorded", "status_group"]
    return append_to_table(joined_df.select(*columns), output_dir)


def score_records(records: DataFrame, model_path: str, output_dir: str) -> StreamJob:
    """Predict each record's status with a saved model and append the predictions.

    The model version is pinned on the first run so that all rows are scored consistently. All
    models are supported except nearest neighbors, whose search requires a batch job.
    """
    spark = records.sparkSession
    version_dir = get_or_persist_value(
        spark, f"{output_dir}/model", VersionedOutput(spark, model_path).current()
    )
    return append_to_table(
        predict(load_version(spark, version_dir), records), output_dir
    )
