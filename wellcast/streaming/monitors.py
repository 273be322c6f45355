"""Incremental aggregations over streams of field reports and model scores.

A report may be delivered more than once as an exact duplicate; it is counted only once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide

from wellcast import waterpoints as wp
from wellcast.operators.evaluation import exact_match_accuracy
from wellcast.operators.joins import join_lookup, join_summary
from wellcast.session import materialize
from wellcast.streaming.runner import StreamJob
from wellcast.streaming.running import deduplicate_stream, maintain_incremental_table

LATE_AFTER = timedelta(hours=24)


def track_latest_status(
    reports: DataFrame, output_dir: str, max_pending: int = 16
) -> StreamJob:
    """Maintain the latest reported status and the report count for each water point.

    The latest report is chosen by ``reported_at``, then ``report_id``, regardless of arrival order.
    """
    report_cols = ["reported_at", "report_id", "status_group"]

    def merge(df: DataFrame) -> DataFrame:
        latest = F.max(struct(*report_cols)).alias("latest")
        merged_df = df.groupBy("id").agg(latest, F.sum("n_reports").alias("n_reports"))
        return merged_df.select("id", "latest.*", "n_reports")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return merge(batch_df.withColumn("n_reports", lit(1)))

    deduplicated_df = deduplicate_stream(
        reports.filter(wp.is_valid_report()).select("id", *report_cols)
    )
    return maintain_incremental_table(
        deduplicated_df, aggregate_batch, merge, output_dir, max_pending
    )


def count_daily_status(reports: DataFrame, output_dir: str) -> StreamJob:
    """Maintain total and late report counts per day and status."""
    count_cols = ["n_reports", "n_late"]
    is_late = col("received_at") > col("reported_at") + lit(LATE_AFTER)
    valid_df = reports.filter(wp.is_valid_report()).select(
        "report_id",
        col("reported_at").cast("date").alias("report_date"),
        "status_group",
        is_late.cast("int").alias("n_late"),
    )

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("report_date", "status_group").agg(
            *[F.sum(c).alias(c) for c in count_cols]
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return merge(batch_df.withColumn("n_reports", lit(1)))

    return maintain_incremental_table(
        deduplicate_stream(valid_df), aggregate_batch, merge, output_dir
    )


def track_accuracy(scores: DataFrame, labels: DataFrame, output_dir: str) -> StreamJob:
    """Maintain each model run's accuracy against a static table of labels."""
    ground_truth_df = materialize(
        wp.get_first_labels(labels).select("id", "label").dropna()
    )

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id").agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_scored", "n_judged", "n_correct")
            ],
            try_divide(F.sum("n_correct"), F.sum("n_judged")).alias("accuracy"),
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Joining per micro-batch salts its own hot keys, and a small batch shuffles only its labels.
        batch_labels_df = join_summary(
            ground_truth_df, batch_df.select("id").distinct(), ["id"], "left_semi"
        )
        labeled_df = join_lookup(batch_df, batch_labels_df, ["id"])
        accuracy_df = exact_match_accuracy(
            labeled_df, "label", wp.N_CLASSES, ["run_id"]
        )
        return accuracy_df.drop("n_no_flag", "n_many_flags")

    return maintain_incremental_table(scores, aggregate_batch, merge, output_dir)
