"""Queries that decode and evaluate the stored class scores of earlier model runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wellcast import waterpoints as wp
from wellcast.functions import labels
from wellcast.jobs.submission import write_run_submissions
from wellcast.operators import evaluation, ordering
from wellcast.operators.joins import get_first_per_key, join_lookup
from wellcast.session import new_scratch_path
from wellcast.sources.tables import read_table
from wellcast.study import Study

_SCORE_KEYS = ("row_no", "run_id", "id")


def score_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the classes that score above 0.5 and count the flags in each row."""
    flags = _build_class_flags()
    n_flags = labels.count_flags(flags).alias("n_flags")
    return _scores(spark, data_dir).select(
        *_SCORE_KEYS, *labels.alias_by_class("flag", flags), n_flags
    )


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's class flags and the name of its last flagged class."""
    status = labels.class_name(
        labels.last_flagged_class(_build_class_flags()), wp.CLASSES
    ).alias("status_group")
    return _scores(spark, data_dir).select(
        *_SCORE_KEYS, *labels.alias_by_class("flag", _build_class_flags()), status
    )


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's last flagged class, forward-filling unflagged rows within each run."""
    decoded = _scores(spark, data_dir).select(
        *_SCORE_KEYS, labels.last_flagged_class(_build_class_flags()).alias("own")
    )
    row_label = col("own")
    fill_columns = {
        "from_row_no": when(row_label.isNotNull(), col("row_no")),
        "label": row_label,
    }
    filled = ordering.forward_fill(decoded, ["run_id"], ["row_no"], fill_columns)
    return filled.select(
        *_SCORE_KEYS, "from_row_no", wp.label_name().alias("status_group")
    )


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a submission for every run, and read them all back."""
    return write_run_submissions(
        _scores(spark, data_dir), new_scratch_path(spark, "submissions")
    )


def exact_match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and count rows with zero or multiple flags per run in ``model_runs``."""
    labelled_scores = _read_labelled_scores(spark, data_dir)
    run_metrics = evaluation.exact_match_accuracy(
        labelled_scores, "label", wp.N_CLASSES, ["run_id"]
    )
    runs = read_table(spark, data_dir, "model_runs").select(
        "run_id", "family", "setting"
    )
    count_columns = [name for name in run_metrics.columns if name.startswith("n_")]
    return runs.join(run_metrics, "run_id", "left").fillna(0, count_columns)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    labelled_scores = _read_labelled_scores(spark, data_dir)
    return evaluation.confusion_matrix(labelled_scores, "label", wp.CLASSES, ["run_id"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run per model family, numbering the families in order of their first run."""
    best_runs = evaluation.build_leaderboard(
        exact_match_accuracy(spark, data_dir), "family", "run_id"
    )
    detail_columns = ["run_id", "setting", "n_correct", "accuracy", "report"]
    return best_runs.select("family", "family_no", *detail_columns)


def accuracy_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and false negatives (missed broken water points) per run and region."""
    study = Study.open(spark, data_dir)
    regions = get_first_per_key(study.records, ["id"], "row_no").select(
        "id", "region_code"
    )
    # Labels and regions are both unique by id. Join them first so a hot key skews only one join.
    lookup = (
        wp.get_first_labels(study.labels)
        .select("id", "label")
        .dropna()
        .join(regions, "id", "left")
    )
    labelled_scores = join_lookup(_scores(spark, data_dir), lookup, ["id"], "inner")
    group_keys = ["run_id", "region_code"]
    false_negatives = evaluation.count_false_negatives("label", wp.BROKEN).alias(
        "n_missed_failures"
    )
    metrics = evaluation.exact_match_accuracy(
        labelled_scores, "label", wp.N_CLASSES, group_keys, false_negatives
    )
    return metrics.select(
        *group_keys, "n_judged", "n_correct", "accuracy", "n_missed_failures"
    )


def _build_class_flags() -> list[Column]:
    return labels.threshold_scores(labels.per_class("score", wp.N_CLASSES))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return wp.with_labels(
        _scores(spark, data_dir), read_table(spark, data_dir, "training_labels")
    )
