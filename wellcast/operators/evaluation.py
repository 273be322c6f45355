"""Classification metrics that compare class scores with true labels.

Input rows contain ``score_0``, ``score_1`` and so on, and a label column with the class index.
Unlabelled rows are counted but not evaluated. A row is correct only if its true class is the only
one that scores above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
)

from wellcast.functions.labels import (
    class_name,
    count_flags,
    last_flagged_class,
    single_flagged_class,
    per_class,
    threshold_scores,
)
from wellcast.functions.text import capitalize, format_ratio
from wellcast.operators.ordering import add_row_numbers


def exact_match_accuracy(
    scored_df: DataFrame,
    label_col: str,
    n_classes: int,
    group_cols: Sequence[str] = (),
    *extra_aggs: Column,
) -> DataFrame:
    """Count the scored, evaluated and correct rows per group, with a breakdown of errors.

    ``accuracy`` is null for groups with no labelled rows. ``extra_aggs`` are computed in the same
    pass.
    """
    flags = threshold_scores(per_class("score", n_classes))
    has_label = col(label_col).isNotNull()
    n_correct = count_if(single_flagged_class(flags) == col(label_col))
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_scored"),
        count(label_col).alias("n_judged"),
        n_correct.alias("n_correct"),
        count_if(has_label & (count_flags(flags) == 0)).alias("n_no_flag"),
        count_if(has_label & (count_flags(flags) > 1)).alias("n_many_flags"),
        try_divide(n_correct, count(label_col)).alias("accuracy"),
        *extra_aggs,
    )


def count_false_negatives(label_col: str, class_idx: int) -> Column:
    """Return an aggregate that counts the rows of a class that are not flagged as that class."""
    (flag,) = threshold_scores([col(f"score_{class_idx}")])
    return count_if((col(label_col) == class_idx) & (flag == 0))


def confusion_matrix(
    scored_df: DataFrame,
    label_col: str,
    classes: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count labelled rows by ``actual`` and ``predicted`` class (the last one flagged, or null)."""
    predicted = last_flagged_class(threshold_scores(per_class("score", len(classes))))
    counts_df = (
        scored_df.filter(col(label_col).isNotNull())
        .groupBy(*group_cols, label_col, predicted.alias("predicted"))
        .agg(count("*").alias("n_rows"))
    )
    n_actual = F.sum("n_rows").over(Window.partitionBy(*group_cols, label_col))
    return counts_df.select(
        *group_cols,
        class_name(col(label_col), classes).alias("actual"),
        class_name(col("predicted"), classes).alias("predicted"),
        "n_rows",
        (col("n_rows") / n_actual).alias("share_of_actual"),
    )


def build_leaderboard(
    metrics_df: DataFrame, family_col: str, run_col: str
) -> DataFrame:
    """Return the most accurate run of each model family, with a formatted ``report`` line.

    Ties go to the earliest run. ``family_no`` is the order in which the families were first run.
    Runs with a null accuracy are ignored.
    """
    run_struct = struct(*[name for name in metrics_df.columns if name != family_col])
    best_df = (
        metrics_df.filter(col("accuracy").isNotNull())
        .groupBy(family_col)
        .agg(
            F.min(run_col).alias("_first_run"),
            min_by(run_struct, struct(-col("accuracy"), run_col)).alias("_best"),
        )
    )
    ranked_df = add_row_numbers(best_df, ["_first_run"], "family_no")
    ranked_df = ranked_df.select(family_col, col("family_no").cast("int"), "_best.*")
    accuracy = format_ratio(col("n_correct"), col("n_judged"))
    return ranked_df.withColumn(
        "report", concat(capitalize(col(family_col)), lit(": "), accuracy)
    )
