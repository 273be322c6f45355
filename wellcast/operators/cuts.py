"""Univariate class separation, measured by the Gini gain of every possible split of a feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    greatest,
    lit,
    min_by,
    try_divide,
)

from wellcast.functions.labels import alias_by_class, per_class
from wellcast.operators.distributions import (
    compute_class_balance,
    compute_class_balance_by_category,
)
from wellcast.operators.ordering import add_running_sums
from wellcast.operators.reshape import unpivot_numeric
from wellcast.session import materialize

# Gains within this tolerance differ only by rounding error and are treated as equal.
GAIN_TOLERANCE = 1e-12


def find_best_numeric_splits(
    df: DataFrame,
    numeric_features: Mapping[str, Column],
    label_col: str,
    n_classes: int,
) -> DataFrame:
    """Return the best split per ``feature``: ``threshold``, ``gain``, ``n_left`` and ``n_right``.

    Values at or below the threshold go left, nulls are ignored, and ties in gain go to the lowest
    threshold. A feature with fewer than two distinct values has no split.
    """
    long_df = unpivot_numeric(df, numeric_features, label_col).withColumnRenamed(
        "column_name", "feature"
    )
    counts_df = materialize(
        compute_class_balance(long_df, ["feature", "value"], label_col, n_classes)
    )
    sum_inputs = {
        f"left_{i}": count for i, count in enumerate(per_class("n", n_classes))
    }
    cumulative_df = add_running_sums(counts_df, ["feature"], ["value"], sum_inputs)
    candidates_df = _with_class_totals(cumulative_df, counts_df, "feature", n_classes)
    splits_df = _score_splits(
        candidates_df,
        col("value"),
        per_class("left", n_classes),
        per_class("total", n_classes),
    )
    max_gain_df = splits_df.groupBy("feature").agg(F.max("gain").alias("best_gain"))
    best_df = splits_df.join(broadcast(max_gain_df), "feature").filter(
        col("best_gain") - col("gain") < GAIN_TOLERANCE
    )
    split_cols = ["threshold", "gain", "n_left", "n_right"]
    return best_df.groupBy("feature").agg(
        *[min_by(n, "threshold").alias(n) for n in split_cols]
    )


def find_indicator_splits(
    df: DataFrame, categorical_cols: Sequence[str], label_col: str, n_classes: int
) -> DataFrame:
    """Score the only possible split, at threshold 0, of each indicator ``<column>_<value>``."""
    counts_df = materialize(
        compute_class_balance_by_category(df, categorical_cols, label_col, n_classes)
    )
    right_counts = per_class("n", n_classes)
    totals = per_class("total", n_classes)
    left_counts = [total - right for total, right in zip(totals, right_counts)]
    indicators_df = (
        _with_class_totals(counts_df, counts_df, "column_name", n_classes)
        .filter(col("category").isNotNull())
        .withColumn("feature", concat("column_name", lit("_"), "category"))
    )
    return _score_splits(indicators_df, lit(0.0), left_counts, totals)


def gini(counts: Sequence[Column]) -> Column:
    """Return the Gini impurity (1 minus the sum of squared class proportions), or null if empty."""
    proportions = [try_divide(count, sum(counts)) for count in counts]
    return 1 - sum(p * p for p in proportions)


def _with_class_totals(
    df: DataFrame, counts_df: DataFrame, group_col: str, n_classes: int
) -> DataFrame:
    """Add each class's total count as ``total_<i>``. Only one row per input column is broadcast."""
    totals = alias_by_class(
        "total", [F.sum(count) for count in per_class("n", n_classes)]
    )
    return df.join(broadcast(counts_df.groupBy(group_col).agg(*totals)), group_col)


def _score_splits(
    candidates_df: DataFrame,
    threshold: Column,
    left_counts: Sequence[Column],
    totals: Sequence[Column],
) -> DataFrame:
    right_counts = [total - left for total, left in zip(totals, left_counts)]
    n_left = sum(left_counts)
    n_right = sum(right_counts)
    weighted_gini = try_divide(
        n_left * gini(left_counts) + n_right * gini(right_counts), n_left + n_right
    )
    return candidates_df.filter((n_left > 0) & (n_right > 0)).select(
        "feature",
        threshold.alias("threshold"),
        greatest(gini(totals) - weighted_gini, lit(0.0)).alias("gain"),
        n_left.alias("n_left"),
        n_right.alias("n_right"),
    )
