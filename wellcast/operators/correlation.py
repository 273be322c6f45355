"""Pearson correlations among numeric features and one-hot category indicators.

Indicators are never materialized. Their correlations are derived from per-category counts and sums,
so the cost per row depends on the number of columns, not on the square of the number of indicators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    regr_avgx,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from wellcast.functions.labels import alias_by_class, per_class
from wellcast.functions.values import constant_array
from wellcast.operators.distributions import compute_class_balance_by_category
from wellcast.operators.encoding import TooManyCategoriesError, Vocabulary
from wellcast.session import run_concurrently, materialize

MAX_MATRIX_WIDTH = 2048


class _NumericStats(NamedTuple):
    """Summary statistics for the numeric features.

    ``moments`` stacks three matrices with one entry per feature pair, computed over the rows where
    both are non-null: the row count, the first feature's sum of squared deviations, and the
    co-moment (the sum of the products of both features' deviations).
    """

    n_rows: int
    means: np.ndarray
    moments: np.ndarray


class _IndicatorStats(NamedTuple):
    """Co-occurrence counts, and each numeric feature's non-null count and sum per indicator."""

    together: np.ndarray
    filled: np.ndarray
    sums: np.ndarray


def corr_matrix(
    df: DataFrame, numeric_features: Mapping[str, Column], vocabulary: Vocabulary
) -> DataFrame:
    """Return ``n_rows`` and ``corr`` for every ordered pair of variables ``col_a``, ``col_b``.

    Each pair uses the rows where both are non-null. The correlation is null if either is constant
    on those rows. Only matrix-sized aggregates are collected to the driver.
    """
    names = [*numeric_features, *vocabulary.names]
    if len(names) > MAX_MATRIX_WIDTH:
        raise TooManyCategoriesError(
            f"A matrix of {len(names)} variables is too wide. Use category_correlations."
        )
    values = [
        value.cast("double").alias(f"value_{i}")
        for i, value in enumerate(numeric_features.values())
    ]
    encoded_df = materialize(
        df.select(*values, *alias_by_class("code", vocabulary.codes()))
    )
    encoded_df = _centre_columns(
        encoded_df, encoded_df.columns[: len(numeric_features)]
    )
    aggregations = [
        lambda: _compute_numeric_stats(encoded_df, len(numeric_features)),
        lambda: _compute_indicator_stats(encoded_df, len(numeric_features), vocabulary),
    ]
    counts, sum_squares, comoments = _combine_moments(
        *run_concurrently(df.sparkSession, aggregations)
    )
    scale = np.sqrt(sum_squares) * np.sqrt(sum_squares.T)
    corr = np.clip(comoments / np.where(scale > 0, scale, 1), -1, 1)

    matrix = {
        "col_a": [name for name in names for _ in names],
        "col_b": names * len(names),
        "n_rows": counts.astype(np.int64).ravel(),
        "corr": pa.array(corr.ravel(), mask=(scale == 0).ravel()),
    }
    return df.sparkSession.createDataFrame(pa.table(matrix))


def category_correlations(
    df: DataFrame, columns: Sequence[str], label_col: str, n_classes: int
) -> DataFrame:
    """Return ``corr_<i>``, the correlation of each non-null category's indicator with class ``i``.

    This is a single aggregation, so the columns may have any cardinality.
    """
    counts_df = materialize(
        compute_class_balance_by_category(df, columns, label_col, n_classes)
    )
    # Null counts as a category, so any one column's categories cover every row exactly once.
    totals = [
        zeroifnull(F.sum(count)) for count in ["n_rows", *per_class("n", n_classes)]
    ]
    n_rows, *class_sizes = (
        counts_df.filter(col("column_name") == columns[0]).agg(*totals).first()
    )
    category_size = col("n_rows").cast("double")

    def compute_correlation(n_both: Column, class_size: int) -> Column:
        marginal_product = (
            category_size
            * (n_rows - category_size)
            * float(class_size * (n_rows - class_size))
        )
        return try_divide(
            n_both * float(n_rows) - category_size * class_size, sqrt(marginal_product)
        )

    correlations = list(
        map(compute_correlation, per_class("n", n_classes), class_sizes)
    )
    return counts_df.filter(col("category").isNotNull()).select(
        "column_name", "category", "n_rows", *alias_by_class("corr", correlations)
    )


def _centre_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Subtract each column's mean to avoid losing floating-point precision in later sums."""
    means = df.agg(*[zeroifnull(avg(name)) for name in columns]).first()
    return df.withColumns(
        {name: col(name) - mean for name, mean in zip(columns, means)}
    )


def _combine_moments(
    numeric_stats: _NumericStats, indicator_stats: _IndicatorStats
) -> np.ndarray:
    """Extend the three numeric moment matrices with a row and a column for each indicator."""
    n_numeric = len(numeric_stats.means)
    numeric = slice(None, n_numeric)
    binary = slice(n_numeric, None)
    n_non_null, numeric_sum_squares, _ = (
        matrix.diagonal() for matrix in numeric_stats.moments
    )
    n_active = indicator_stats.together.diagonal()[:, None]
    moments = np.pad(
        numeric_stats.moments, [(0, 0), (0, len(n_active)), (0, len(n_active))]
    )
    counts, sum_squares, comoments = moments

    counts[binary, numeric] = n_non_null
    sum_squares[binary, numeric] = _binary_sum_of_squares(
        indicator_stats.filled, n_non_null
    )
    comoments[binary, numeric] = (
        indicator_stats.sums - indicator_stats.filled * numeric_stats.means
    )

    counts[numeric, binary] = n_non_null[:, None]
    sum_squares[numeric, binary] = numeric_sum_squares[:, None]
    comoments[numeric, binary] = comoments[binary, numeric].T

    counts[binary, binary] = numeric_stats.n_rows
    sum_squares[binary, binary] = _binary_sum_of_squares(n_active, numeric_stats.n_rows)
    comoments[binary, binary] = indicator_stats.together - n_active * n_active.T / max(
        numeric_stats.n_rows, 1
    )
    return moments


def _binary_sum_of_squares(
    n_active: np.ndarray, n_rows: np.ndarray | int
) -> np.ndarray:
    return n_active * (n_rows - n_active) / np.maximum(n_rows, 1)


def _explode_column_pairs(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Explode each row into one per pair of column indices ``a <= b``, with values ``x``, ``y``."""
    pairs = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    ]
    values = col("_values")
    return (
        df.withColumn("_values", array(*columns))
        .select("*", inline(constant_array(pairs, "struct<a: int, b: int>")))
        .withColumns({"x": values[col("a")], "y": values[col("b")]})
    )


def _compute_numeric_stats(encoded_df: DataFrame, n_numeric: int) -> _NumericStats:
    statistics = [regr_count, regr_avgx, regr_sxx, regr_syy, regr_sxy]
    aggregates = [
        F.count("*"),
        *[zeroifnull(statistic("y", "x")) for statistic in statistics],
    ]

    n_rows = 0
    means = np.zeros(n_numeric)
    moments = np.zeros((3, n_numeric, n_numeric))
    pairs_df = _explode_column_pairs(encoded_df, per_class("value", n_numeric))
    for row in pairs_df.groupBy("a", "b").agg(*aggregates).collect():
        a, b, n_rows, n_both, mean, sum_squares_a, sum_squares_b, comoment = row
        moments[:, a, b] = n_both, sum_squares_a, comoment
        moments[:, b, a] = n_both, sum_squares_b, comoment
        if a == b:
            means[a] = mean
    return _NumericStats(n_rows, means, moments)


def _compute_indicator_stats(
    encoded_df: DataFrame, n_numeric: int, vocabulary: Vocabulary
) -> _IndicatorStats:
    cooccurrences = np.zeros((vocabulary.size, vocabulary.size))
    non_null_counts, sums = np.zeros((2, vocabulary.size, n_numeric))
    if not vocabulary.size:
        return _IndicatorStats(cooccurrences, non_null_counts, sums)

    codes = per_class("code", len(vocabulary.values))
    values = per_class("value", n_numeric)
    totals = [F.count("*"), *map(F.count, values), *map(F.sum, values)]
    combinations_df = encoded_df.groupBy(*codes).agg(*alias_by_class("total", totals))
    n_rows, *numeric_aggs = [
        zeroifnull(F.sum(total)) for total in per_class("total", len(totals))
    ]
    pair_stats_df = (
        _explode_column_pairs(combinations_df, codes)
        .filter((col("x") >= 0) & (col("y") >= 0))
        .groupBy("x", "y")
        .agg(n_rows, when(col("x") == col("y"), array(*numeric_aggs)))
    )
    for a, b, n_both, numeric_totals in pair_stats_df.collect():
        cooccurrences[a, b] = cooccurrences[b, a] = n_both
        if a == b:
            non_null_counts[a], sums[a] = (
                numeric_totals[:n_numeric],
                numeric_totals[n_numeric:],
            )
    return _IndicatorStats(cooccurrences, non_null_counts, sums)
