"""Per-class column distributions for pair plots and bar charts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    sequence,
    stddev_samp,
    when,
)

from wellcast.functions.labels import class_counts
from wellcast.operators.joins import join_summary
from wellcast.operators.reshape import (
    unpivot_categorical,
    unpivot_numeric,
    explode_variants,
)
from wellcast.operators.scaling import Ranges
from wellcast.session import materialize, ensure_min_partitions


def compute_class_balance(
    df: DataFrame, group_cols: Sequence[Column | str], label_col: str, n_classes: int
) -> DataFrame:
    """Count each group's rows in total (``n_rows``) and per class (``n_0``, ``n_1`` and so on)."""
    counts = class_counts(col(label_col), n_classes)
    return df.groupBy(*group_cols).agg(count("*").alias("n_rows"), *counts)


def compute_class_balance_by_category(
    df: DataFrame, columns: Sequence[str], label_col: str, n_classes: int
) -> DataFrame:
    """Compute class counts per ``column_name`` and ``category``, treating null as a category."""
    long_df = unpivot_categorical(df, columns, label_col)
    return compute_class_balance(
        long_df, ["column_name", "category"], label_col, n_classes
    )


def pair_density(
    df: DataFrame, columns: Sequence[str], group_col: str, n_bins: int = 20
) -> DataFrame:
    """Compute a 2D histogram of each pair of columns, per value of ``group_col``.

    Each column uses equal-width bins over its global range. A null excludes a row only from the
    pairs that use that column.
    """
    ranges = Ranges.fit(df, _named(columns))

    def assign_bin(name: str) -> Column:
        low, width = ranges.origin_and_width(name)
        bin_idx = floor(n_bins * (col(name).cast("double") - lit(low)) / width)
        return (
            when(bin_idx >= n_bins, n_bins - 1)
            .otherwise(bin_idx)
            .cast("int")
            .alias(name)
        )

    pairs = explode_variants(
        {"col_x": lit(x), "col_y": lit(y), "bin_x": col(x), "bin_y": col(y)}
        for x, y in combinations(columns, 2)
    )
    bin_counts_df = df.groupBy(group_col, *map(assign_bin, columns)).agg(
        count("*").alias("n_rows")
    )
    return (
        bin_counts_df.select(group_col, "n_rows", pairs)
        .dropna(subset=["bin_x", "bin_y"])
        .groupBy("col_x", "col_y", group_col, "bin_x", "bin_y")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def class_density(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    n_points: int = 100,
    margin: float = 3.0,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each column, per value of ``group_col``.

    The bandwidth follows Scott's rule. The density is evaluated at ``n_points`` evenly spaced
    points extending ``margin`` bandwidths beyond the group's minimum and maximum. Every value
    contributes, and duplicates are evaluated once and weighted by count. Groups with fewer than
    two distinct values are omitted.
    """
    keys = ["column_name", group_col]
    long_df = unpivot_numeric(df, _named(columns), group_col).withColumn(
        "number", col("value")
    )
    summary_df = materialize(
        long_df.groupingSets([[*keys, "value"], keys], *keys, "value").agg(
            count("*").alias("n_values"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
            (stddev_samp("number") * F.pow(count("*"), -1 / 5)).alias("bandwidth"),
        )
    )
    value_counts_df = ensure_min_partitions(summary_df).dropna(subset=["value"])
    value_counts_df = value_counts_df.select(
        *keys, "value", col("n_values").alias("copies")
    )
    # Only group-level rows can have a non-zero range, so this also drops the per-value rows.
    group_stats_df = summary_df.filter("low < high AND bandwidth > 0").drop("value")

    bandwidth = col("bandwidth")
    start = col("low") - margin * bandwidth
    end = col("high") + margin * bandwidth
    distance = (col("x") - col("value")) / bandwidth
    kernel = exp(-0.5 * distance * distance) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        join_summary(value_counts_df, group_stats_df, keys, "inner")
        .withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumn("x", start + (end - start) * col("point_no") / (n_points - 1))
        .groupBy(*keys, "point_no")
        .agg(
            F.max("x").alias("x"),
            F.max(bandwidth).alias("bandwidth"),
            F.sum(kernel * col("copies") / col("n_values")).alias("density"),
        )
    )


def _named(columns: Sequence[str]) -> Mapping[str, Column]:
    return {name: col(name) for name in columns}
