"""Data profiling: schema, completeness and value distributions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from wellcast.functions.values import case_when, look_up
from wellcast.operators.ordering import add_running_sums
from wellcast.operators.reshape import (
    unpivot_categorical,
    unpivot_numeric,
    summarize_columns,
)
from wellcast.operators.sketches import in_lanes, quantile_steps
from wellcast.session import create_small_dataframe
from wellcast.sources.tables import quoted

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000

# Approximate quantiles at +/- this margin bracket the exact quartile, given this many values or more.
_BRACKET_MARGIN = 0.002
_MIN_VALUES_TO_BRACKET = 5000

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count."""
    dtypes = dict(df.dtypes)
    return summarize_columns(
        df,
        list(dtypes),
        lambda name: {
            "column_no": lit(list(dtypes).index(name)),
            "data_type": lit(dtypes[name]),
            "n_rows": count("*"),
            "n_filled": count(name),
        },
    )


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Return the schema profile plus each column's min and max, and the mean if it is numeric."""
    if not df.columns:
        return compute_column_stats(df.sparkSession.range(0)).limit(0)

    def build_aggs(name: str) -> dict[str, Column]:
        value = col(quoted(name))
        data_type = df.schema[name].dataType
        is_numeric = isinstance(data_type, NumericType)
        number = (value if is_numeric else lit(None)).cast("double")
        text = (lit(None) if is_numeric else value).cast("string")
        return {
            "column_no": lit(df.columns.index(name)),
            "data_type": lit(data_type.simpleString()),
            "n_rows": count("*"),
            "n_filled": count(value),
            "min_value": F.min(number),
            "mean": avg(number),
            "max_value": F.max(number),
            "min_text": F.min(text),
            "max_text": F.max(text),
        }

    return summarize_columns(df, df.columns, build_aggs)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows as ``n_rows`` for each ``column_name`` and non-null ``category``."""
    long_df = unpivot_categorical(df, columns).filter(col("category").isNotNull())
    return long_df.groupBy("column_name", "category").agg(count("*").alias("n_rows"))


def distinct_counts_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``n_filled`` and a fixed-size HLL estimate of ``n_distinct``."""

    def build_partial_agg(name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        sketch = hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS)
        return struct(count(name).alias("n_filled"), sketch.alias("sketch")).alias(name)

    def merge_partial_aggs(name: str) -> dict[str, Column]:
        n_distinct = hll_sketch_estimate(hll_union_agg(col(name)["sketch"]))
        return {
            "n_filled": zeroifnull(F.sum(col(name)["n_filled"])),
            "n_distinct": n_distinct,
        }

    return summarize_columns(
        in_lanes(df).agg(*map(build_partial_agg, columns)), columns, merge_partial_aggs
    )


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact ``n_filled`` and approximate quartiles in a single scan."""
    stats = _compute_moments(
        unpivot_numeric(df, {n: col(n) for n in columns}), list(QUARTILES.values())
    )

    def build_row(column: str) -> tuple:
        moments = stats.get(column, _Moments(quantiles=[None] * len(QUARTILES)))
        return column, moments.n_filled, *moments.quantiles

    schema = ", ".join(
        ["column_name string, n_filled bigint", *[f"{q} double" for q in QUARTILES]]
    )
    return create_small_dataframe(df.sparkSession, map(build_row, columns), schema)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and exact interpolated quartiles.

    Spark's exact ``percentile`` collects all distinct values of a column in one task. Instead, the
    first scan also brackets each quartile with a sketch. The second counts each value inside the
    brackets individually and the rest in bulk, and a running sum locates the target ranks.
    """
    long_df = unpivot_numeric(df, {name: col(name) for name in columns})
    probabilities = [
        q + sign * _BRACKET_MARGIN for q in QUARTILES.values() for sign in (-1, 1)
    ]
    stats = _compute_moments(long_df, probabilities)

    name = col("column_name")
    brackets = {
        c: m.quantiles for c, m in stats.items() if m.n_filled >= _MIN_VALUES_TO_BRACKET
    }
    counts = (
        long_df.withColumn("edges", look_up(name, brackets, "string", "array<double>"))
        .groupBy("column_name", _snap_to_brackets().alias("value"))
        .agg(count("*").alias("n_rows"))
    )
    non_null_counts = {column: moments.n_filled for column, moments in stats.items()}
    quartiles = dict(
        add_running_sums(counts, ["column_name"], ["value"], {"n_up_to": col("n_rows")})
        .withColumn("n_filled", look_up(name, non_null_counts, "string", "bigint"))
        .groupBy("column_name")
        .agg(array(*map(_interpolate_quantile, QUARTILES.values())))
        .collect()
    )

    def build_row(column: str) -> tuple:
        n_filled, mean, std, low, high, _ = stats.get(column, _Moments())
        return (
            column,
            n_filled,
            mean,
            std,
            low,
            *quartiles.get(column, [None] * 3),
            high,
        )

    double_fields = [
        f"{name} double"
        for name in ("mean", "std", "min_value", *QUARTILES, "max_value")
    ]
    schema = ", ".join(["column_name string", "n_filled bigint", *double_fields])
    return create_small_dataframe(df.sparkSession, map(build_row, columns), schema)


class _Moments(NamedTuple):
    n_filled: int = 0
    mean: float | None = None
    std: float | None = None
    low: float | None = None
    high: float | None = None
    quantiles: Sequence[float | None] = ()


def _compute_moments(
    long_df: DataFrame, probabilities: Sequence[float]
) -> dict[str, _Moments]:
    """Compute summary statistics in a single scan for each column with non-null values.

    Partial aggregates are collected to the driver, which takes at most 4 MB per column.
    """
    exact_aggs = [agg_fn("value") for agg_fn in (avg, var_pop, F.min, F.max)]
    partials = in_lanes(long_df, ["column_name"]).agg(
        *exact_aggs, *quantile_steps("value", SKETCH_ACCURACY)
    )
    stats = {}
    for column, column_partials in groupby(sorted(partials.collect()), itemgetter(0)):
        _, _, means, variances, minima, maxima, counts, steps = map(
            np.array, zip(*column_partials)
        )
        n_filled = int(counts.sum())
        mean = float(np.average(means, weights=counts))
        sum_of_squares = counts @ (variances + (means - mean) ** 2)
        weights = np.broadcast_to(counts[:, None], steps.shape)
        quantiles = np.quantile(
            steps, probabilities, weights=weights, method="inverted_cdf"
        ).tolist()
        std = math.sqrt(sum_of_squares / (n_filled - 1)) if n_filled > 1 else None
        stats[column] = _Moments(
            n_filled, mean, std, minima.min(), maxima.max(), quantiles
        )
    return stats


def _snap_to_brackets() -> Column:
    """Snap ``value`` to a bracket edge if it lies outside the column's brackets.

    The mapping preserves order, so the values at the quartile ranks are unchanged.
    """
    value = col("value")
    edges = [col("edges")[i] for i in range(2 * len(QUARTILES))]
    cases = [
        (value <= high, greatest(value, low))
        for low, high in zip(edges[::2], edges[1::2])
    ]
    return coalesce(case_when(cases, edges[-1]), value)


def _interpolate_quantile(share: float) -> Column:
    position = (col("n_filled") - 1) * share
    lower, upper = (
        F.min(when(col("n_up_to") > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))
