"""Wide-to-long reshaping, to process many columns with a single scan and shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator that explodes each row into one row per variant, with its columns."""
    structs = [
        struct(*[value.alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return inline(array(*structs))


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot string columns to ``id_cols``, ``column_name`` and ``category``, keeping nulls."""
    return df.unpivot(list(id_cols), list(columns), "column_name", "category")


def unpivot_numeric(
    df: DataFrame, exprs: Mapping[str, Column], *id_cols: str
) -> DataFrame:
    """Unpivot ``exprs`` to ``id_cols``, ``column_name`` and a double ``value``, dropping nulls."""
    wide_df = df.select(
        *id_cols, *[v.cast("double").alias(name) for name, v in exprs.items()]
    )
    long_df = wide_df.unpivot(list(id_cols), list(exprs), "column_name", "value")
    return long_df.filter(col("value").isNotNull())


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and its aggregates, even for empty input."""
    summaries = [{"column_name": lit(name), **build_aggs(name)} for name in columns]
    return df.select(explode_variants(summaries))
