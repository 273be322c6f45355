"""Operators that need a global ordering, without moving all rows into a single partition.

Rows are range-partitioned, sorted and materialized so that partition boundaries stay fixed across
later passes. Each partition is then processed independently, using a summary with one row per
partition to account for preceding rows. ``order_by`` must be unique within each group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)

from wellcast.functions.values import constant_array, is_true
from wellcast.operators.skew import join_null_safe
from wellcast.session import materialize

Order = Sequence[Column | str]

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, beginning at ``start``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.min("_position")).collect()
    )
    offsets = [0] * (max((row["_range"] for row in partition_stats), default=0) + 1)
    next_number = start
    for partition_id, n_rows, first_position in sorted(partition_stats):
        offsets[partition_id] = next_number - first_position
        next_number += n_rows
    row_number = col("_position") + constant_array(offsets, "bigint")[col("_range")]
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running sum of each amount, including the current row and ignoring nulls."""
    return _add_running_aggregates(
        df,
        group_cols,
        order_by,
        amounts,
        lambda amount, _: F.sum(amount),
        lambda prefix, current: zeroifnull(prefix) + current,
    )


def forward_fill(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the ``values`` columns, filling nulls with the group's last non-null value, if any."""
    return _add_running_aggregates(
        df,
        group_cols,
        order_by,
        values,
        lambda value, position: max_by(value, when(value.isNotNull(), position)),
        lambda prefix, current: coalesce(current, prefix),
    )


def first_rows(df: DataFrame, n: int, rank: Column) -> DataFrame:
    """Return the ``n`` rows with the lowest ``rank``, which must be unique and non-null.

    The cutoff is computed from the rank alone, to avoid shuffling full rows that will be dropped.
    It is bounded by the ``n``-th lowest partition minimum, so only ``n`` partitions send any ranks.
    """
    ranks = df.select(rank.alias("_rank"), spark_partition_id().alias("_task"))
    minima = ranks.groupBy("_task").agg(F.min("_rank").alias("_rank"))
    max_rank = F.max("_rank")
    bound = (
        minima.orderBy("_rank").limit(n).agg(when(count("*") == n, max_rank)).scalar()
    )
    candidates = df.select(rank.alias("_rank")).filter(~is_true(col("_rank") > bound))
    cutoff = candidates.orderBy("_rank").limit(n).agg(max_rank).scalar()
    return df.filter(rank <= cutoff).orderBy(rank).limit(n)


def top_k(
    df: DataFrame,
    k: int,
    score_col: str,
    tiebreak_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top ``k`` rows, ranked in ``place``. Higher ``tiebreak_col`` wins ties.

    For ``k`` up to 1,000 Spark applies the limit before the shuffle, so a group receives at most
    ``k`` rows from each task.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        desc(score_col), desc(tiebreak_col)
    )
    return df.withColumn("place", F.row_number().over(window)).filter(col("place") <= k)


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort and materialize, adding the partition ID ``_range`` and an increasing ``_position``."""
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def _add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    inputs: Mapping[str, Column],
    aggregate: Callable[[Column, Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine each partition's running ``aggregate(value, position)`` with that of earlier ones."""
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    keys = [*group_cols, "_range"]
    partial_aggs = {
        name: aggregate(value, col("_position")) for name, value in inputs.items()
    }

    prefix_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    prefix_aggs = {
        name: aggregate(col(name), col("_range")).over(prefix_window) for name in inputs
    }
    prefix_df = (
        sorted_df.groupBy(*keys)
        .agg(*[expr.alias(name) for name, expr in partial_aggs.items()])
        .withColumns({f"_before_{name}": value for name, value in prefix_aggs.items()})
        .withColumn("_n_earlier", count("*").over(prefix_window))
        .filter(col("_n_earlier") > 0)
        .drop(*inputs)
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_position")
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    # Only a partition's first group can start earlier, so one row per partition is broadcast.
    return join_null_safe(sorted_df, broadcast(prefix_df), keys, "left").select(
        *[name for name in df.columns if name not in inputs],
        *[
            combine(col(f"_before_{n}"), partial_aggs[n].over(running_window)).alias(n)
            for n in inputs
        ],
    )
