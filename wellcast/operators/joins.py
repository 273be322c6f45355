"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Hot keys are detected and salted here because adaptive query execution cannot split an aggregate's
partitions or a full outer join, and may miss skew in a shuffle with thousands of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    bit_or,
    broadcast,
    col,
    format_string,
    lit,
    max_by,
    min_by,
    struct,
)

from wellcast.functions.values import case_when
from wellcast.operators.reshape import stack
from wellcast.operators.skew import find_hot_keys, join_salted, join_null_safe

MAX_BROADCAST_ROWS = 100_000


def get_first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each key's row with the lowest ``order_by``, which must be unique within a key.

    This uses an aggregate rather than a window, so hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *[min_by(name, order_by).alias(name) for name in value_cols]
    )


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire last row for each key, ordered by ``order_by`` with nulls first."""
    value_struct = struct(*[name for name in rows.columns if name not in keys])
    latest_df = rows.groupBy(*keys).agg(
        max_by(value_struct, struct(*order_by)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*")


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one row per key, using null-safe key equality."""
    return join_salted(rows, table, keys, how, left_lanes=find_hot_keys(rows, keys))


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow aggregate like :func:`join_lookup`, broadcasting it if it has few rows.

    Spark would also switch to a broadcast join, but only after shuffling ``rows``.
    """
    arrow_table = summary_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_BROADCAST_ROWS:
        return join_lookup(rows, summary_df, keys, how)
    local_df = rows.sparkSession.createDataFrame(arrow_table, summary_df.schema)
    return join_null_safe(rows, broadcast(local_df), keys, how)


def join_first_match(
    rows: DataFrame, table: DataFrame, key: str, order_by: str, strict: bool = False
) -> DataFrame:
    """Join each row to the first ``table`` row with the same key.

    Unmatched rows get nulls, or fail the job if ``strict`` is set.

    Large tables use a sort-merge join, which can spill to disk. Spark estimates table size from a
    fraction of the compressed file size, and would otherwise collect millions of keys on the
    driver to broadcast them.
    """
    deduplicated_df = get_first_per_key(table, [key], order_by)
    if table.count() > MAX_BROADCAST_ROWS:
        deduplicated_df = deduplicated_df.hint("merge")
    joined_df = join_lookup(rows, deduplicated_df, [key])
    if not strict:
        return joined_df
    error_message = format_string("No row has the %s %s.", lit(key), key)
    return joined_df.filter(
        assert_true(col(order_by).isNotNull(), error_message).isNull()
    )


def full_outer_join_skewed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a null-safe full outer join on a key that may be heavily skewed on either side.

    Each side is padded with one null-filled row for every key found only on the other side. This
    reduces it to an inner join, in which the hot keys of both sides can be salted.
    """
    left_bit = lit(0b01).alias("_side")
    right_bit = lit(0b10).alias("_side")
    tagged_keys_df = stack([left.select(key, left_bit), right.select(key, right_bit)])
    keys_df = tagged_keys_df.groupBy(key).agg(bit_or("_side").alias("_sides"))
    padded_left_df = stack(
        [left, keys_df.filter(col("_sides") == right_bit).select(key)]
    )
    padded_right_df = stack(
        [right, keys_df.filter(col("_sides") == left_bit).select(key)]
    )
    hot_keys = find_hot_keys(left, [key]), find_hot_keys(right, [key])
    return join_salted(padded_left_df, padded_right_df, [key], "inner", *hot_keys)


def align_by_position(
    values: DataFrame, labels: DataFrame, position_col: str, key: str
) -> DataFrame:
    """Join two files by row position and record in ``alignment`` whether their keys match.

    The keys are returned as ``value_id`` and ``label_id``. Positions must be unique in each file.
    """
    value_id = col("value_id")
    label_id = col("label_id")
    alignment_cases = [
        (label_id.isNull(), "no_label"),
        (value_id.isNull(), "no_values"),
        (value_id == label_id, "same"),
    ]
    joined_df = values.withColumnRenamed(key, "value_id").join(
        labels.withColumnRenamed(key, "label_id"), position_col, "full"
    )
    return joined_df.withColumn("alignment", case_when(alignment_cases, "different"))
