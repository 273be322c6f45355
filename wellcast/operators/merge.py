"""Key-based upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from wellcast.operators.joins import get_last_per_key
from wellcast.operators.reshape import stack


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    sequence_cols: Sequence[str],
    tie_break_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge changes into a table that has one row per key, keeping the latest row in its entirety.

    Rows are ordered by ``sequence_cols``, with null as the oldest. On a tie, a change replaces the
    target row, so reapplying the same changes is idempotent. ``tie_break_cols`` resolves ties
    between changes.

    The result has the target columns, a ``from_changes`` flag, and the original target row as the
    struct ``before``, which is null for a new key. Changes are deduplicated by key before the join,
    so neither side can be skewed.
    """
    value_struct = struct(*[name for name in target_df.columns if name != key])
    latest_df = get_last_per_key(changes_df, [key], [*sequence_cols, *tie_break_cols])
    latest_df = latest_df.select(key, value_struct.alias("_change"))
    # Unlike a full outer join, this can broadcast a small change set without shuffling the target.
    existing_df = target_df.select(key, value_struct.alias("before")).join(
        latest_df, key, "left"
    )
    combined_df = stack([existing_df, latest_df.join(target_df, key, "left_anti")])
    before, change = col("before"), col("_change")
    old_seq, new_seq = (
        struct(*[row[name].alias(name) for name in sequence_cols])
        for row in (before, change)
    )
    use_change = change.isNotNull() & (before.isNull() | (new_seq >= old_seq))
    merged_row = when(use_change, change).otherwise(before)
    merged_df = combined_df.withColumns(
        {"_row": merged_row, "from_changes": use_change}
    )
    return merged_df.select(key, "_row.*", "from_changes", "before")
