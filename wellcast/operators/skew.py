"""Salted joins for skewed keys.

The rows of a hot key are distributed across salt buckets (*lanes*), and matching rows on the other
side are replicated to each bucket, so every pair is still joined exactly once. All other keys use
a single bucket and add no overhead. The choice of hot keys affects only partition balance, never
the join result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

ROWS_PER_LANE = 100_000

# Limits on the broadcast hot-key table. Any key left out has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_LANES = 65_536

# At this row count, a table with a few narrow columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_SAMPLE_ROWS_PER_LANE = 100


def plan_salt_buckets(
    rows: DataFrame, keys: Sequence[str], rows_per_lane: float
) -> DataFrame:
    """Return keys estimated to exceed ``rows_per_lane`` rows, with bucket counts in ``n_lanes``."""
    fraction = min(1.0, _SAMPLE_ROWS_PER_LANE / rows_per_lane)
    n_buckets = least(ceil(count("*") / (fraction * rows_per_lane)), lit(MAX_LANES))
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(n_buckets.cast("int").alias("n_lanes"))
        .filter(col("n_lanes") > 1)
        .orderBy(desc("n_lanes"))
        .limit(MAX_HOT_KEYS)
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Scan for hot keys and return their salt bucket counts, or ``None`` if there are none."""
    hot_keys_df = plan_salt_buckets(rows, keys, ROWS_PER_LANE)
    # Collect to the driver so that both sides of a join see the same hot keys.
    arrow_table = hot_keys_df.toArrow()
    return (
        rows.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema)
        if len(arrow_table)
        else None
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_lanes: DataFrame | None = None,
    right_lanes: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe join, salting the hot keys of either side.

    Key columns come from the left. ``right_lanes`` replicates left rows, so it needs an inner join.
    """
    if right_lanes is not None and how != "inner":
        raise ValueError(f"A {how} join cannot spread the keys of its right side.")
    salt_cols = []
    if left_lanes is not None:
        salt_cols.append("_left_lane")
        left, right = _add_salt(left, right, keys, left_lanes, salt_cols[-1])
    if right_lanes is not None:
        salt_cols.append("_right_lane")
        right, left = _add_salt(right, left, keys, right_lanes, salt_cols[-1])
    return join_null_safe(left, right, [*keys, *salt_cols], how).drop(*salt_cols)


def join_on_salt_grid(
    left: DataFrame, right: DataFrame, key: str, n_buckets: int
) -> DataFrame:
    """Inner join streams whose hot keys are unknown and whose state cannot be repartitioned.

    Each key has a square grid of salt buckets. A left record is replicated across one grid row and
    a right record across one grid column, so each pair matches in exactly one cell. Each record is
    stored ``n_buckets`` times, and each cell holds ``1 / n_buckets`` of a key's records.
    """
    all_salts = explode(sequence(lit(0), lit(n_buckets - 1)))

    def salt_and_replicate(
        rows: DataFrame, hashed_col: str, exploded_col: str
    ) -> DataFrame:
        salt = pmod(F.hash(*rows.columns), lit(n_buckets))
        return rows.select("*", salt.alias(hashed_col), all_salts.alias(exploded_col))

    salt_cols = ["_line", "_column"]
    return (
        salt_and_replicate(left, *salt_cols)
        .join(salt_and_replicate(right, *reversed(salt_cols)), [key, *salt_cols])
        .drop(*salt_cols)
    )


def join_broadcast_or_salted(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join a narrow, materialized table, or use a salted join if it has too many rows."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, broadcast(table), keys, how)
    return join_salted(rows, table, keys, how, find_hot_keys(rows, keys))


def join_group_aggregates(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row, like a window, without shuffling a key to a single task.

    Rows are salted by a hash of ``spread_by``, and a key's aggregates are replicated only to the
    buckets its rows use. Rows are dropped if their key is null or its aggregates fail ``having``.
    """
    salted_df = rows.withColumn("_lane", pmod(F.hash(spread_by), lit(MAX_LANES)))
    agg_df = salted_df.groupBy(key).agg(
        collect_set("_lane").alias("_lane"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    if having is not None:
        agg_df = agg_df.filter(having)
    return salted_df.join(
        agg_df.withColumn("_lane", explode("_lane")), [key, "_lane"]
    ).drop("_lane")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``name`` to both sides of a join.

    Each ``skewed_df`` row gets one salt. Each ``other_df`` row is replicated per salt of its key.
    """

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = join_null_safe(rows, broadcast(hot_keys_df), keys, "left")
        return joined_df.select(*rows.columns, salt.alias(name))

    # The partition ID is stable across task retries and can separate otherwise identical rows.
    partition_id = spark_partition_id()
    n_buckets = coalesce("n_lanes", lit(1))
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    return with_salt(skewed_df, pmod(partition_id, n_buckets)), with_salt(
        other_df, all_salts
    )
