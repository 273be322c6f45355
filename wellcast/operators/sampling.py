"""Exact-size random samples and splits that are independent of partitioning and row order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when

from wellcast.functions.hashing import shuffle_key
from wellcast.operators.ordering import first_rows

_BITS_PER_PASS = 12
_MAX_ROWS_TO_SORT = 100_000


def sample_n(rows: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows (all if fewer) without replacement. ``key`` is a unique integer."""
    return first_rows(rows, n, shuffle_key(col(key), seed))


def sample_at_most(
    rows: DataFrame, n: int, n_rows: int, key: str, seed: int
) -> DataFrame:
    """Return the same rows as ``sample_n``, given ``n_rows``. Avoids a sort to scale to any ``n``."""
    if n >= n_rows:
        return rows
    key_hash = shuffle_key(col(key), seed)
    return rows.filter(
        key_hash
        <= _find_hash_threshold(
            rows.select(key_hash.alias("draw")), Fraction(n, n_rows)
        )
    )


def exact_split(
    rows: DataFrame, test_fraction: float, key: str, seed: int
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ``test_fraction`` of rows, rounded up, else ``train``.

    ``key`` is a unique integer. The rows with the lowest key hashes form the test set. The cutoff
    is found from hash histograms in a few passes, so the rows are never sorted or shuffled.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_fraction}."
        )
    key_hash = shuffle_key(col(key), seed)
    cutoff = _find_hash_threshold(
        rows.select(key_hash.alias("draw")), Fraction(str(test_fraction))
    )
    return rows.withColumn(
        "split", when(key_hash <= lit(cutoff), "test").otherwise("train")
    )


def _find_hash_threshold(hashes: DataFrame, share: Fraction) -> int | None:
    """Return the largest hash in the lowest ``share`` of hashes, or ``None`` for empty input."""
    target_rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        leading_bits = shiftright("draw", shift)
        histogram = sorted(hashes.groupBy(leading_bits).count().collect())
        if not histogram:
            return None
        if target_rank is None:
            target_rank = math.ceil(share * sum(size for _, size in histogram))
        for bucket, size in histogram:
            if target_rank <= size:
                break
            target_rank -= size
        hashes = hashes.filter(leading_bits == bucket)
        if size <= _MAX_ROWS_TO_SORT:
            break
    return hashes.orderBy("draw").limit(target_rank).agg(F.max("draw")).first()[0]
