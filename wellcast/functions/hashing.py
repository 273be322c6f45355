"""Hash-based shuffling and splitting, deterministic regardless of partitioning or task retries."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, xxhash64

from wellcast.functions.values import case_when


def shuffle_key(key: Column, seed: int) -> Column:
    """Return a pseudorandom sort key. Distinct integer keys never collide."""
    return xxhash64(lit(seed), key)


def assign_split(
    key: Column, fractions: Mapping[Any, float], default: Any, seed: int
) -> Column:
    """Assign keys to named splits in roughly the given fractions, and the rest to ``default``.

    A key's split depends only on the MD5 of ``<seed>:<key>``, so it is stable as the table
    grows and reproducible in other systems.
    """
    if min(fractions.values()) <= 0 or sum(fractions.values()) >= 1:
        raise ValueError(
            f"Shares must be positive and leave something for {default!r}: {fractions}"
        )
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    bounds = [
        f"{int(fraction * 0x10000):04x}" for fraction in accumulate(fractions.values())
    ]
    return case_when(
        ((digest < bound, name) for name, bound in zip(fractions, bounds)), default
    )


def assign_fold(key: Column, n_folds: int, seed: int) -> Column:
    """Assign keys to folds 0 to ``n_folds - 1`` of roughly equal size."""
    return assign_split(
        key, dict.fromkeys(range(n_folds - 1), 1 / n_folds), n_folds - 1, seed
    )
