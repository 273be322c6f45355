"""Conversions between class names, class indices, scores and 0/1 flags.

Classes are indexed from 0 in a fixed order. Flags are set independently per class, so a row can
have zero or multiple flags; the functions that select a class handle these cases differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, greatest, lit, when

from wellcast.functions.values import case_when, is_true, map_values

FLAG_THRESHOLD = 0.5


def class_index(name: Column, classes: Sequence[str]) -> Column:
    """Return the index of a class name, or null if there is no exact match."""
    return map_values(name, {label: i for i, label in enumerate(classes)})


def class_name(index: Column, classes: Sequence[str]) -> Column:
    return map_values(index, dict(enumerate(classes)))


def one_hot_encode(index: Column, n_classes: int) -> list[Column]:
    """Encode a class index as one 0/1 column per class. A null index encodes as all zeros."""
    return [index.eqNullSafe(i).cast("int") for i in range(n_classes)]


def class_counts(index: Column, n_classes: int) -> list[Column]:
    """Return aggregates that count the rows in each class, aliased ``n_0``, ``n_1``, etc."""
    return alias_by_class("n", [count_if(index == i) for i in range(n_classes)])


def alias_by_class(prefix: str, columns: Sequence[Column]) -> list[Column]:
    """Alias per-class columns as ``<prefix>_0``, ``<prefix>_1``, etc."""
    return [column.alias(f"{prefix}_{i}") for i, column in enumerate(columns)]


def per_class(prefix: str, n_classes: int) -> list[Column]:
    """Return references to the columns named by :func:`alias_by_class`."""
    return [col(f"{prefix}_{i}") for i in range(n_classes)]


def threshold_scores(
    scores: Sequence[Column], threshold: float = FLAG_THRESHOLD
) -> list[Column]:
    """Flag every score that is strictly above the threshold. Null scores map to 0."""
    return [is_true(score > threshold).cast("int") for score in scores]


def count_flags(flags: Sequence[Column]) -> Column:
    return sum(flags, lit(0))


def last_flagged_class(flags: Sequence[Column]) -> Column:
    """Return the index of the last flagged class, or null if no flag is set."""
    return case_when((flags[i] == 1, i) for i in reversed(range(len(flags))))


def single_flagged_class(flags: Sequence[Column]) -> Column:
    """Return the index of the flagged class, or null unless exactly one flag is set."""
    return when(count_flags(flags) == 1, last_flagged_class(flags))


def argmax_class(scores: Sequence[Column]) -> Column:
    """Return the index of the highest score (first on ties), or null if all scores are null."""
    max_score = greatest(*scores)
    return case_when((score == max_score, i) for i, score in enumerate(scores))
