"""Helpers for conditional expressions, value mapping and literals."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    map_from_arrays,
    transform,
    try_element_at,
    when,
)


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` pair, else ``default``."""
    expr = None
    for condition, value in cases:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def replace_where(value: Column, condition: Column, replacement: Any) -> Column:
    """Return ``replacement`` where the condition is true, ``value`` where it is false or null."""
    return when(condition, replacement).otherwise(value)


def map_values(
    value: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values by exact match. Nulls and unmatched values become ``default``."""
    return case_when(((value == old, new) for old, new in mapping.items()), default)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array from a single literal. ``F.lit`` would create one expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def look_up(key: Column, mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Look up ``key`` in a map literal built from ``mapping``, returning null if it is missing."""
    keys = constant_array(mapping, key_type)
    values = constant_array(mapping.values(), value_type)
    return try_element_at(map_from_arrays(keys, values), key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced.

    This also excludes a large body from Spark's codegen. The JVM does not JIT-compile methods
    above a size limit, so oversized generated methods run many times slower.
    """
    return transform(array(value), body)[0]
