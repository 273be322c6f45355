"""Discovery of predefined queries and their equivalent SQL."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wellcast.plans import (
    exploration,
    inspection,
    loading,
    modelling,
    preparation,
    runs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the query modules that take ``(spark, data_dir)``."""
    return {
        name: function
        for module in (
            loading,
            inspection,
            exploration,
            preparation,
            modelling,
            runs,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the constant named after the query in its sibling ``*_sql`` module, if any."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)
