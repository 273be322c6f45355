"""Min-max scaling with ranges that are fitted once and applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit


@dataclass(frozen=True)
class Ranges:
    """The ``[min, max]`` of each numeric feature; both are ``None`` if it had no values."""

    bounds: dict[str, list[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, Column]) -> Ranges:
        double_cols = [value.cast("double") for value in features.values()]
        min_max = df.agg(
            *[array(F.min(value), F.max(value)) for value in double_cols]
        ).first()
        return cls(dict(zip(features, min_max)))

    def origin_and_width(self, name: str) -> tuple[float | None, float]:
        """Return a feature's minimum and range. A zero range is treated as 1."""
        low, high = self.bounds[name]
        return low, 1.0 if low == high else high - low

    def scale(self, name: str, value: Column) -> Column:
        """Return ``(value - min) / (max - min)`` without clipping. Nulls are preserved."""
        low, width = self.origin_and_width(name)
        return (value.cast("double") - lit(low)) / width
