"""Discretize features into integer bins for histogram-based split finding in trees."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when

from wellcast.models.base import ClassificationProblem
from wellcast.models.shards import count_shards, pack_arrays, to_matrix
from wellcast.operators.sampling import sample_at_most

# Sample size for estimating quantiles, as in MLlib. All rows are then binned.
_QUANTILE_SAMPLE_ROWS = 10_000

_MIN_SHARD_ROWS = 10_000


class Bins(NamedTuple):
    """Cut points per numeric column and one-hot indicator counts per categorical column."""

    cuts: Sequence[np.ndarray]
    n_indicators: Sequence[int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        problem: ClassificationProblem,
        numeric_features: Column,
        n_rows: int,
        max_bins: int,
    ) -> Bins:
        if max_bins < 2:
            raise ValueError(f"There must be two bins at least, not {max_bins}.")
        sample_df = sample_at_most(
            df, max(_QUANTILE_SAMPLE_ROWS, max_bins**2), n_rows, problem.key, seed=1
        )
        columns = to_matrix(sample_df.select(numeric_features).toArrow()[0]).T
        cardinalities = [
            len(categories) for categories in problem.encoder.vocabulary.values.values()
        ]
        return cls(
            [_quantile_cuts(column, max_bins) for column in columns], cardinalities
        )

    @classmethod
    def from_dict(cls, data: dict) -> Bins:
        return cls([np.array(cuts) for cuts in data["cuts"]], data["n_indicators"])

    def to_dict(self) -> dict:
        return {
            "cuts": [cuts.tolist() for cuts in self.cuts],
            "n_indicators": self.n_indicators,
        }

    @property
    def column_widths(self) -> np.ndarray:
        """The number of bins for each numeric and categorical column."""
        return np.array([*map(len, self.cuts), *self.n_indicators]) + 1

    @property
    def feature_widths(self) -> np.ndarray:
        """The number of bins for each numeric feature and one-hot indicator."""
        return np.array([*map(len, self.cuts), *[1] * sum(self.n_indicators)]) + 1

    def columns(
        self, numeric_features: np.ndarray, category_codes: np.ndarray
    ) -> np.ndarray:
        """Return each row's bin index per column. Categories start at 1; 0 sets no indicator."""
        binned = [
            np.searchsorted(cuts, values)
            for cuts, values in zip(self.cuts, numeric_features.T)
        ]
        for offset, codes in zip(np.cumsum([0, *self.n_indicators]), category_codes.T):
            binned.append(np.where(codes < 0, 0, codes - offset + 1))
        return np.array(binned, np.min_scalar_type(self.column_widths.max()))

    def features(self, columns: np.ndarray) -> np.ndarray:
        """Expand binned columns into features by one-hot encoding the categorical columns."""
        parts = [columns[: len(self.cuts)]]
        for cardinality, column in zip(self.n_indicators, columns[len(self.cuts) :]):
            parts.append(
                column == np.arange(1, cardinality + 1, dtype=column.dtype)[:, None]
            )
        return np.concatenate(parts)


def count_blocks(n_rows: int) -> int:
    return count_shards(n_rows, _MIN_SHARD_ROWS)


def build_binned_blocks(
    df: DataFrame,
    problem: ClassificationProblem,
    numeric_features: Column,
    n_rows: int,
    bins: Bins,
) -> DataFrame:
    """Return one ``block`` per shard, containing its packed keys, binned columns and labels."""
    label_dtype = np.min_scalar_type(problem.n_classes)

    def pack_shard(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy()
        labels = shard["label"].to_numpy().astype(label_dtype)
        columns = bins.columns(to_matrix(shard["numbers"]), to_matrix(shard["codes"]))
        # Sort similar rows together: they compress better and follow the same path through a tree.
        order = np.lexsort([keys, *columns])
        return pa.table(
            {
                "block": [
                    pack_arrays([keys[order], columns.take(order, 1), labels[order]])
                ]
            }
        )

    n_shards = count_blocks(n_rows)
    label = col(problem.label).cast("int")
    label_error = raise_error(lit(f"Labels must be 0 to {problem.n_classes - 1}."))
    points_df = df.select(
        col(problem.key).cast("bigint").alias("key"),
        numeric_features.cast("array<double>").alias("numbers"),
        problem.encoder.codes.alias("codes"),
        when(label.between(0, problem.n_classes - 1), label)
        .otherwise(label_error)
        .alias("label"),
    ).withColumn("shard", pmod(F.hash("key"), lit(n_shards)))
    shards = points_df.repartitionById(n_shards, "shard").groupBy("shard")
    return shards.applyInArrow(pack_shard, "block binary")


def _quantile_cuts(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return roughly equal-frequency cut points, placed midway between adjacent values."""
    values, counts = np.unique(sample[~np.isnan(sample)], return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    cuts = []
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(cuts) + 1) * cumulative_counts[-1] / max_bins
        if abs(current_count - target_count) < abs(next_count - target_count):
            cuts.append(midpoint)
    return np.array(cuts)
