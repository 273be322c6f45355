"""One-hot encoding of categorical columns as 0/1 indicators.

Indicators are ordered by column, then by code point, and values are matched exactly. There are two
strategies. A size-limited :class:`Vocabulary` is embedded in the query plan and encodes without a
shuffle. Larger vocabularies stay in a DataFrame, which :func:`sparse_indicators` joins against.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    lit,
    sort_array,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from wellcast.functions.values import constant_array, look_up
from wellcast.operators.joins import join_lookup
from wellcast.operators.ordering import add_row_numbers
from wellcast.operators.profile import value_counts
from wellcast.operators.reshape import unpivot_categorical

MAX_DENSE_INDICATORS = 65_536

_MAX_INLINE_VALUES = 64


class TooManyCategoriesError(ValueError):
    """Raised when the columns have too many distinct values for a dense encoding."""


@dataclass(frozen=True)
class Vocabulary:
    """The sorted non-null values of each categorical column."""

    values: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_size: int = MAX_DENSE_INDICATORS
    ) -> Vocabulary:
        if not columns:
            return cls({})
        return cls.from_table(value_counts(df, columns), columns, max_size)

    @classmethod
    def from_table(
        cls, df: DataFrame, columns: Sequence[str], max_size: int = MAX_DENSE_INDICATORS
    ) -> Vocabulary:
        """Load a vocabulary from a DataFrame with one row per ``column_name`` and ``category``."""
        entries = (
            df.select("column_name", "category").orderBy("category").take(max_size + 1)
        )
        if len(entries) > max_size:
            raise TooManyCategoriesError(
                f"The columns {', '.join(columns)} have more than {max_size} values. "
                "Encode them with vocabulary_table and sparse_indicators."
            )
        return cls(
            {name: [v for column, v in entries if column == name] for name in columns}
        )

    @property
    def size(self) -> int:
        return sum(map(len, self.values.values()))

    @property
    def names(self) -> list[str]:
        """The indicator names, ``<column>_<value>``, in order."""
        return [
            f"{column}_{value}"
            for column, categories in self.values.items()
            for value in categories
        ]

    @property
    def offsets(self) -> dict[str, int]:
        """The index of each column's first indicator."""
        return dict(
            zip(self.values, accumulate(map(len, self.values.values()), initial=0))
        )

    def indicators(self) -> Column:
        """Return the indicators as a 0/1 array. Null and unseen values encode as all zeros."""

        def encode_column(column: str) -> Column:
            categories = constant_array(self.values[column], "string")
            return transform(
                categories, lambda value: value.eqNullSafe(col(column)).cast("int")
            )

        return concat(constant_array([], "int"), *map(encode_column, self.values))

    def named_indicators(self, taken: Iterable[str] = ()) -> list[Column]:
        """Return one named column per indicator, appending underscores to avoid name collisions."""
        used_names, indicators = set(taken), []
        for column, categories in self.values.items():
            for value in categories:
                name = f"{column}_{value}"
                while name in used_names:
                    name += "_"
                used_names.add(name)
                indicators.append(col(column).eqNullSafe(value).cast("int").alias(name))
        return indicators

    def codes(self) -> list[Column]:
        """Return the index of each column's active indicator, or -1 if there is none."""
        positions = {column: self._place(column) for column in self.values}
        return [
            when(positions[column] > 0, positions[column] + (offset - 1)).otherwise(-1)
            for column, offset in self.offsets.items()
        ]

    def code_array(self) -> Column:
        """Return the same indices as :meth:`codes` in a single array.

        One loop handles all columns. Separate per-column expressions, alongside the numeric
        features, make Spark generate a method that is too large for the JVM to compile.
        """
        positions = array(*map(self._place, self.values)).cast("array<int>")
        offsets = constant_array(list(self.offsets.values()), "int")
        return zip_with(
            positions,
            offsets,
            lambda pos, offset: when(pos > 0, offset + pos - 1).otherwise(-1),
        )

    def count_unseen(self) -> Column:
        """Count the non-null, out-of-vocabulary values in each row."""
        unseen = [
            col(name).isNotNull() & (self._place(name) == 0) for name in self.values
        ]
        return sum((flag.cast("int") for flag in unseen), lit(0))

    def _place(self, column: str) -> Column:
        """Return the value's 1-based position in its column's vocabulary; 0 if null or unseen."""
        categories = constant_array(self.values[column], "string")
        return zeroifnull(array_position(categories, col(column))).cast("int")


def vocabulary_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null value with its indicator index and name, with no size limit."""
    column_position = array_position(
        constant_array(columns, "string"), col("column_name")
    )
    indexed_df = add_row_numbers(
        value_counts(df, columns), [column_position, "category"], "indicator_no", 0
    )
    feature = concat("column_name", lit("_"), "category").alias("feature")
    return indexed_df.select(
        "column_name", "category", "indicator_no", feature, "n_rows"
    )


def sparse_indicators(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each row's unique ``keys``, the vocabulary ``width`` and the ``active`` indicators.

    Low-cardinality columns use an inline lookup. Only high-cardinality columns require the join.
    """
    cardinalities = dict(vocabulary_df.groupBy("column_name").count().collect())
    inline_cols = [
        name for name in columns if cardinalities.get(name, 0) <= _MAX_INLINE_VALUES
    ]
    high_cardinality_cols = [name for name in columns if name not in inline_cols]
    entries = vocabulary_df.filter(col("column_name").isin(*inline_cols)).collect()

    def encode_inline(name: str) -> Column:
        index_map = {
            row.category: row.indicator_no for row in entries if row.column_name == name
        }
        return look_up(col(name), index_map, "string", "bigint")

    encoded_df = df.select(
        *keys, *[encode_inline(name).alias(name) for name in inline_cols]
    )
    if high_cardinality_cols:
        long_df = unpivot_categorical(df, high_cardinality_cols, *keys).filter(
            col("category").isNotNull()
        )
        matched_df = join_lookup(
            long_df, vocabulary_df, ["column_name", "category"], "inner"
        )
        column = col("column_name")
        index = col("indicator_no")
        index_aggs = [
            F.max(when(column == name, index)).alias(name)
            for name in high_cardinality_cols
        ]
        pivoted_df = matched_df.groupBy(*keys).agg(*index_aggs)
        encoded_df = encoded_df.join(pivoted_df, list(keys), "left")
    return encoded_df.select(
        *keys,
        lit(sum(cardinalities.values())).cast("bigint").alias("width"),
        sort_array(array_compact(array(*columns))).alias("active"),
    )
