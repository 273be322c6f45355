"""Feature encoding. Training and scoring share one fitted encoder to keep features consistent."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, zeroifnull

from wellcast.functions.dates import Age, date_to_double, date_to_epoch
from wellcast.operators.encoding import Vocabulary
from wellcast.operators.scaling import Ranges
from wellcast.session import run_concurrently

_FEATURE_NAMES_KEY = "feature_names"


@dataclass(frozen=True)
class FeatureSpec:
    """The columns to use as features, in output order: dates, numeric columns, ages, indicators.

    ``dates`` maps the name of each date feature to its source column.
    """

    numbers: Sequence[str]
    categories: Sequence[str] = ()
    dates: dict[str, str] = field(default_factory=dict)
    ages: Sequence[Age] = ()

    @property
    def inputs(self) -> list[str]:
        """The required input columns."""
        age_cols = [name for age in self.ages for name in (age.date, age.start_year)]
        required_cols = [
            *self.dates.values(),
            *self.numbers,
            *age_cols,
            *self.categories,
        ]
        return list(dict.fromkeys(required_cols))

    @property
    def numeric_names(self) -> list[str]:
        return [*self.dates, *self.numbers, *[age.name for age in self.ages]]

    def unscaled(self) -> dict[str, Column]:
        """Return the numeric features in their native types, with dates as integer nanoseconds."""
        return self._numeric(date_to_epoch)

    def doubles(self) -> dict[str, Column]:
        """Return the numeric features as doubles, for scaling and statistics."""
        return {
            name: v.cast("double") for name, v in self._numeric(date_to_double).items()
        }

    def scaled(self, ranges: Ranges) -> dict[str, Column]:
        return {
            name: ranges.scale(name, value) for name, value in self.doubles().items()
        }

    def _numeric(self, convert_date: Callable[[Column], Column]) -> dict[str, Column]:
        return {
            **{name: convert_date(col(source)) for name, source in self.dates.items()},
            **{name: col(name) for name in self.numbers},
            **{age.name: age.years() for age in self.ages},
        }


@dataclass(frozen=True)
class FeatureEncoder:
    """A feature spec with its fitted vocabulary and scaling ranges."""

    spec: FeatureSpec
    vocabulary: Vocabulary
    ranges: Ranges

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> FeatureEncoder:
        fit_jobs = [
            lambda: Vocabulary.fit(df, spec.categories),
            lambda: Ranges.fit(df, spec.doubles()),
        ]
        return cls(spec, *run_concurrently(df.sparkSession, fit_jobs))

    @classmethod
    def from_dict(cls, data: dict) -> FeatureEncoder:
        spec = data["spec"]
        ages = tuple(Age(**age) for age in spec["ages"])
        return cls(
            FeatureSpec(
                tuple(spec["numbers"]), tuple(spec["categories"]), spec["dates"], ages
            ),
            Vocabulary(**data["vocabulary"]),
            Ranges(**data["ranges"]),
        )

    def to_dict(self) -> dict:
        """Return the state needed for scoring as a JSON-serializable dict."""
        return {"feature_names": self.names, **asdict(self)}

    @property
    def names(self) -> list[str]:
        """All feature names, in order."""
        return [*self.spec.numeric_names, *self.vocabulary.names]

    def table(
        self, df: DataFrame, passthrough_cols: Sequence[str], scaled: bool = False
    ) -> DataFrame:
        """Select ``passthrough_cols``, one column per numeric feature, and ``indicators``.

        Numeric nulls are preserved. Feature names are stored in the column metadata; see
        :func:`feature_names`.
        """
        numeric_features = (
            self.spec.scaled(self.ranges) if scaled else self.spec.unscaled()
        )
        numeric_cols = [value.alias(name) for name, value in numeric_features.items()]
        indicators = self.vocabulary.indicators().alias(
            "indicators", metadata={_FEATURE_NAMES_KEY: self.names}
        )
        return df.select(*passthrough_cols, *numeric_cols, indicators)

    @cached_property
    def unscaled_vector(self) -> Column:
        """All features as one array of doubles, with nulls replaced by 0."""
        indicators = self.vocabulary.indicators().cast("array<double>")
        return concat(self.unscaled_numbers, indicators)

    @cached_property
    def scaled_vector(self) -> Column:
        """Like :attr:`unscaled_vector`, but with the numeric features scaled."""
        return concat(
            self.scaled_numbers, self.vocabulary.indicators().cast("array<double>")
        )

    @cached_property
    def unscaled_numbers(self) -> Column:
        """The numeric features as an array, with nulls replaced by 0."""
        return _to_zero_filled_array(self.spec.unscaled())

    @cached_property
    def scaled_numbers(self) -> Column:
        """The scaled numeric features as an array, with nulls replaced by 0."""
        return _to_zero_filled_array(self.spec.scaled(self.ranges))

    @cached_property
    def codes(self) -> Column:
        """An array with each categorical column's active indicator index, or -1 if it has none."""
        return self.vocabulary.code_array()


def feature_names(df: DataFrame) -> list[str]:
    """Return the ordered feature names from column metadata, which survives a write and read."""
    return df.schema["indicators"].metadata[_FEATURE_NAMES_KEY]


def _to_zero_filled_array(numeric_features: dict[str, Column]) -> Column:
    return array(
        *[zeroifnull(value.cast("double")) for value in numeric_features.values()]
    )
