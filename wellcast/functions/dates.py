"""Date-to-epoch conversions and age calculations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, try_multiply, try_subtract, unix_date, year

from wellcast.functions.values import is_true, replace_where

NANOS_PER_DAY = 86_400 * 10**9


def date_to_epoch(date: Column) -> Column:
    """Convert a date to epoch nanoseconds at midnight UTC, or null on 64-bit overflow."""
    return try_multiply(unix_date(date).cast("bigint"), lit(NANOS_PER_DAY))


def date_to_double(date: Column) -> Column:
    """Convert a date to epoch nanoseconds as a double, which cannot overflow for any date."""
    return unix_date(date) * float(NANOS_PER_DAY)


def age_years(date: Column, start_year: Column) -> Column:
    """Return the calendar year of ``date`` minus ``start_year``. Negative ages are kept."""
    return try_subtract(year(date).cast("bigint"), start_year)


@dataclass(frozen=True)
class Age:
    """An age in years for tables that encode an unknown start year as a low sentinel, such as 0.

    The sentinel produces an age above ``limit``, which is imputed with ``stand_in``.
    """

    name: str
    date: str
    start_year: str
    limit: int
    stand_in: int

    def is_imputed(self) -> Column:
        return is_true(col(self.start_year) < year(self.date) - self.limit)

    def years(self) -> Column:
        age = age_years(col(self.date), col(self.start_year))
        return replace_where(age, self.is_imputed(), self.stand_in)
