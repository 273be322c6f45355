"""String formatting for reports, and text normalization for matching spelling variants."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substr,
    substring,
    translate,
    trim,
    upper,
    when,
)

# Maps each accented lowercase letter in the Latin Unicode blocks to its base letter.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def add_prefix(prefix: str, value: Column, null_value: str = "nan") -> Column:
    """Prepend ``prefix`` to the value, substituting ``null_value`` for nulls."""
    return concat(lit(prefix), coalesce(value.cast("string"), lit(null_value)))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def format_ratio(count: Column, total: Column) -> Column:
    """Format ``count / total`` to two decimals, rounded half to even; null if the total is 0.

    Rounding uses integer arithmetic because doubles cannot reliably detect exact ties.
    """
    hundredths = call_function("div", count * 100, total)
    twice_remainder = (count * 100 - hundredths * total) * 2
    rounds_up = (twice_remainder > total) | (
        (twice_remainder == total) & (hundredths % 2 == 1)
    )
    rounded = (hundredths + rounds_up.cast("int")).cast("decimal(20, 0)") / 100
    return when(total > 0, rounded.cast("decimal(22, 2)").cast("string"))


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return trim(regexp_replace(text, r"[\s\p{Z}]+", " "))


def normalize_text(text: Column) -> Column:
    """Lowercase the text, strip accents, and collapse punctuation and symbols into spaces."""
    translated = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = regexp_replace(
        translated, r"[\p{InCombiningDiacriticalMarks}\x{FE0F}]+", ""
    )
    is_ascii = octet_length(text) == length(text)
    normalized = when(is_ascii, lower(text)).otherwise(unaccented)
    return trim(regexp_replace(normalized, r"[^\p{L}\p{M}\p{N}]+", " "))
