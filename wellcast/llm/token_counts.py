"""Count tokens per section or field from a single tokenization of the whole document.

Tokenizing sections separately produces different boundary tokens than a model would see, and counts
that do not sum to the document total. Instead, each token keeps its code point span, and a
task-local interval join matches spans to sections. ``rule`` allocates tokens that overlap several:

- ``first``: assign the token to the first section it overlaps.
- ``majority``: assign it to the section with most of its code points; ties go to the earlier one.
- ``proportional``: split it across the sections in proportion to their overlap.

Tokens that overlap no section are counted in a row with a null ``section_no``, so a document's
counts sum to its ``doc_tokens`` under every rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from wellcast.llm.arrays import rows_to_batches, ranges, batches_to_rows
from wellcast.llm.tokenizing import SharedTokenizer
from wellcast.sources.tables import quoted

ALLOCATION_RULES = ("first", "majority", "proportional")

# One row per section. ``n_crossing`` counts the tokens that cross the section's boundaries.
COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "section_no": pa.int32(),
        "name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_tokens": pa.float64(),
        "n_crossing": pa.int64(),
        "doc_tokens": pa.int64(),
    }
)

Section = tuple[str | None, int, int]


def count_by_spans(
    docs: DataFrame, spans: Column, tokenizer_path: str, rule: str = "majority"
) -> DataFrame:
    """Count tokens per section, given an array of ``(name, start, end)`` structs.

    Spans are zero-based, end-exclusive code point ranges, numbered in start order. They are clipped
    to the text and trimmed to start where the previous span ends if they overlap. Spans with a null
    bound are ignored, and null text is treated as empty. A document without sections still gets a
    row for unassigned tokens, duplicate rows are counted independently, and empty input gives no
    rows. No shuffle is required.
    """
    return _count_section_tokens(
        docs.select("doc_id", "text", spans), _normalize_spans, tokenizer_path, rule
    )


def count_by_sections(
    docs: DataFrame,
    tokenizer_path: str,
    section_end: str = r"\n+",
    rule: str = "majority",
) -> DataFrame:
    """Like ``count_by_spans``, but split the text into sections after each ``section_end`` match."""
    pattern = re.compile(section_end)

    def split_sections(text: str) -> list[Section]:
        boundaries = sorted(
            {0, len(text), *(match.end() for match in pattern.finditer(text))}
        )
        return [(None, start, end) for start, end in zip(boundaries, boundaries[1:])]

    return _count_section_tokens(
        docs.select("doc_id", "text"), split_sections, tokenizer_path, rule
    )


def count_by_fields(
    docs: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n\n",
    rule: str = "majority",
) -> DataFrame:
    """Like ``count_by_spans``, for columns concatenated into one text. Nulls are treated as empty."""
    values = [coalesce(col(quoted(name)).cast("string"), lit("")) for name in fields]
    spans, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + length(value)
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    concatenated_df = docs.select(
        "doc_id", concat_ws(separator, *values), array(*spans)
    )
    return _count_section_tokens(
        concatenated_df, _normalize_spans, tokenizer_path, rule
    )


def allocate_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return per-section token and boundary-crossing counts, and the number of unassigned tokens.

    ``starts`` and ``ends`` are the token spans. Sections must be sorted and disjoint.
    """
    # Treat a token whose span was trimmed to zero length as covering the preceding code point.
    ends = np.maximum(ends, 1)
    starts = np.minimum(starts, ends - 1)

    first_sections = np.searchsorted(section_ends, starts, side="right")
    n_matches = np.searchsorted(section_starts, ends) - first_sections
    token_idx, section_idx = np.repeat(np.arange(len(starts)), n_matches), ranges(
        first_sections, n_matches
    )
    overlap = np.minimum(ends[token_idx], section_ends[section_idx]) - np.maximum(
        starts[token_idx], section_starts[section_idx]
    )
    token_idx, section_idx, overlap = (
        values[overlap > 0] for values in (token_idx, section_idx, overlap)
    )

    crossing = np.flatnonzero(overlap < (ends - starts)[token_idx])
    weights = np.ones(len(token_idx))
    if len(crossing) and rule == "proportional":
        weights = overlap / np.bincount(token_idx, overlap)[token_idx]
    elif len(crossing):
        if rule == "majority":
            crossing = crossing[np.lexsort((-overlap[crossing], token_idx[crossing]))]
        weights[crossing] = np.diff(token_idx[crossing], prepend=-1) != 0
    return (
        np.bincount(section_idx, weights, len(section_starts)),
        np.bincount(section_idx[crossing], minlength=len(section_starts)),
        len(starts) - round(weights.sum()),
    )


def _normalize_spans(text: str, spans: list[dict] | None) -> list[Section]:
    valid_spans = [
        span
        for span in spans or ()
        if span and None not in (span["start"], span["end"])
    ]
    sections, end = [], 0
    for span in sorted(valid_spans, key=lambda span: span["start"]):
        start = min(max(span["start"], end), len(text))
        end = min(max(span["end"], start), len(text))
        sections.append((span["name"], start, end))
    return sections


def _count_section_tokens(
    df: DataFrame,
    get_sections: Callable[..., list[Section]],
    tokenizer_path: str,
    rule: str,
) -> DataFrame:
    """Count tokens per section. ``df`` holds an id, a text and any extra ``get_sections`` args."""
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"The rule must be one of {', '.join(ALLOCATION_RULES)}, not {rule}."
        )
    tokenizer = SharedTokenizer(df.sparkSession, tokenizer_path)

    def iter_section_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text, *extra_args in batches_to_rows(batches):
            sections = get_sections(text or "", *extra_args)
            starts, ends = tokenizer.spans(text or "")
            section_starts, section_ends = (
                np.array([span[1:] for span in sections], np.int64).reshape(-1, 2).T
            )
            n_tokens, n_crossing, n_unassigned = allocate_tokens(
                starts, ends, section_starts, section_ends, rule
            )
            for section_no, counts in enumerate(
                zip(n_tokens.tolist(), n_crossing.tolist())
            ):
                yield doc_id, section_no, *sections[section_no], *counts, len(starts)
            if n_unassigned or not sections:
                yield doc_id, None, None, None, None, n_unassigned, 0, len(starts)

    schema = from_arrow_schema(COUNTS_SCHEMA)
    return df.mapInArrow(
        lambda batches: rows_to_batches(iter_section_counts(batches), COUNTS_SCHEMA),
        schema,
    )
