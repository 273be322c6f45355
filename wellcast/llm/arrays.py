"""Shared NumPy and Arrow helpers for code that runs inside Spark tasks.

Variable-length lists are stored in one flat array, with *offsets* that mark the start of each list
and the end of the last one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` each, to bound a task's memory usage."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    boundaries = np.flatnonzero(np.diff(starts // target_bytes, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def release_unused_memory[T](result: T) -> T:
    """Release unused Arrow pool memory to the operating system and return ``result`` unchanged.

    Spark reuses Python workers across stages, so idle ones would otherwise hold their peak memory.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return result


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of record batches as tuples, converting them in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *[column.to_pylist() for column in batch.slice(start, 256).columns]
            )


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, 1024):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema)
