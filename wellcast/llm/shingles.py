"""Vectorized hashing of words and word shingles over batches of texts."""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wellcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    ranges,
    iter_text_slices,
    utf8_bytes,
)

WHITE_SPACE = string.whitespace.encode()

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class HashedSpans(NamedTuple):
    """Hashes and byte lengths of words or shingles in text order, with per-text offsets."""

    hashes: np.ndarray
    n_bytes: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> HashedSpans:
    """Split texts on separator bytes and hash each word, lowercasing ASCII letters only."""
    content, offsets = utf8_bytes(texts)
    padding = separators[:1]
    joined = (
        padding
        + np.insert(content, offsets[1:], separators[0]).tobytes().lower()
        + 8 * padding
    )
    in_word = np.frombuffer(
        joined.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash each word in 8-byte blocks, mixing in each block's position.
    n_blocks = (lengths + 7) // 8
    block_offsets = 8 * ranges(0, n_blocks)
    remaining_bytes = np.repeat(lengths, n_blocks) - block_offsets
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    blocks = (
        uint64_view[np.repeat(starts, n_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    blocks = mix(mix(blocks) + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes = np.add.reduceat(blocks, lengths_to_offsets(n_blocks)[:-1])
    return HashedSpans(
        hashes, lengths, np.searchsorted(starts, offsets + np.arange(len(offsets)) + 1)
    )


def hash_shingles(words: HashedSpans, shingle_size: int) -> HashedSpans:
    """Hash each run of ``shingle_size`` words. Shorter texts yield one shingle, if any word exists."""
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    padded_offsets = lengths_to_offsets(n_words + shingle_size - 1)
    word_positions = ranges(padded_offsets[:-1], n_words)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[word_positions] = words.hashes
    n_bytes = np.zeros(len(padded_hashes), np.int64)
    n_bytes[word_positions] = words.n_bytes
    byte_offsets = lengths_to_offsets(n_bytes)

    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(shingle_size):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64 + padded_hashes[
            step : step + len(hashes)
        ]
    starts = ranges(padded_offsets[:-1], n_shingles)
    shingle_bytes = byte_offsets[starts + shingle_size] - byte_offsets[starts]
    return HashedSpans(
        mix(hashes[starts]), shingle_bytes, lengths_to_offsets(n_shingles)
    )


def shingle_sets(
    texts: pa.Array, shingle_size: int, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, truncated to ``n_bits``, and per-text offsets."""
    sets = [np.zeros(0, np.int64)]
    sizes = [np.zeros(0, np.int64)]
    for batch_slice in iter_text_slices(texts, 2**18):
        shingles = hash_shingles(hash_words(texts[batch_slice]), shingle_size)
        hashes = (shingles.hashes >> (64 - n_bits)).astype(np.int64)
        sort_segments(hashes, shingles.offsets)
        is_first = np.diff(hashes, prepend=-1, append=-1) != 0
        is_first[shingles.offsets] = True
        sets.append(hashes[is_first[:-1]])
        sizes.append(np.diff(lengths_to_offsets(is_first)[shingles.offsets]))
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
