"""Detect benchmark contamination in documents using SimHash over sliding windows.

A window spans as many shingles as a benchmark item. Its SimHash (Charikar, 2002) is looked up in a
multi-index of the items of that size (Norouzi et al., 2012), which is guaranteed to return every
item within the Hamming radius. A candidate matches if its exact weighted Jaccard similarity meets
the threshold. Each shingle occurrence is weighted by the byte length of its words, which
downweights sequences of short, common words.

A window with too little weight in shingles from the benchmark cannot meet the threshold for any
item. Such windows are pruned before fingerprinting, which saves most of the work without affecting
the results.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from wellcast.llm.arrays import (
    lengths_to_offsets,
    ranges,
    release_unused_memory,
    iter_text_slices,
)
from wellcast.llm.shingles import HashedSpans, hash_shingles, hash_words
from wellcast.llm.storage import materialize_scratch

# The best-matching window per item. Word positions are zero-based, with an exclusive end.
MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "first_word": pa.int64(),
            "end_word": pa.int64(),
        }
    )
)

# Windows at a similarity of 0.8 differ from their item in about 10 of 64 bits, and unrelated ones
# in 32. This radius is three standard deviations from both.
HAMMING_RADIUS = 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"

_WINDOW_BATCH_SIZE = 2**15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = HAMMING_RADIUS,
    index_bytes: int = 2**23,
) -> DataFrame:
    """Add a ``matches`` column with the best window for each benchmark ``item_id`` in the text.

    Words are runs of letters and digits; case, punctuation and Unicode form are ignored. Verbatim
    copies of an item are always found. Edited copies must also fall within the Hamming ``radius``;
    recall is over 99% at the default threshold, and higher for closer matches.

    A text shorter than an item is treated as one window. An item shorter than a shingle matches
    only a text with exactly the same words. Null or empty texts and items never match, ties go to
    the earliest window, and duplicate items are reported once. Empty tables produce no matches.

    The documents are never shuffled. The index is sent to every task, so a benchmark larger than
    ``index_bytes`` is searched one shard at a time.
    """
    docs_with_matches = _with_matches(
        docs, benchmark, threshold, shingle_words, radius, index_bytes
    )
    row = col("row").withField("matches", col("matches"))
    return docs_with_matches.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = HAMMING_RADIUS,
    index_bytes: int = 2**23,
) -> DataFrame:
    """Return the rows, unchanged, for which ``find_contamination`` finds no matches."""
    docs_with_matches = _with_matches(
        docs, benchmark, threshold, shingle_words, radius, index_bytes
    )
    return docs_with_matches.filter(size("matches") == 0).select("row.*")


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash as the bitwise weighted majority of its shingle hashes."""
    signs = (
        2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(np.int32) - 1
    )
    prefix_sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(signs * weights[:, None].astype(np.int32), axis=0, out=prefix_sums[1:])
    return np.packbits(prefix_sums[stops] - prefix_sums[starts] > 0).view(np.uint64)


class HammingIndex:
    """A bytewise multi-index for finding all fingerprints of a group within a Hamming radius.

    Two fingerprints within the radius differ by at most ``radius // 8`` bits in at least one of
    their eight bytes, so each byte of an entry is indexed under every value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(np.bitwise_count(np.arange(256)) <= radius // 8)
        keys = (self._keys(fingerprints, groups)[:, None] ^ flip_masks).ravel()
        self._entries = (np.argsort(keys) // (8 * len(flip_masks))).astype(np.int32)
        self._filed, counts = np.unique(keys, return_counts=True)
        self._offsets = lengths_to_offsets(counts)

    def near(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the sorted ``(query index, entry index)`` pairs within the radius."""
        keys = self._keys(fingerprints, groups)
        bucket_starts = self._offsets[np.searchsorted(self._filed, keys)]
        counts = (
            self._offsets[np.searchsorted(self._filed, keys, "right")] - bucket_starts
        )
        pairs = set()
        for chunk in np.array_split(np.flatnonzero(counts), counts.sum() // 2**20 + 1):
            query_indices = np.repeat(chunk // 8, counts[chunk])
            entry_indices = self._entries[ranges(bucket_starts[chunk], counts[chunk])]
            distances = np.bitwise_count(
                fingerprints[query_indices] ^ self._fingerprints[entry_indices]
            )
            in_radius = distances <= self._radius
            pairs.update(
                zip(
                    query_indices[in_radius].tolist(), entry_indices[in_radius].tolist()
                )
            )
        return sorted(pairs)

    @staticmethod
    def _keys(fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        table_ids = (8 * groups[:, None] + np.arange(8)).ravel()
        return 256 * table_ids + fingerprints.view(np.uint8)


class BenchmarkIndex:
    """An in-memory index of benchmark items that each task matches its texts against."""

    def __init__(
        self, items: pa.Table, threshold: float, shingle_words: int, radius: int
    ):
        self._threshold = threshold
        self._width = shingle_words
        self._item_ids = items["item_id"].to_pylist()
        self._items = hash_shingles(
            _hash_normalized_words(items["text"].combine_chunks()), shingle_words
        )
        hashes, weights, offsets = self._items
        sizes = np.diff(offsets)
        self._window_sizes = np.unique(sizes[sizes > 0])
        fingerprints = [
            compute_simhashes(hashes[a:b], weights[a:b], 0, b - a)[0]
            for a, b in pairwise(offsets)
        ]
        self._hamming = HammingIndex(np.array(fingerprints, np.uint64), sizes, radius)

        # Bitmap prefilter keyed by hash prefix. False positives only cost extra fingerprinting.
        self._shift = 64 - min(max(len(hashes).bit_length() + 10, 16), 28)
        bitmap = np.zeros(2 ** (64 - self._shift), bool)
        bitmap[hashes >> self._shift] = True
        self._present = np.packbits(bitmap, bitorder="little")

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the benchmark matches for each text."""
        matches = [[] for _ in range(len(texts))]
        for chunk in iter_text_slices(texts, 2**18):
            words = _hash_normalized_words(texts[chunk])
            hashes, weights, offsets = hash_shingles(words, self._width)
            bitmap_hits = self._may_be_known(hashes)
            for row in np.flatnonzero(
                np.diff(lengths_to_offsets(bitmap_hits)[offsets])
            ).tolist():
                doc_slice = slice(offsets[row], offsets[row + 1])
                n_words = int(words.offsets[row + 1] - words.offsets[row])
                best_by_item = self._best_windows(
                    hashes[doc_slice], weights[doc_slice], bitmap_hits[doc_slice]
                )
                matches[chunk.start + row] = [
                    (item_id, similarity, start, min(stop + self._width - 1, n_words))
                    for item_id, (similarity, start, stop) in best_by_item.items()
                ]
        return matches

    def _may_be_known(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> self._shift).view(np.int64)
        return self._present[bit_indices >> 3] >> (bit_indices & 7) & 1

    def _best_windows(
        self, hashes: np.ndarray, weights: np.ndarray, bitmap_hits: np.ndarray
    ) -> dict:
        best_by_item, item_multisets = {}, {}
        for start, stop, item_index in self._candidates(hashes, weights, bitmap_hits):
            if item_index not in item_multisets:
                item_slice = slice(*self._items.offsets[item_index : item_index + 2])
                item_multisets[item_index] = _build_multiset(
                    self._items.hashes[item_slice], self._items.n_bytes[item_slice]
                )
            window = _build_multiset(hashes[start:stop], weights[start:stop])
            item_id = self._item_ids[item_index]
            overlap = (window & item_multisets[item_index]).total()
            similarity = overlap / (
                window.total() + item_multisets[item_index].total() - overlap
            )
            if (
                similarity >= self._threshold
                and similarity > best_by_item.get(item_id, [0])[0]
            ):
                best_by_item[item_id] = (similarity, start, stop)
        return best_by_item

    def _candidates(
        self, hashes: np.ndarray, weights: np.ndarray, bitmap_hits: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield one text's SimHash candidates as ``(start, stop, item index)``, in window order."""
        cum_weights = lengths_to_offsets(weights)
        cum_hit_weights = lengths_to_offsets(weights * bitmap_hits)
        max_stops = np.minimum(
            np.arange(len(hashes)) + self._window_sizes[-1], len(hashes)
        )
        candidate_starts = np.flatnonzero(
            cum_hit_weights[max_stops] > cum_hit_weights[:-1]
        )
        starts_per_batch = _WINDOW_BATCH_SIZE // len(self._window_sizes) + 1
        for starts in np.split(
            candidate_starts,
            np.flatnonzero(np.diff(candidate_starts // starts_per_batch)) + 1,
        ):
            starts, sizes = np.broadcast_arrays(starts[:, None], self._window_sizes)
            stops = np.minimum(starts + sizes, len(hashes))
            window_weights = cum_weights[stops] - cum_weights[starts]
            max_similarity = (
                cum_hit_weights[stops] - cum_hit_weights[starts]
            ) / window_weights
            is_candidate = (max_similarity >= self._threshold) & (
                (stops - starts == sizes) | (starts == 0)
            )
            if is_candidate.any():
                starts = starts[is_candidate]
                stops = stops[is_candidate]
                sizes = sizes[is_candidate]
                low, high = starts[0], stops.max()
                fingerprints = compute_simhashes(
                    hashes[low:high], weights[low:high], starts - low, stops - low
                )
                for window_index, item_index in self._hamming.near(fingerprints, sizes):
                    yield int(starts[window_index]), int(
                        stops[window_index]
                    ), item_index


def _hash_normalized_words(texts: pa.Array) -> HashedSpans:
    normalized = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(normalized, pa.string()), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return hash_words(cleaned, _SEPARATORS)


def _build_multiset(hashes: np.ndarray, weights: np.ndarray) -> Counter:
    multiset = Counter()
    for shingle, weight in zip(hashes.tolist(), weights.tolist()):
        multiset[shingle] = multiset.get(shingle, 0) + weight
    return multiset


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_words: int,
    radius: int,
    index_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``matches``."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word at least."
        )
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).distinct()
    # Besides its text, each item has a fixed overhead for its multi-index entries.
    estimated_bytes = items.agg(F.sum(zeroifnull(octet_length("text")) + 128)).first()[
        0
    ]
    n_shards = math.ceil((estimated_bytes or 1) / index_bytes)

    empty_matches = array().cast(from_arrow_type(MATCHES_TYPE))
    docs_with_matches = docs.select(
        struct("*").alias("row"), empty_matches.alias("matches")
    )
    for shard_id in range(n_shards):
        if shard_id:
            docs_with_matches = materialize_scratch(docs_with_matches, "leaks")
        shard_items = items.filter(
            pmod(xxhash64("item_id"), lit(n_shards)) == shard_id
        ).toArrow()
        shard_matches = _search_index(
            BenchmarkIndex(shard_items, threshold, shingle_words, radius),
            col("row.text"),
        )
        docs_with_matches = docs_with_matches.withColumn(
            "matches", sort_array(concat("matches", shard_matches))
        )
    return docs_with_matches


def _search_index(index: BenchmarkIndex, text: Column) -> Column:
    @arrow_udf(from_arrow_type(MATCHES_TYPE))
    def search(texts: pa.Array) -> pa.Array:
        return release_unused_memory(pa.array(index.search(texts), MATCHES_TYPE))

    return search(text)
