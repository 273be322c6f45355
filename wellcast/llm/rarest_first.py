"""Build each document's shingle set, sorted by ascending document frequency across the corpus.

Exploding to one row per shingle would be several times the size of the corpus, and common shingles
would be hot keys. Instead, documents are hash-partitioned into chunks. Each chunk counts its
shingles locally and sends the packed counts to the *reducers* they hash to. Each reducer sums the
counts and responds to each chunk with one byte per shingle.

With a very large number of chunks, each chunk-to-reducer message would be tiny. In that case chunks
and reducers are grouped, and a *relay* for each pair of groups pre-aggregates the counts. This caps
each task's fan-out at the square root of the number of chunks without changing the totals.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from wellcast.llm.arrays import lengths_to_offsets, ranges, release_unused_memory
from wellcast.llm.shingles import shingle_sets, sort_segments
from wellcast.session import shuffle_partitions

# A token is a shingle hash with its log frequency in the high bits, so tokens sort rarest first.
HASH_BITS = 57

# Above this many chunks, counts are pre-aggregated through relays.
MAX_DIRECT_CHUNKS = 2**14

_BYTES_PER_ROW = 64

# A counter key packs the reducer id above 32 hash bits. Reducers only need the hash bits.
_WHOLE, _LOW_HALF = "<i8", "<u4"

_COUNTS = "sender long, receiver long, counters binary, repeats binary"
_ANSWERS = "sender long, receiver long, commonness binary"


def prefix_length(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix filter length: sets that meet the threshold must share a prefix token."""
    return (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def build_ordered_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size``, sorted ``tokens`` and their ``digest``.

    Tokens unique to one document cannot match and are dropped. If they fill the entire prefix, as
    they do for most documents, the document has no candidate pairs and gets empty tokens and a null
    digest. Rows with the same digest have the same size and the same overlap with every other row.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    total_bytes = texts.agg(
        F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)
    ).first()[0]
    n_chunks = max(
        math.ceil((total_bytes or 0) / chunk_bytes),
        shuffle_partitions(docs.sparkSession),
    )
    chunk_id = pmod(xxhash64("doc_id", "text"), lit(n_chunks))
    chunks = texts.withColumn("chunk", chunk_id).groupBy("chunk")

    def shingle_chunk(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Counter collisions only overestimate frequencies, so no matching pair is missed.
        hashes, offsets = shingle_sets(
            rows["text"].combine_chunks(), shingle_size, HASH_BITS
        )
        return (
            hashes,
            offsets,
            ((hashes >> 32) % n_chunks << 32) | (hashes & 0xFFFFFFFF),
        )

    group_size = math.isqrt(n_chunks - 1) + 1 if n_chunks > MAX_DIRECT_CHUNKS else None

    def count_shingles(rows: pa.Table) -> pa.Table:
        counters, counts = np.unique(shingle_chunk(rows)[2], return_counts=True)
        sender = rows["chunk"][0].as_py()
        reducers = counters >> 32
        if group_size:
            return _encode_count_messages(
                sender,
                sender // group_size * group_size + reducers // group_size,
                counters,
                counts,
                _WHOLE,
            )
        return _encode_count_messages(sender, reducers, counters, counts, _LOW_HALF)

    def sort_by_frequency(rows: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets, counters = shingle_chunk(rows)
        log_freqs = _decode_responses(counters, responses)
        tokens = log_freqs.astype(np.int64) << HASH_BITS | hashes
        sort_segments(tokens, offsets)
        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(log_freqs > 0)[offsets])
        n_shared[sizes - n_shared >= prefix_length(sizes, threshold)] = 0
        shared_tokens = tokens[ranges(offsets[1:] - n_shared, n_shared)]
        digests = [
            (
                hashlib.sha256(np.append(shared_tokens[a:b], size)).digest()[:16]
                if a < b
                else None
            )
            for size, (a, b) in zip(sizes, pairwise(lengths_to_offsets(n_shared)))
        ]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "tokens": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_shared), shared_tokens
                ),
            }
        )

    by_receiver = chunks.applyInArrow(
        lambda rows: release_unused_memory(count_shingles(rows)), _COUNTS
    ).groupBy("receiver")
    responses = (
        _resolve_relay_counts(by_receiver)
        if group_size
        else by_receiver.applyInArrow(_aggregate_counts, _ANSWERS)
    )
    return chunks.cogroup(responses.groupBy("sender")).applyInArrow(
        lambda rows, chunk_responses: release_unused_memory(
            sort_by_frequency(rows, chunk_responses)
        ),
        "doc_id long, size long, digest binary, tokens array<long>",
    )


def _resolve_relay_counts(relays: GroupedData) -> DataFrame:
    """Send each relay's partial sums to the reducers and route the responses back to the chunks."""

    def forward_counts(rows: pa.Table) -> pa.Table:
        counters, sums, _, _ = _merge_count_messages(rows, _WHOLE)
        return _encode_count_messages(
            rows["receiver"][0].as_py(), counters >> 32, counters, sums, _LOW_HALF
        )

    def route_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        counters, lengths = _unpack_binary_column(rows["counters"], _WHOLE)
        return _build_responses(rows, _decode_responses(counters, responses), lengths)

    reducers = relays.applyInArrow(forward_counts, _COUNTS).groupBy("receiver")
    responses = reducers.applyInArrow(_aggregate_counts, _ANSWERS)
    return relays.cogroup(responses.groupBy("sender")).applyInArrow(
        route_responses, _ANSWERS
    )


def _aggregate_counts(rows: pa.Table) -> pa.Table:
    """Sum counts per counter and respond with ``ceil(log2(total))``, so 0 means a total of 1."""
    _, totals, inverse, lengths = _merge_count_messages(rows, _LOW_HALF)
    return _build_responses(
        rows, np.ceil(np.log2(totals)).astype(np.uint8)[inverse], lengths
    )


def _encode_count_messages(
    sender: int,
    receivers: np.ndarray,
    counters: np.ndarray,
    counts: np.ndarray,
    kind: str,
) -> pa.Table:
    """Encode one message row per receiver. ``counters`` must be sorted in ascending order."""
    receivers, lengths = np.unique(receivers, return_counts=True)
    # Sparse encoding: nearly all counts are 1, so send only the others as (index in row, count).
    repeat_indices = np.flatnonzero(counts > 1)
    repeats = np.column_stack(
        [ranges(0, lengths)[repeat_indices], counts[repeat_indices]]
    )
    n_repeated = np.diff(np.searchsorted(repeat_indices, lengths_to_offsets(lengths)))
    return pa.table(
        {
            "sender": np.full(len(receivers), sender),
            "receiver": receivers,
            "counters": _pack_binary_column(counters.astype(kind), lengths),
            "repeats": _pack_binary_column(
                repeats.astype("<u4").ravel(), 2 * n_repeated
            ),
        }
    )


def _merge_count_messages(rows: pa.Table, kind: str) -> tuple[np.ndarray, ...]:
    """Return the distinct counters, their sums, the inverse indices, and each message's length."""
    counters, lengths = _unpack_binary_column(rows["counters"], kind)
    repeats, n_repeats = _unpack_binary_column(rows["repeats"], "<u4")
    counts = np.ones(len(counters))
    counts[
        np.repeat(lengths_to_offsets(lengths)[:-1], n_repeats // 2) + repeats[::2]
    ] = repeats[1::2]
    distinct, inverse = np.unique(counters, return_inverse=True)
    return distinct, np.bincount(inverse, counts), inverse, lengths


def _build_responses(
    rows: pa.Table, log_freqs: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    addresses = rows.select(["sender", "receiver"])
    return addresses.append_column(
        "commonness", _pack_binary_column(log_freqs, lengths)
    )


def _decode_responses(counters: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up each counter's log frequency. The responses hold one value per distinct counter."""
    log_freqs, _ = _unpack_binary_column(
        responses.sort_by("receiver")["commonness"], "u1"
    )
    return log_freqs[np.unique(counters, return_inverse=True)[1]]


def _pack_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.array(
        [values[a:b].tobytes() for a, b in pairwise(lengths_to_offsets(lengths))],
        pa.binary(),
    )


def _unpack_binary_column(
    column: pa.ChunkedArray, kind: str
) -> tuple[np.ndarray, np.ndarray]:
    buffers = column.to_pylist()
    lengths = (
        np.array([len(buffer) for buffer in buffers], np.int64)
        // np.dtype(kind).itemsize
    )
    return np.frombuffer(b"".join(buffers), kind), lengths
