"""FracMinHash text sketches, implemented with built-in column expressions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a fixed-size
sketch it grows with its text, and all texts sample the same shingles. The sketch of a union is
therefore exactly the union of the sketches, and a short text can be found inside a very long one.

Estimates from ``n`` hashes have a standard error of at most ``0.5 / sqrt(n)``. A text not much
longer than ``scale`` words may have an empty sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    col,
    conv,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wellcast.functions.values import let

SCALE = 8


def sketch(text: Column, scale: int = SCALE, shingle_words: int = 5) -> Column:
    """Return a text's sampled shingle hashes, deduplicated and sorted in ascending order.

    Text is lowercased and split on ASCII whitespace. Fewer than ``shingle_words`` words form one
    shingle. Null, empty or blank text has an empty sketch, and equal texts have equal sketches.
    """
    return sort_array(
        array_distinct(downsample_sketch(_shingle_hashes(text, shingle_words), scale))
    )


def fingerprint(text: Column, scale: int = SCALE, shingle_words: int = 5) -> Column:
    """Return the sketch, or the minimum hash if the sketch is empty. Use this for ``resemblance``.

    Without the fallback, short texts would all look identical. Two texts share a minimum hash with
    probability equal to their Jaccard similarity. Only a text without words has an empty
    fingerprint. ``downsample_sketch`` at the same scale recovers the sketch, for merging and
    containment.
    """

    def sample_with_min_hash(hashes: Column) -> Column:
        sampled = array_union(
            downsample_sketch(hashes, scale), array(array_min(hashes))
        )
        return when(size(hashes) > 0, sort_array(sampled)).otherwise(hashes)

    return let(_shingle_hashes(text, shingle_words), sample_with_min_hash)


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger scale. Only sketches of the same scale are comparable."""
    if scale < 1:
        raise ValueError(f"The scale must be 1 at least, not {scale}.")
    return F.filter(hashes, lambda value: value <= 2**63 // scale - 1)


def merge(first: Column, second: Column) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(first, second))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of ``part``'s shingles in ``whole``; null if ``part`` is empty."""
    return try_divide(size(array_intersect(part, whole)), size(part))


def resemblance(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity. Equal sketches score 1, even if both are empty."""

    def compute_jaccard(n_intersection: Column) -> Column:
        n_union = size(first) + size(second) - n_intersection
        return when(n_union == 0, 1.0).otherwise(n_intersection / n_union)

    return let(size(array_intersect(first, second)), compute_jaccard)


def serialize_sketch(hashes: Column) -> Column:
    """Serialize a sketch as a string of space-separated hexadecimal hashes."""
    return array_join(transform(hashes, lambda value: F.hex(value)), " ")


def deserialize_sketch(serialized: Column) -> Column:
    hex_hashes = array_remove(split(serialized, " "), "")
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def merge_sketches_by_group(
    df: DataFrame, keys: Sequence[str], hashes: Column
) -> DataFrame:
    """Merge the sketches of each group, such as a source, into one row per ``hash``.

    A group's sketch grows with the group, so it is not collected into an array. Null keys are
    treated like any other value.
    """
    return df.select(*keys, explode(hashes).alias("hash")).distinct()


def containment_in_corpus(
    docs: DataFrame, corpus: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Compute ``n_hashes`` and their ``containment`` in the whole ``corpus`` for each ``doc_id``.

    Rows that share an id, including null, count as one document. Containment is null for a document
    without hashes, and otherwise 0 if the corpus is empty.
    """
    hashes = sketch(col("text"), scale)
    corpus_hashes = merge_sketches_by_group(corpus, [], hashes).withColumn(
        "known", lit(True)
    )
    doc_hashes = docs.select("doc_id", explode_outer(hashes).alias("hash")).distinct()
    # A dedicated exchange on each side of the join lets AQE split partitions skewed by a hot hash.
    return (
        doc_hashes.join(corpus_hashes.hint("rebalance"), "hash", "left")
        .groupBy("doc_id")
        .agg(
            count("hash").alias("n_hashes"),
            try_divide(count("known"), count("hash")).alias("containment"),
        )
    )


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Return a 63-bit hash for each shingle, in text order."""
    if shingle_words < 1:
        raise ValueError("A shingle needs a word at least.")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = [get(words, start + offset) for offset in range(shingle_words)]
            return shiftrightunsigned(xxhash64(*shingle), 1)

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    return let(array_remove(split(lower(text), r"\s+"), ""), hash_shingles)
