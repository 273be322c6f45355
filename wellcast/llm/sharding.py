"""Uniform random shuffle into shards of exact size, based on Gustedt (2003).

Rows are counted per input split (*part*), and the output is divided into fixed slot ranges
(*pieces*). A communication matrix gives the number of rows each part sends to each piece. It is
sampled from the distribution induced by a random permutation of all rows. Each part then randomly
assigns its rows to pieces according to its matrix row, the data is exchanged in a single shuffle,
and each piece is permuted locally. No global sampling or sorting is needed.

Parts are row ranges in the input files rather than Spark partitions, so row placement is
deterministic across task retries and cluster sizes. The full matrix is never materialized: each
task derives the matrix rows it needs from the seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, col, floor, row_number, struct, xxhash64

from wellcast.functions.hashing import shuffle_key
from wellcast.llm.arrays import lengths_to_offsets
from wellcast.llm.storage import materialize
from wellcast.session import new_scratch_path

_ROUTE_TYPE = "struct<shard: int, first_slot: long, origin: long>"


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, **size_options: int
) -> DataFrame:
    """Materialize a DataFrame to give each row a stable position, then run ``shuffle_table``."""
    materialize(df, path := new_scratch_path(df.sparkSession, "unshuffled"))
    return shuffle_table(df.sparkSession, path, n_shards, seed, **size_options)


def shuffle_table(
    spark: SparkSession,
    path: str,
    n_shards: int,
    seed: int = 0,
    part_rows: int = 2**20,
    piece_rows: int = 2**16,
) -> DataFrame:
    """Assign each row of a Parquet table a random ``shard`` and a zero-based ``slot`` within it.

    Shard row counts differ by at most one, with the larger shards first. Placement is independent
    of column values, so nulls, long texts, ties and duplicates need no special handling and there
    are no hot keys. Empty input gives empty output. Large shards are split into pieces of at most
    ``piece_rows`` rows, so the shard count does not limit parallelism.
    """
    if n_shards < 1:
        raise ValueError(f"There must be one shard at least, not {n_shards}.")
    df = spark.read.parquet(path)
    metadata = df.metadataColumn("_metadata")
    part = struct(metadata["file_path"], floor(metadata["row_index"] / part_rows))
    # Collects only one row per file, or one per ``part_rows`` rows of a larger file.
    parts = sorted(df.groupBy(part, xxhash64(part)).count().collect())
    part_id_by_key = {key: part_id for part_id, (_, key, _) in enumerate(parts)}
    part_offsets = lengths_to_offsets([n_rows for *_, n_rows in parts])
    shards, first_slots, piece_sizes = _plan_pieces(
        int(part_offsets[-1]), n_shards, piece_rows
    )

    @arrow_udf(_ROUTE_TYPE)
    def route_rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_assignments = lru_cache(2)(
            lambda part_id: assign_rows_to_pieces(
                part_id, part_offsets, piece_sizes, seed
            )
        )
        for batch in batches:
            keys, positions = (column.to_numpy() for column in batch)
            piece_ids, row_ids = np.zeros((2, len(keys)), np.int64)
            for key in np.unique(keys).tolist():
                part_id, mask = part_id_by_key[key], keys == key
                piece_ids[mask] = get_assignments(part_id)[positions[mask]]
                row_ids[mask] = part_offsets[part_id] + positions[mask]
            fields = [shards[piece_ids], first_slots[piece_ids], row_ids]
            yield pa.StructArray.from_arrays(fields, ["shard", "first_slot", "origin"])

    routes = route_rows(xxhash64(part), metadata["row_index"] % part_rows)
    routed_df = df.select(struct("*").alias("row"), routes.alias("route")).select(
        "row", "route.*"
    )
    piece_window = Window.partitionBy("shard", "first_slot").orderBy(
        shuffle_key(col("origin"), seed)
    )
    slot = col("first_slot") + row_number().over(piece_window) - 1
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return (
        routed_df.withColumn("slot", slot)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(shuffled: DataFrame, folder: str) -> DataFrame:
    """Write Parquet files partitioned by shard and sorted by slot, then read them back."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return (
        shuffled.sparkSession.read.schema(shuffled.schema)
        .parquet(folder)
        .to(shuffled.schema)
    )


def assign_rows_to_pieces(
    part_id: int, part_offsets: np.ndarray, piece_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return a random piece id for each row of a part, matching the counts in its matrix row."""
    counts = sample_allocation_row(part_id, part_offsets, piece_sizes, seed)
    rng = np.random.default_rng([seed, part_id, part_id + 1])
    return rng.permutation(np.repeat(np.arange(len(counts)), counts))


def sample_allocation_row(
    part_id: int, part_offsets: np.ndarray, capacity: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that a part sends to each piece.

    Repeatedly bisects the parts, using one draw to split piece capacity between the halves. Parts
    on the same path make identical draws, so the matrix rows sum to exactly the available capacity.
    """
    low, high = 0, len(part_offsets) - 1
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = multivariate_hypergeometric(
            capacity, part_offsets[mid] - part_offsets[low], rng
        )
        low, high, capacity = (
            (low, mid, left) if part_id < mid else (mid, high, capacity - left)
        )
    return capacity


def multivariate_hypergeometric(
    category_sizes: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-category counts for ``n_samples`` draws without replacement.

    NumPy's sampler is limited to a population of one billion. Bernoulli sampling gives a uniform
    subset of roughly the right size, and adding or removing items the same way keeps it uniform.
    """
    sampled = np.zeros_like(category_sizes)
    while deficit := int(n_samples - sampled.sum()):
        pool = category_sizes - sampled if deficit > 0 else sampled
        sampled += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sampled


def _plan_pieces(n_rows: int, n_shards: int, piece_rows: int) -> tuple[np.ndarray, ...]:
    """Return the shard, first slot and size of every piece."""
    pieces = [
        (shard, first_slot, min(piece_rows, shard_size - first_slot))
        for shard in range(n_shards)
        for shard_size in [n_rows // n_shards + (shard < n_rows % n_shards)]
        for first_slot in range(0, shard_size, piece_rows)
    ]
    shards, first_slots, sizes = np.array(pieces, np.int64).reshape(-1, 3).T
    return shards.astype(np.int32), first_slots, sizes
