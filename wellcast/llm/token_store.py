"""Store a corpus as a single token ID stream in grammar-compressed, random-access shards."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wellcast.functions.values import constant_array
from wellcast.llm.arrays import (
    rows_to_batches,
    lengths_to_offsets,
    release_unused_memory,
    batches_to_rows,
    iter_text_slices,
)
from wellcast.llm.storage import (
    create_file,
    unique_file_name,
    open_file,
    materialize,
    workspace,
)
from wellcast.llm.token_files import ShardReader, serialize_shard
from wellcast.llm.tokenizing import SharedTokenizer
from wellcast.session import shuffle_partitions
from wellcast.sources import files

_WRITTEN = "file string, task int, start long, n_tokens long, n_docs long, n_bytes long"

# Schema for the part of a token range stored in the shard starting at offset ``first``.
_PIECE = pa.schema(
    {"start": pa.int64(), "stop": pa.int64(), "first": pa.int64(), "ids": pa.binary()}
)

# Token ranges are joined to shards on buckets of about a million tokens, roughly one shard each.
_CELL_BITS = 20


@dataclass(frozen=True)
class TokenStore:
    """A folder with shard files under ``shards`` and their metadata table under ``manifest``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        folder: str,
        tokenizer_path: str,
        eos_token_id: int,
        sort: bool = True,
        shard_bytes: int = 2**22,
    ) -> TokenStore:
        """Tokenize each document in full, append ``eos_token_id``, and write to a new folder.

        Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by text hash.
        With ``sort=False``, input order is preserved and there is no shuffle. Null or empty text
        produces only the EOS token, duplicate rows are kept, and empty input produces an empty
        store. Each shard holds complete documents totalling about ``shard_bytes`` of text.
        """
        spark = docs_df.sparkSession
        uri = files.qualify_path(spark, f"{folder}/shards")
        tokenizer = SharedTokenizer(spark, tokenizer_path)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
            start = 0
            for shard in _group_batches_into_shards(batches, shard_bytes):
                ids, offsets = release_unused_memory(
                    tokenizer.encode(shard["text"].combine_chunks())
                )
                ids = np.insert(ids, offsets[1:], eos_token_id)
                content = serialize_shard(
                    shard["doc_id"].combine_chunks(), np.diff(offsets) + 1, ids
                )
                file_name = f"{unique_file_name()}.repair"
                with create_file(f"{uri}/{file_name}") as out:
                    out.write(release_unused_memory(content))
                sizes = {
                    "n_tokens": [len(ids)],
                    "n_docs": [len(shard)],
                    "n_bytes": [len(content)],
                }
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "task": [partition_id],
                        "start": [start],
                        **sizes,
                    }
                )
                start += len(ids)

        texts_df = docs_df.select(
            col("doc_id").cast("long"), col("text").cast("string")
        )
        if sort:
            texts_df = texts_df.orderBy("doc_id", xxhash64("text"))
        with workspace(spark, "token-store") as materialize_temp:
            shards_df = materialize_temp(texts_df.mapInArrow(write_shards, _WRITTEN))
            # Offsets restart at 0 in each partition. Collect one total per partition to make them global.
            token_counts = dict(shards_df.groupBy("task").sum("n_tokens").collect())
            partition_offsets = lengths_to_offsets(
                [token_counts.get(i, 0) for i in range(max(token_counts, default=0))]
            )
            start = (
                col("start")
                + constant_array(partition_offsets.tolist(), "bigint")[col("task")]
            )
            materialize(
                shards_df.withColumn("start", start).drop("task"), f"{folder}/manifest"
            )
        return cls(spark, folder)

    @property
    def manifest(self) -> DataFrame:
        """One row per shard: ``file``, ``start`` offset, ``n_tokens``, ``n_docs``, ``n_bytes``."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset in the stream, and token ``ids``.

        Token IDs are packed as little-endian unsigned 32-bit integers and include the EOS token.
        """
        uri = files.qualify_path(self.spark, f"{self.folder}/shards")

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_name, start in batches_to_rows(batches):
                with open_file(f"{uri}/{file_name}") as source:
                    shard = ShardReader(source)
                    ids = shard.tokens(0, shard.offsets[-1]).astype("<u4", copy=False)
                packed_ids = [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(ids, shard.offsets[1:-1])
                ]
                starts = start + shard.offsets[:-1]
                yield pa.record_batch(
                    {"doc_id": shard.doc_ids, "start": starts, "ids": packed_ids}
                )

        shards_df = self.manifest.select("file", "start").repartition(
            shuffle_partitions(self.spark)
        )
        return shards_df.mapInArrow(read_shards, "doc_id long, start long, ids binary")

    def stretches(self, ranges_df: DataFrame) -> DataFrame:
        """Return the packed token ``ids`` for each distinct ``[start, stop)`` range.

        Tasks decode only the requested ranges, such as training sequences, which may span
        documents and shards. Ranges with a null bound or no tokens are dropped.
        """
        uri = files.qualify_path(self.spark, f"{self.folder}/shards")

        def read_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for (file_name, shard_start), shard_ranges in groupby(
                batches_to_rows(batches), itemgetter(0, 1)
            ):
                with open_file(f"{uri}/{file_name}") as source:
                    shard = ShardReader(source)
                    for *_, start, stop in shard_ranges:
                        ids = shard.tokens(start - shard_start, stop - shard_start)
                        yield start, stop, shard_start, ids.astype(
                            "<u4", copy=False
                        ).tobytes()

        shard_end = col("start") + col("n_tokens")
        shards_df = self.manifest.select(
            "file", col("start").alias("first"), shard_end.alias("end")
        )
        total_tokens = shards_df.agg(F.max("end")).first()[0] or 0
        clamped_start = greatest("start", lit(0))
        clamped_stop = least("stop", lit(total_tokens))
        overlap_start = greatest("start", "first")
        sorted_slices = sort_array(collect_list(struct("first", "ids")))["ids"]
        return (
            ranges_df.select(col("start").cast("long"), col("stop").cast("long"))
            .dropna()
            .filter(clamped_start < clamped_stop)
            .distinct()
            .withColumn("cell", _explode_range_buckets(clamped_start, clamped_stop))
            .join(
                shards_df.withColumn(
                    "cell", _explode_range_buckets(col("first"), col("end"))
                ),
                "cell",
            )
            .filter(overlap_start < least("stop", "end"))
            # Deduplicate range-shard pairs by keeping only the bucket where their overlap starts.
            .filter(shiftright(overlap_start, _CELL_BITS) == col("cell"))
            .select("file", "first", "start", "stop")
            .repartitionByRange(
                shuffle_partitions(self.spark), "first", "start", "stop"
            )
            .sortWithinPartitions("first", "start")
            .mapInArrow(
                lambda batches: rows_to_batches(read_slices(batches), _PIECE),
                from_arrow_schema(_PIECE),
            )
            .groupBy("start", "stop")
            .agg(
                aggregate(sorted_slices, lit(b""), lambda acc, x: concat(acc, x)).alias(
                    "ids"
                )
            )
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read one token range, such as a training sequence, without decoding adjacent tokens."""
        uri = files.qualify_path(self.spark, f"{self.folder}/shards")
        overlaps_range = (col("start") < stop) & (
            col("start") + col("n_tokens") > start
        )
        parts = [np.zeros(0, np.uint32)]
        for shard_start, file_name in sorted(
            self.manifest.filter(overlaps_range).select("start", "file").collect()
        ):
            with open_file(f"{uri}/{file_name}") as source:
                parts.append(
                    ShardReader(source).tokens(start - shard_start, stop - shard_start)
                )
        return np.concatenate(parts)


def _explode_range_buckets(start: Column, stop: Column) -> Column:
    first_bucket, last_bucket = (
        shiftright(offset, _CELL_BITS) for offset in (start, stop - 1)
    )
    return explode(sequence(first_bucket, last_bucket))


def _group_batches_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    pending, n_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max(shard_bytes // 8, 1)):
            pending.append(batch[row_slice])
            n_bytes += pending[-1]["text"].nbytes
            if n_bytes >= shard_bytes:
                yield pa.Table.from_batches(pending)
                pending, n_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
