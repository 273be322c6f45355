"""Streaming aggregates maintained incrementally in a persisted table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from wellcast.session import cached, create_small_dataframe
from wellcast.sources import files
from wellcast.sources.outputs import VersionedOutput, write_table
from wellcast.streaming.runner import StreamJob

Transform = Callable[[DataFrame], DataFrame]

# Duplicates of a row within a micro-batch are spread across at most this many tasks.
N_SALT_BUCKETS = 256


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Only the state store determines which rows are new. A single-stage deduplication would shuffle
    all duplicates of a row to one task, so a first stage salts by partition ID to reduce skew.
    """
    salted_df = stream_df.withColumn("_lane", spark_partition_id() % N_SALT_BUCKETS)
    return salted_df.dropDuplicates().drop("_lane").dropDuplicates()


@dataclass(frozen=True)
class IncrementalTable:
    """A table with one row per key that merges each micro-batch's changes exactly once.

    ``merge`` must reduce rows of the table's schema to one per key, however they are batched.
    Rewriting a large table for every batch would cost more than the batch itself, so up to
    ``max_pending`` batches are buffered in ``changes`` and merged on read before being compacted
    into a new version of ``table``. The previous version is retained for in-flight readers;
    older directories are deleted only if this instance wrote them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Transform
    max_pending: int = 0
    _written: dict[int, str] = field(default_factory=dict, init=False)

    @property
    def _table(self) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.path}/table")

    @property
    def _changes(self) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.path}/changes")

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        paths = self._parts()
        if batch_id in paths:
            # Batch replayed after a restart: already written, but it must run to rebuild state.
            changes_df.write.format("noop").mode("append").save()
        elif batch_id < max(paths, default=0):
            raise RuntimeError(f"{self.path} is ahead of the stream's checkpoint.")
        elif not paths:
            self._write(self._table, changes_df, batch_id)
        elif len(paths) <= self.max_pending:
            self._write(self._changes, changes_df, batch_id)
        else:
            self._write(
                self._table,
                self.merge(changes_df.unionByName(self._rows(paths))),
                batch_id,
            )
            for stale_batch_id in [
                batch for batch in self._written if batch < min(paths)
            ]:
                files.remove_folder(self.spark, self._written.pop(stale_batch_id))

    def read(self) -> DataFrame:
        paths = self._parts()
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        return self.merge(self._rows(paths)) if len(paths) > 1 else self._rows(paths)

    def _write(self, output: VersionedOutput, df: DataFrame, batch_id: int) -> None:
        with output.new_version(batch_id) as version_path:
            write_table(df, version_path)
        self._written[batch_id] = version_path

    def _parts(self) -> dict[int, str]:
        """Return the paths of the latest table version and later changes, keyed by batch ID."""
        changes = self._changes.versions()
        versions = self._table.versions()
        latest = max(versions, default=0)
        return {
            batch: path
            for batch, path in {**changes, **versions}.items()
            if batch >= latest
        }

    def _rows(self, paths: dict[int, str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths.values())


def maintain_incremental_table(
    stream_df: DataFrame,
    aggregate: Transform,
    merge: Transform,
    output_path: str,
    max_pending: int = 0,
) -> StreamJob:
    """Build a job that aggregates each micro-batch by key and merges the result into a table."""
    spark = stream_df.sparkSession
    schema = aggregate(
        create_small_dataframe(spark, [], stream_df.schema.toDDL())
    ).schema
    table = IncrementalTable(spark, output_path, schema, merge, max_pending)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.add(aggregate(batch_df), batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(spark, writer, output_path, table.read)
