"""Streaming file sources and exactly-once table sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wellcast.sources import csv, files
from wellcast.sources.outputs import VersionedOutput
from wellcast.sources.tables import Schema, ddl

# Cap the micro-batch size so that a failure while processing a backlog loses little work.
MAX_BATCH_BYTES = 256 * 2**30

# State store defaults, applied unless the session sets its own values.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from a Parquet file, or from existing and new files in a directory."""
    # Spark treats a plain path as a directory, but a glob pattern can also match a single file.
    pattern = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    return _build_stream_reader(spark, ddl(schema), files_per_batch).parquet(pattern)


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from existing and new text files in a directory, in ``as_lines`` format."""
    reader = _build_stream_reader(
        spark, csv.get_text_schema(spark, folder), files_per_batch
    )
    return csv.as_lines(reader.text(folder, lineSep="\n"))


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and a callable that reads its current output.

    The checkpoint is stored in the output directory, so a job with the same output resumes from it.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``1 minute``), or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", f"{self.output}/checkpoint")
        # A query copies the session settings on start, so the defaults can be unset afterwards.
        unset_keys = [
            name for name in STATE_SETTINGS if self.spark.conf.get(name, None) is None
        ]
        try:
            for name in unset_keys:
                self.spark.conf.set(name, STATE_SETTINGS[name])
            return writer.trigger(**trigger).start()
        finally:
            for name in unset_keys:
                self.spark.conf.unset(name)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the result."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def append_to_table(df: DataFrame, output_dir: str, *partition_cols: str) -> StreamJob:
    """Append a stream to the Parquet table ``<output_dir>/table``."""
    spark = df.sparkSession
    table_dir = f"{output_dir}/table"
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_cols)
        .option("path", table_dir)
    )
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: spark.read.schema(df.schema).parquet(table_dir),
    )


def append_transformed_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: StructType,
    output_dir: str,
    partition_col: str,
) -> StreamJob:
    """Transform and append each micro-batch, for operations that streaming does not support.

    Each batch is written as a version of ``<output_dir>/batches``, partitioned by ``part`` (a copy
    of ``partition_col``). The table is the union of all committed versions. Replayed batches are
    skipped, so writes are idempotent.
    """
    spark = df.sparkSession
    batch_store = VersionedOutput(df.sparkSession, f"{output_dir}/batches")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_store.has_version(batch_id):
            transformed_df = transform(batch_df).withColumn("part", col(partition_col))
            with batch_store.new_version(batch_id) as version_dir:
                transformed_df.write.partitionBy("part").parquet(version_dir)

    def read_output() -> DataFrame:
        version_dirs = batch_store.versions().values()
        return spark.read.schema(schema).parquet(
            *version_dirs, recursiveFileLookup=True
        )

    return StreamJob(
        spark, df.writeStream.foreachBatch(write_batch), output_dir, read_output
    )


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    # By default Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
