"""Helpers for reading and writing tables and files in storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from wellcast.session import changed_settings, new_scratch_path
from wellcast.sources import files

# Computes a DataFrame once, writes it to shared storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back.

    This truncates the lineage, so upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_scratch(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame at a unique path in the session's shared scratch directory."""
    return materialize(df, new_scratch_path(df.sparkSession, name))


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[Materializer]:
    """Yield a materializer that writes to a temporary directory, which is deleted on exit."""
    folder = new_scratch_path(spark, name)
    table_ids = count()
    try:
        yield lambda df: materialize(df, f"{folder}/{next(table_ids)}")
    finally:
        files.remove_folder(spark, folder)


def unique_file_name() -> str:
    """Return a file name that is unique across tasks and task attempts.

    Tasks record completed files in a manifest table, and readers open only the files listed there.
    Orphaned files from failed or duplicate attempts are therefore never read.
    """
    return uuid.uuid4().hex


def create_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
