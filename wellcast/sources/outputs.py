"""Versioned outputs that reruns replace atomically and interrupted runs leave intact.

Overwriting a directory deletes the old data before the new data exists. Instead, each write goes
to a new numbered subdirectory and is committed with a completion marker, and readers use the
highest committed version. Expiring old versions is left to the storage retention policy.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellcast.sources import files
from wellcast.sources.tables import quoted

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"
SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class VersionedOutput:
    """A directory containing the successive versions of one output."""

    spark: SparkSession
    path: str

    def versions(self) -> dict[int, str]:
        """Map committed version numbers to their directories, in ascending order."""
        markers = files.matches(self.spark, self.path, f"v[0-9]*-*/{COMPLETION_MARKER}")
        dir_names = sorted(marker.split("/")[-2] for marker in markers)
        return {
            int(name[1:].split("-")[0]): f"{self.path}/{name}" for name in dir_names
        }

    def exists(self) -> bool:
        return bool(self.versions())

    def has_version(self, version: int) -> bool:
        return bool(
            files.matches(
                self.spark, self.path, f"v{version:08d}-*/{COMPLETION_MARKER}"
            )
        )

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(
                f"Nothing has been completely written to {self.path}."
            )
        return versions[max(versions)]

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory and commit it if the ``with`` block succeeds.

        If the block raises, the directory is deleted. If the process dies, it is left uncommitted.
        """
        if version is None:
            version = max(self.versions(), default=0) + 1
        folder = f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        try:
            yield folder
        except BaseException:
            with suppress(Exception):
                files.remove_folder(self.spark, folder)
            raise
        files.write_json(
            self.spark, f"{folder}/{COMPLETION_MARKER}", {"version": version}
        )
        log.info("Wrote %s", folder)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet version and return a DataFrame that reads it back."""
        with self.new_version() as folder:
            write_table(df, folder)
        return _read_table(self.spark, folder)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return _read_table(self.spark, self.current())


def get_or_persist_value(spark: SparkSession, path: str, value: Any) -> Any:
    """Return the JSON value at ``path``, persisting ``value`` if absent so restarts reuse it."""
    store = VersionedOutput(spark, path)
    if not store.exists():
        with store.new_version() as folder:
            files.write_json(spark, f"{folder}/value.json", value)
    return files.read_json(spark, f"{store.current()}/value.json")


def write_table(df: DataFrame, folder: str, folder_per: Sequence[str] = ()) -> None:
    """Write Parquet with a schema sidecar file, so that even an empty table can be read back."""
    df.write.partitionBy(*folder_per).parquet(folder)
    files.write_json(df.sparkSession, f"{folder}/{SCHEMA_FILE}", df.schema.jsonValue())


def _read_table(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType.fromJson(files.read_json(spark, f"{folder}/{SCHEMA_FILE}"))
    return spark.read.schema(schema).parquet(folder).select(*map(quoted, schema.names))
