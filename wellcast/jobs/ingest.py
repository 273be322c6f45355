"""Ingest uploaded CSV files into typed tables and report on their data quality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from wellcast import waterpoints as wp
from wellcast.operators.quality import quality_report
from wellcast.operators.reshape import stack
from wellcast.session import run_concurrently
from wellcast.sources import csv, headers
from wellcast.sources.outputs import VersionedOutput, write_table
from wellcast.sources.tables import Schema


@dataclass(frozen=True)
class IngestResult:
    """Parsed upload lines, with a ``table`` column that routes each to records or quarantine.

    Partitioning the output by that column writes both tables in one pass and one commit.
    """

    lines: DataFrame

    @classmethod
    def sort(cls, lines: DataFrame, schema: Schema) -> IngestResult:
        is_valid = col("reason").isNull()
        routing_columns = {
            "table": when(is_valid, "records").otherwise("quarantine"),
            "record": when(is_valid, col("record")),
            "line_text": when(~is_valid, col("line_text")),
        }
        parsed = csv.parse_lines(lines, schema, "id").withColumns(routing_columns)
        return cls(parsed.select("*", "record.*").drop("record"))

    @property
    def records(self) -> DataFrame:
        """All valid records, including duplicates, as typed columns with source metadata."""
        valid_lines = self.lines.filter(col("table") == "records")
        return valid_lines.drop("table", "line_text", "reason", "column_name")

    @property
    def bad_lines(self) -> DataFrame:
        return csv.bad_lines(self.lines.filter(col("table") == "quarantine"))


def write_upload(lines: DataFrame, schema: Schema, output: str) -> IngestResult:
    """Write CSV lines to the records and quarantine tables, replacing the previous version."""
    target = VersionedOutput(lines.sparkSession, output)
    with target.new_version() as version_dir:
        write_table(
            IngestResult.sort(lines, schema).lines, version_dir, folder_per=["table"]
        )
    return IngestResult(target.read())


def load_upload(
    spark: SparkSession, path: str, schema: Schema, output: str
) -> IngestResult:
    """Load the CSV files at ``path``, replacing the previous load at ``output``.

    Columns are matched by header name. A file with a missing column is quarantined in full and
    listed in ``<output>/rejected_files``. Records get a unique ``row_no``, and a ``position`` that
    sorts them in input order.
    """
    lines, rejected_files = headers.read_by_header(spark, path, list(schema))
    VersionedOutput(spark, f"{output}/rejected_files").write(rejected_files)
    return write_upload(
        lines.withColumn("row_no", col("position.line")), schema, output
    )


def load_inferred(
    spark: SparkSession, path: str, output: str, dates: Sequence[str] = ()
) -> DataFrame | None:
    """Load CSV files into one table, inferring the schema from the header and values.

    Only columns in ``dates`` can be inferred as dates, and empty columns default to double. Every
    well-formed line is loaded. Return ``None`` without writing if no file has a header.
    """
    if not (schema := headers.infer_schema(spark, path, dates, empty_type="double")):
        return None
    lines, _ = headers.read_by_header(spark, path, list(schema))
    return VersionedOutput(spark, output).write(
        csv.select_valid_records(csv.parse_lines(lines, schema))
    )


def build_validation_report(uploads: Mapping[str, IngestResult]) -> DataFrame:
    """Count valid records, quarantined lines, duplicates and invalid coordinates per upload."""

    def validate_upload(name: str, upload: IngestResult) -> DataFrame:
        error_conditions = {"n_invalid_coordinates": ~wp.in_country()}
        unique_keys = {"n_duplicate_ids": ["id"], "n_duplicate_locations": wp.LOCATION}
        return quality_report(
            upload.records, [], error_conditions, unique_keys, "row_no"
        ).select(
            lit(name).alias("table_name"),
            col("n_rows").alias("n_records"),
            upload.bad_lines.agg(count("*")).scalar().alias("n_bad_lines"),
            "n_duplicate_ids",
            "n_invalid_coordinates",
            "n_duplicate_locations",
        )

    return stack(validate_upload(name, upload) for name, upload in uploads.items())


def load_and_validate(
    spark: SparkSession, paths: Mapping[str, str], output: str
) -> DataFrame:
    """Load each named upload to ``<output>/<name>`` and write a combined validation report.

    The checks are report-only and do not drop records.
    """
    load_tasks = [
        partial(load_upload, spark, path, wp.RECORD, f"{output}/{name}")
        for name, path in paths.items()
    ]
    uploads = dict(zip(paths, run_concurrently(spark, load_tasks)))
    return VersionedOutput(spark, f"{output}/validation").write(
        build_validation_report(uploads)
    )
