"""Resolve CSV columns by name using each file's header.

A large file is split across tasks, and only the first task sees the header. A separate pass
therefore extracts the headers, and lines from files that deviate from the schema are joined with
their file's column mapping (its *layout*).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    col,
    desc,
    lower,
    min_by,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
)

from wellcast.functions.values import constant_array
from wellcast.operators.joins import join_summary
from wellcast.session import materialize
from wellcast.sources import csv


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return the logical ``file_name`` and its ``header`` for each file or part file ``path``."""
    first_block_df = lines.filter("position.block = 0 AND line_text != ''")
    first_lines_df = first_block_df.groupBy("position.path", "file_name").agg(
        min_by("line_text", "position.line").alias("header")
    )
    file_window = Window.partitionBy(regexp_replace("path", "[^/]*$", ""), "file_name")
    return first_lines_df.withColumn(
        "header", min_by("header", "path").over(file_window)
    )


def read_by_header(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Read a file, directory or glob and apply ``match_headers``."""
    return match_headers(csv.read_lines(spark, path), columns)


def match_headers(
    lines: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return lines that ``parse_lines`` resolves by header name, and files with missing columns.

    Columns may appear in any order, extra columns are ignored, and duplicate names resolve to the
    first occurrence. The second DataFrame has ``file_name`` and ``missing_columns``. If a file's
    first line matches fewer than half of ``columns`` (ignoring case and surrounding spaces), the
    file is treated as headerless and read by position.
    """
    expected = constant_array(columns, "string")
    actual = col("own")
    normalized = [
        transform(names, lambda name: lower(trim(name))) for names in (expected, actual)
    ]
    layouts_df = materialize(
        extract_headers(lines)
        .filter(col("header") != ",".join(columns))
        .withColumn("own", csv.split_line(col("header")))
        .filter(2 * size(array_intersect(*normalized)) >= len(columns))
        .select(
            "path",
            "file_name",
            struct(
                "header",
                size(actual).alias("n_fields"),
                transform(
                    expected, lambda name: array_position(actual, name) - 1
                ).alias("places"),
                array_except(expected, actual).alias("missing_columns"),
            ).alias("layout"),
        )
    )
    if not layouts_df.isEmpty():
        lines_with_path = lines.withColumn("path", col("position.path"))
        lines = join_summary(
            lines_with_path, layouts_df.drop("file_name"), ["path"]
        ).drop("path")
    missing_columns_df = layouts_df.select("file_name", "layout.missing_columns")
    return lines, missing_columns_df.filter(size("missing_columns") > 0).distinct()


def infer_schema(
    spark: SparkSession,
    path: str,
    dates: Sequence[str] = (),
    empty_type: str = "string",
) -> dict[str, str]:
    """Infer a schema from the most common header, using the narrowest types that fit all files."""
    headers_df = extract_headers(csv.read_lines(spark, path))
    header_counts_df = (
        headers_df.groupBy("header").count().orderBy(desc("count"), "header")
    )
    most_common = (
        header_counts_df.limit(1).select(csv.split_line(col("header"))).first()
    )
    if not (columns := list(dict.fromkeys(most_common and most_common[0] or ()))):
        return {}
    inferred = csv.infer_types(
        read_by_header(spark, path, columns)[0], columns, dates
    ).collect()
    types = {row.column_name: row.inferred_type for row in inferred if row.n_filled}
    return {name: types.get(name, empty_type) for name in columns}
