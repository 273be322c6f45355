"""Strict CSV parsing: each line is skipped, parsed into a typed record, or rejected with a reason.

Spark's built-in reader tolerates malformed quoting, supports only one null token and parses ``+5``
or ``1d`` as numbers. This module reads lines as text, which keeps files splittable across tasks,
tokenizes them with ``from_csv`` and validates the fields with column expressions. The same code
handles files, tables of lines and streams. Multiline records are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    url_decode,
    when,
)

from wellcast.functions.values import constant_array, case_when, let
from wellcast.session import changed_settings
from wellcast.sources import files
from wellcast.sources.tables import Schema, ddl

# Tokens parsed as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

# Accepted format for each data type, narrowest type first.
VALUE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Quotes are escaped by doubling them; backslashes are literal.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader strips one LF or CRLF, so writing CRLF lets any line round-trip unchanged.
_LINE_END = "\r\n"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Session settings are shared across threads, so overrides of the setting above need a lock.
_LISTING_LOCK = Lock()


def get_text_schema(spark: SparkSession, path: str) -> str:
    """Return the read schema that :func:`as_lines` expects for the files at ``path``."""
    is_partitioned = files.glob_exists(spark, f"{path}/file_name=*")
    return "value string, file_name string" if is_partitioned else "value string"


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``line_text`` and block ``position`` from batch or streaming text.

    A ``file_name=<name>`` partition directory is treated as one logical file with that name.
    """
    if "file_name" in text_df.columns:
        file_name = coalesce("file_name", lit(""))
    else:
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    line = col("value")
    line_text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    path = col("_metadata.file_path")
    block = col("_metadata.file_block_start")
    position = struct(path.alias("path"), block.alias("block")).alias("position")
    return text_df.select(
        file_name.alias("file_name"), line_text.alias("line_text"), position
    )


def add_line_positions(lines: DataFrame) -> DataFrame:
    """Add a unique ``line`` id, increasing per block, to ``position``. Call before any shuffle."""
    line_id = monotonically_increasing_id().alias("line")
    return lines.withColumn(
        "position", struct("position.path", "position.block", line_id)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory or glob, with a ``position`` that sorts in read order.

    Read order is by path, then by offset within the file.
    """
    reader = spark.read.schema(get_text_schema(spark, path))
    with _limit_listing_parallelism(spark):
        text_df = reader.text(path, lineSep="\n")
    return add_line_positions(as_lines(text_df))


def write_lines_to_files(lines: DataFrame, path: str) -> str:
    """Write lines as text partitioned by ``file_name``, so no file is limited to a single task."""
    sorted_df = lines.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line_text"
    )
    sorted_df.write.partitionBy("file_name").text(path, lineSep=_LINE_END)
    return path


def write_in_order(lines: DataFrame, path: str) -> str:
    """Write lines to text files so that they are read back in ``line_no`` order."""
    lines.orderBy("line_no").select("line_text").write.text(path, lineSep=_LINE_END)
    return path


def split_raw_fields(line: Column) -> Column:
    """Split a line into any number of fields, keeping quotes. Malformed quoting yields null."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields)


def split_line(line: Column) -> Column:
    """Split a line with :func:`split_raw_fields` and unquote each field."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(split_raw_fields(line), unquote)


def parse_value(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is invalid for that type."""
    if data_type == "string":
        return field
    value = when(
        field.rlike(rf"\A{VALUE_PATTERNS[data_type]}\z"), field.try_cast(data_type)
    )
    if data_type == "double":
        return let(value, lambda number: when(F.abs(number) < float("inf"), number))
    return value


def parse_lines(lines: DataFrame, schema: Schema, key: str | None = None) -> DataFrame:
    """Parse and validate ``line_text``, adding a typed ``record``, ``reason`` and ``column_name``.

    Empty lines and headers are dropped. The reason is null for a valid line; otherwise it is the
    first of ``shape`` (malformed quoting or wrong field count), ``missing_id`` (null ``key``) and
    ``bad_value`` (a field that is invalid for its type; the leftmost one is reported).

    Lines with a ``layout`` from :mod:`wellcast.sources.headers` are parsed using that column
    mapping. If the layout lacks a column, their reason is ``missing_column``.
    """
    columns = list(schema)

    def parse_record(fields: Column) -> Column:
        values = [
            parse_value(fields[i], schema[name]).alias(name)
            for i, name in enumerate(columns)
        ]
        return let(struct(*values), lambda record: validate_record(fields, record))

    def validate_record(fields: Column, record: Column) -> Column:
        is_key_missing = fields[columns.index(key)].isNull() if key else lit(False)
        checks = [(fields.isNull(), "shape", None), (is_key_missing, "missing_id", key)]
        if "layout" in lines.columns:
            missing_column = get("layout.missing_columns", 0)
            checks.insert(
                0, (missing_column.isNotNull(), "missing_column", missing_column)
            )
        checks += [
            (record[name].isNull() & fields[i].isNotNull(), "bad_value", name)
            for i, name in enumerate(columns)
            if schema[name] != "string"
        ]
        error = case_when(
            (failed, array(*map(lit, details))) for failed, *details in checks
        )
        return struct(record.alias("record"), error.alias("_fault"))

    # Catalyst would inline a projected expression into every downstream filter that uses it. It
    # does not inline generator output, so each line is split and cast only once.
    parsed_cols = inline(array(let(_parse_fields(lines, columns), parse_record)))
    parsed_df = (
        _drop_blank_and_header_lines(lines, columns)
        .select("*", parsed_cols)
        .drop("layout")
    )
    error = col("_fault")
    return parsed_df.withColumns({"reason": error[0], "column_name": error[1]}).drop(
        "_fault"
    )


def select_valid_records(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` followed by the typed columns of the valid lines."""
    return parsed_df.filter(col("reason").isNull()).select(*extra_cols, "record.*")


def bad_lines(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        *extra_cols, "file_name", "line_text", "reason", "column_name"
    )


def infer_types(
    lines: DataFrame,
    columns: Sequence[str],
    dates: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_filled`` and the narrowest compatible ``inferred_type`` per group and column.

    All well-formed lines are used. Only columns in ``dates`` can be inferred as dates, and an
    all-null column is reported as ``empty``.
    """
    field = col("field")
    column_name = constant_array(columns, "string")[col("column_no")]
    # Numbers and dates start with a minus sign or a digit, both of which sort before ":".
    fast_path_cases = [(field.isNull(), None), (field >= ":", "string")]
    type_cases = [
        (parse_value(field, dtype).isNotNull(), dtype) for dtype in VALUE_PATTERNS
    ]
    narrowest_type = case_when([*fast_path_cases, *type_cases], "string")
    fields_df = _drop_blank_and_header_lines(lines, columns).select(
        *by, posexplode_outer(_parse_fields(lines, columns)).alias("column_no", "field")
    )
    types_df = fields_df.dropna(subset=["column_no"]).select(
        *by, "column_no", narrowest_type.alias("kind")
    )

    def all_types_in(*types: str) -> Column:
        return bool_and(col("kind").isin(*types))

    inference_rules = [
        (count("kind") == 0, "empty"),
        (all_types_in("bigint"), "bigint"),
        (all_types_in("bigint", "double"), "double"),
        (all_types_in("date") & column_name.isin(*dates), "date"),
    ]
    summary_df = types_df.groupBy(*by, "column_no").agg(
        column_name.alias("column_name"),
        count("kind").alias("n_filled"),
        case_when(inference_rules, "string").alias("inferred_type"),
    )
    return summary_df.drop("column_no")


def read_csv(
    spark: SparkSession, path: str, schema: Schema, key: str | None = None
) -> DataFrame:
    """Read valid records and their ``file_name`` from files whose columns are in schema order."""
    return select_valid_records(
        parse_lines(read_lines(spark, path), schema, key), "file_name"
    )


def write_csv(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write CSV with headers to a new directory, optionally partitioned by ``partition_cols``.

    Part files are written in parallel. ``single_file`` produces one file per directory for
    consumers that require it; a single task writes each file, so avoid it for large outputs.
    """
    if single_file:
        df = df.repartition(*partition_cols) if partition_cols else df.repartition(1)
    df.write.partitionBy(*partition_cols).options(header=True, **DIALECT).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any malformed line."""
    return spark.read.options(header=True, mode="FAILFAST", **DIALECT).csv(
        path, ddl(schema)
    )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism at one task per core.

    By default Spark launches one task per directory, and the application has to track them all.
    """
    with _LISTING_LOCK:
        n_tasks = min(
            int(spark.conf.get(_LISTING_PARALLELISM_SETTING)),
            spark.sparkContext.defaultParallelism,
        )
        with changed_settings(spark, {_LISTING_PARALLELISM_SETTING: str(n_tasks)}):
            yield


def _drop_blank_and_header_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    header = lit(",".join(columns))
    if "layout" in lines.columns:
        header = coalesce("layout.header", header)
    return lines.filter(~col("line_text").isin("", header))


def _parse_fields(lines: DataFrame, columns: Sequence[str]) -> Column:
    """Return a line's unquoted fields with null tokens set to null, or null if it is malformed."""
    line = col("line_text")
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(columns) - 1}}}+\z"
    )
    parsed = from_csv(line, ddl(dict.fromkeys(columns, "string")), DIALECT)
    values = when(
        is_well_formed,
        let(parsed, lambda fields: array(*[fields[name] for name in columns])),
    )

    def reorder_by_layout(fields: Column) -> Column:
        reordered = transform(
            "layout.places", lambda index: get(fields, index.cast("int"))
        )
        return when(size(fields) == col("layout.n_fields"), reordered)

    if "layout" in lines.columns:
        values = when(col("layout").isNull(), values).otherwise(
            let(split_line(line), reorder_by_layout)
        )
    return transform(values, lambda value: when(~value.isin(*NULL_TOKENS), value))
