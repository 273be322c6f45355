"""Parquet table access and schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Maps column names to SQL types, in column order.
Schema = Mapping[str, str]


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def quoted(name: str) -> str:
    """Quote a column name so Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(folder, name))


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df`` if it has all ``columns``, or raise ``SchemaError`` listing those missing."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"The {dataset_name} lack the columns {', '.join(missing)}.")
    return df


def require_schema(df: DataFrame, schema: Schema, dataset_name: str) -> DataFrame:
    """Validate column names and types against ``schema``, then select those columns."""
    actual_types = dict(require_columns(df, schema, dataset_name).dtypes)
    mismatches = [
        f"{name} is {actual_types[name]} instead of {data_type}"
        for name, data_type in schema.items()
        if actual_types[name] != data_type
    ]
    if mismatches:
        raise SchemaError(f"In the {dataset_name}, {' and '.join(mismatches)}.")
    return df.select(*schema)
