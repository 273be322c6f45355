"""Export wide tables with one named column per feature, for tools that do not support arrays."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, when

from wellcast import waterpoints as wp
from wellcast.operators.encoding import Vocabulary
from wellcast.operators.reshape import stack
from wellcast.session import changed_settings, run_concurrently
from wellcast.sources.outputs import VersionedOutput
from wellcast.sources.tables import quoted


def export_features(
    tables: Mapping[str, DataFrame], vocabulary: Vocabulary, output: str
) -> DataFrame:
    """Write the same feature columns for each named table, plus a ``listing`` of exported rows.

    Indicator names may differ only in case, so read the tables with ``spark.sql.caseSensitive``.
    Returns the listing, which names the indicator columns that are set in each row.
    """
    spark = next(iter(tables.values())).sparkSession
    base_cols = {"row_no": col("row_no"), "id": col("id"), **wp.FEATURES.unscaled()}
    columns = [expr.alias(name) for name, expr in base_cols.items()]
    columns += vocabulary.named_indicators(taken=base_cols)

    def export_table(table_name: str) -> DataFrame:
        exported_df = VersionedOutput(spark, f"{output}/{table_name}").write(
            tables[table_name].select(columns)
        )
        indicators = exported_df.columns[len(base_cols) :]
        active_names = array(
            *[when(col(quoted(name)) == 1, name) for name in indicators]
        )
        return exported_df.select(
            lit(table_name).alias("table_name"),
            "row_no",
            "id",
            "date_ns",
            "lifetime",
            lit(len(indicators)).alias("n_indicators"),
            array_compact(active_names.cast("array<string>")).alias("set_columns"),
        )

    with changed_settings(spark, {"spark.sql.caseSensitive": "true"}):
        listings = run_concurrently(
            spark, [partial(export_table, name) for name in tables]
        )
        return VersionedOutput(spark, f"{output}/listing").write(stack(listings))
