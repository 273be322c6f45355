"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables as ``<name>.parquet``. Queries that write output use a new directory
under ``spark.checkpoint.dir``; to choose the path, call the underlying job. Where a query can be
expressed in SQL, the sibling ``*_sql`` module provides the DuckDB equivalent, and the tests compare
the results.
"""
