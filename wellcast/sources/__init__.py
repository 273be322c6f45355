"""Readers and writers for Parquet tables, strict CSV and atomically replaced outputs."""
