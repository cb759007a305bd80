"""Readers and writers: Parquet tables, headered CSV, table stores and SQL."""
