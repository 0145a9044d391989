"""Readers and writers: Parquet tables, headed CSV, JSON dictionaries."""
