"""Readers and writers: parquet tables, CSV, JDBC, stored extracts."""
