"""Readers and writers for Parquet, CSV, JDBC, caches and stored tables."""
