"""Readers and writers for CSV, JSON, Parquet, catalog tables and crash-safe stored tables."""
