"""Readers and writers for Parquet tables, line-based text formats and persisted state."""
