"""Readers and writers for input tables, feed payloads, file exports and keyed Parquet tables."""
