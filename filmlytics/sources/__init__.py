"""Readers and writers: Parquet tables, CSV exports, JSON request bodies, stored tables."""
