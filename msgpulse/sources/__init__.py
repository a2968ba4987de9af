"""Readers and writers: Parquet export tables, CSV exports, stored tables, JSON."""
