"""Readers and writers: parquet tables, text lists, result files, queue and store snapshots."""
