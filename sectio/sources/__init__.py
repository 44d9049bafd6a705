"""Readers and writers: raw dumps, saved text formats, Parquet tables."""
