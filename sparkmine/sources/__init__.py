"""Readers and writers: parquet tables, raw text formats and report files."""
