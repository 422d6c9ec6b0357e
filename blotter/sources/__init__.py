"""Readers and writers: Parquet tables, raw extract text lines, the numeric training file."""
