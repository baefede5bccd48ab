"""Readers and writers: Parquet tables, raw extract CSV lines, delimited files, JSON documents."""
