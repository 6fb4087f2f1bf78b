"""Readers and writers for Parquet tables, positional CSV files and archive replay."""
