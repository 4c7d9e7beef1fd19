"""Readers and writers: Parquet folders, CSV files and catalog tables."""
