"""Readers and writers: the source tables, CSV and Parquet files, and the loader
that picks the first available pricing input."""
