"""Readers and writers for Parquet directories, catalog tables, CSV files and databases."""
