"""Readers and writers for the input tables, the landing directory, and CSV, JSON, Parquet, ORC and text files."""
