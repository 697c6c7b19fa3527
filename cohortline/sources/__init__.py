"""Readers and writers for input files, CSV exports, Parquet tables and databases."""
