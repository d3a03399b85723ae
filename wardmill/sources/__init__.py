"""Readers and writers for Parquet, TSV files, databases and stored tables."""
