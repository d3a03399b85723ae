"""Ingestion of upstream tables and files into raw Parquet tables."""
