"""Ingestion of landed CSV files into the raw table: validation, loading and the file manifest."""
