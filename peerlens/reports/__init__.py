"""Datasets for each page of the report."""
