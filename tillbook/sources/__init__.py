"""Readers for exports (Parquet, CSV files, uploaded CSV text) and related input tables."""
