"""Parquet tables for the corpus and predictions: creation, loading, maintenance and reporting."""
