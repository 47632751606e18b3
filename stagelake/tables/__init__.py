"""Parquet tables backed by a statement log, with support for loading, updates, aggregation and recovery."""
