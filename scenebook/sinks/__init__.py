"""Parquet sinks with atomic, idempotent writes."""
