"""Retry-safe writers for CSV datasets, the spread lakes and Parquet tables."""
