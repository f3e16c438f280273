"""Readers that turn tables, JSON responses, CSV files and databases into typed DataFrames."""
