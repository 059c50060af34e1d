"""Readers that turn tables, CSV files and JSON requests into typed DataFrames."""
