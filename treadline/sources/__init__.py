"""Readers and writers for input tables, CSV files, updatable Parquet tables and scratch space."""
