"""Readers and writers for source files, dataset tables and restart-safe Parquet tables."""
