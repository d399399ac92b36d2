"""Readers and writers for Parquet tables, CSV files, scratch tables and published output."""
