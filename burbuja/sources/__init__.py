"""Readers and writers for Parquet tables, CSV files, the SQL catalog and relational databases."""
