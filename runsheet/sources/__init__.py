"""Readers and writers for Parquet extracts, incoming CSV files, catalog tables and JDBC."""
