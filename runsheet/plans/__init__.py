"""Predefined jobs, organized into one package per subject area.

Each package's ``jobs`` module contains functions that take ``(spark, tables_dir)``, read Parquet
tables from that directory and return a DataFrame. An adjacent ``.sql`` file defines the equivalent
DuckDB query.
"""
