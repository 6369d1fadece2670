"""Readers for Parquet tables, raw CSV files and keyed JSON place lists."""
