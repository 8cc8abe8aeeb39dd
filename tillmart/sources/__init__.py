"""Readers and writers for CSV files, delivered CSV content, landed Parquet tables and storage layers."""
