"""Readers and writers for tables, CSV files and message logs."""
