"""Readers for input tables, directory trees, ZIP archives and CSV files with mixed dialects."""
