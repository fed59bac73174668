"""Readers and writers for tables, raw CSV files, text files and persisted state."""
