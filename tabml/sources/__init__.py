"""Readers and writers for tables, raw lines, reports and intermediate results."""
