"""Readers for tables, raw files and JSON lines."""
