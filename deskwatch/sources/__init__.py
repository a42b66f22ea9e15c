"""Readers for tables, statement files, snapshot files and SQL databases."""
