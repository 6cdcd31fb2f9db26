"""Readers for raw tables, fetched HTTP responses and landed files."""

from regrank.sources.tables import RAW_TABLES, col_or_null, read_table, table_path

__all__ = ["RAW_TABLES", "col_or_null", "read_table", "table_path"]
