"""Readers for the customer exports, the request log and CSV files."""

from attrition.sources.tables import read_table, table_path, with_file_position

__all__ = ["read_table", "table_path", "with_file_position"]
