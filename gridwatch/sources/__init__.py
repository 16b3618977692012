"""Readers with declared schemas for tables, landed files and streams."""

from gridwatch.sources.tables import aggregation_tasks, in_few_splits, read_table, spread_input, table_path

__all__ = ["aggregation_tasks", "in_few_splits", "read_table", "spread_input", "table_path"]
