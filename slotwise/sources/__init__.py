"""Typed readers and sinks for the stored tables."""

from slotwise.sources.tables import load_table, read_table, table_path
