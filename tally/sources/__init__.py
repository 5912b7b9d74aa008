"""Readers and writers: raw feed tables, JSON documents, CSV, JDBC and landing."""

from tally.sources.tables import RAW_TABLES, Feeds, read_table

__all__ = ["RAW_TABLES", "Feeds", "read_table"]
