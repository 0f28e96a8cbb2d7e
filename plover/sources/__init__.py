"""Readers for the raw tables and the delimited text formats."""

from plover.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "read_table",
]
