"""Readers for the input tables and raw statement files."""

from kassenbuch.sources.tables import read_statement_table, read_table, spread_small_scan
from kassenbuch.sources.landed import landed_records
from kassenbuch.sources.uploads import uploads_from_table, uploads_from_paths

__all__ = [
    "read_table",
    "read_statement_table",
    "spread_small_scan",
    "landed_records",
    "uploads_from_table",
    "uploads_from_paths",
]
