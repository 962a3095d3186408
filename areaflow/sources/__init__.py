"""Readers and writers: typed table scans, delimited text, GeoJSON features and the
versioned, atomically published output tables."""

from areaflow.sources.tables import read_table, table_path
from areaflow.sources.text import read_case_reports, read_delimited, write_delimited

__all__ = [
    "read_table",
    "table_path",
    "read_case_reports",
    "read_delimited",
    "write_delimited",
]
