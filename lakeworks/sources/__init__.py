"""Readers and writers for the raw, trusted and refined zones and the catalog."""

from lakeworks.sources.catalog import register_table, sql_over
from lakeworks.sources.sinks import (
    land_raw,
    snapshot,
    write_dated,
    write_delimited,
    write_json_chunks,
    write_report_lines,
    write_tables,
)

__all__ = [
    "land_raw",
    "register_table",
    "snapshot",
    "sql_over",
    "write_dated",
    "write_delimited",
    "write_json_chunks",
    "write_report_lines",
    "write_tables",
]
