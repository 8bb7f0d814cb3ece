"""Readers: event tables with fixed schemas, raw text, logs and messages."""

from eventide.sources.tables import SCHEMAS, read_table, read_lines, read_records
from eventide.sources.access_log import parse_access_log
from eventide.sources.messages import parse_csv_messages

__all__ = ["SCHEMAS", "read_table", "read_lines", "read_records",
           "parse_access_log", "parse_csv_messages"]
