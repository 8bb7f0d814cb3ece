"""Sinks: keyed file-backed tables and payload builders for external stores."""
from eventide.sinks.payloads import bulk_index_lines, json_messages, hash_writes

__all__ = [ "bulk_index_lines",
           "json_messages", "hash_writes"]
