"""Inputs, sinks and the shared output workspace."""

from logpulse.sources.sinks import Routed, read_text, replace_table, write_routed, write_text
from logpulse.sources.tables import access_lines, log_files, log_messages, table_path, typed_logs
from logpulse.sources.workspace import job_dir, shared_root

__all__ = [
    "access_lines",
    "job_dir",
    "log_files",
    "log_messages",
    "Routed",
    "read_text",
    "replace_table",
    "shared_root",
    "table_path",
    "typed_logs",
    "write_routed",
    "write_text",
]
