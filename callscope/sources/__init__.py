"""Readers for the stored tables and the raw exports, and the CSV report sink."""
from callscope.sources.sinks import report_output_path, write_single_csv
from callscope.sources.tables import read_lines, read_manifest, read_messages, table_path

__all__ = [
    "read_lines",
    "read_manifest",
    "read_messages",
    "report_output_path",
    "table_path",
    "write_single_csv",
]
