"""Table readers and file sinks."""

from tabflow.sources.files import features_then_label, read_csv, read_export, read_numbers, write_csv
from tabflow.sources.tables import MissingColumnsError, read_table, table_path

__all__ = [
    "MissingColumnsError", "features_then_label", "read_csv", "read_export", "read_numbers", "read_table",
    "table_path", "write_csv",
]
