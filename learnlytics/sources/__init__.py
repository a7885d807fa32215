"""Reading the input tables and writing result tables."""

from learnlytics.sources.tables import load_tables, read_table
from learnlytics.sources.sinks import write_table, flatten_arrays

__all__ = ["load_tables", "read_table", "write_table", "flatten_arrays"]
