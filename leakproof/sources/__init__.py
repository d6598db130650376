"""Scans and sinks."""

from leakproof.sources.tables import (
    ROW_INDEX,
    clean_table,
    infer_text_types,
    read_table,
    scan_with_row_index,
    table_path,
)

__all__ = ["ROW_INDEX", "clean_table", "infer_text_types", "read_table", "scan_with_row_index", "table_path"]
