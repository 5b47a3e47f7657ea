"""Readers and writers: the input tables, CSV staging files and the table store."""

from kedai.sources.exports import (
    export_amounts, first_present, normalize_headers, read_forecast_files, read_sales_export,
)
from kedai.sources.store import TableStore
from kedai.sources.tables import read_jdbc, read_table

__all__ = [
    "TableStore", "export_amounts", "first_present", "normalize_headers",
    "read_forecast_files", "read_jdbc", "read_sales_export", "read_table",
]
