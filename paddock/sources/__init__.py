"""Sources and sinks: the data folder's tables, the report inbox, CSV tables and outputs."""

from paddock.sources.inbox import read_inbox
from paddock.sources.sinks import (
    read_csv_table,
    write_by_category,
    write_csv_table,
    write_sale_lines,
)
from paddock.sources.tables import Warehouse

__all__ = [
    "Warehouse",
    "read_csv_table",
    "read_inbox",
    "write_by_category",
    "write_csv_table",
    "write_sale_lines",
]
