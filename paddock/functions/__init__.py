"""Scalar ``Column -> Column`` helpers, all built from Spark's own functions."""

from paddock.functions.dates import (
    format_report_date,
    parse_file_date,
    parse_label_date,
    utc_date,
    week_start,
)
from paddock.functions.names import (
    category_label,
    file_extension,
    file_name_of_path,
    report_file_name,
    yard_from_file_name,
)
from paddock.functions.text import WHITESPACE, blank_to_null, is_blank, strip_text
from paddock.functions.values import format_metric, implied_liveweight, parse_measure

__all__ = [
    "WHITESPACE",
    "blank_to_null",
    "category_label",
    "file_extension",
    "file_name_of_path",
    "format_metric",
    "format_report_date",
    "implied_liveweight",
    "is_blank",
    "parse_file_date",
    "parse_label_date",
    "parse_measure",
    "report_file_name",
    "strip_text",
    "utc_date",
    "week_start",
    "yard_from_file_name",
]
