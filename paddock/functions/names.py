"""File-name helpers: report files are named ``<Yard with _ for spaces>_<dd-mm-yyyy>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.text import _col, strip_text

# Length of the fixed tail of a report file name: "_" or any character, the
# ten-character date and ".csv".
NAME_TAIL = 15

# Sheet names in the exported workbook hold at most this many characters.
LABEL_LENGTH = 31


def file_name_of_path(c: Column | str) -> Column:
    """The text after the last ``/`` of a path."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def yard_from_file_name(c: Column | str) -> Column:
    """Yard name: the file name without its last 15 characters, ``_`` read as a space, trimmed.

    The character before the date is not checked, so ``A_B_07-04-2025.csv`` and
    ``A B_07-04-2025.csv`` both name yard ``A B``.
    """
    c = _col(c)
    return strip_text(F.translate(F.substring(c, F.lit(1), F.length(c) - NAME_TAIL), "_", " "))


def file_extension(c: Column | str) -> Column:
    """The last ``.suffix`` of a name, dot included; empty when there is none."""
    return F.regexp_extract(_col(c), r"(\.[^./]*)$", 1)


def report_file_name(yard: Column | str, report_date: Column | str, original: Column | str) -> Column:
    """Name a downloaded export after its report: spaces to ``_``, the date, the extension."""
    return F.concat(
        F.translate(_col(yard), " ", "_"),
        F.lit("_"),
        F.date_format(_col(report_date), "dd-MM-yyyy"),
        file_extension(original),
    )


def category_label(c: Column | str) -> Column:
    """The first 31 characters of a category, used to name its per-category output."""
    return F.substring(_col(c), 1, LABEL_LENGTH)
