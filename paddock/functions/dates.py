"""Date helpers: the two date spellings of the domain, display formats and weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.text import _col


def parse_label_date(c: Column | str) -> Column:
    """Read a listing or ledger label as day/month/year.

    Day and month take one or two digits, the year four; ``7/4/2025`` and ``07/04/2025`` are
    the same date. Anything else, or a date that does not exist such as ``31/02/2025``,
    gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "d/M/yyyy"))


def parse_file_date(c: Column | str) -> Column:
    """Read the ``dd-MM-yyyy`` date of a report file name; NULL when it is not a real date."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_date(c, "dd-MM-yyyy"))


def format_report_date(c: Column | str, long: bool = False) -> Column:
    """``07/04/2025``, or with ``long`` the spelled-out form ``7 April 2025``."""
    return F.date_format(_col(c), "d MMMM yyyy" if long else "dd/MM/yyyy")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date (weeks run Monday to Sunday)."""
    return F.trunc(_col(c), "week")


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
