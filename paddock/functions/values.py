"""Numeric helpers for report measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.text import _col

# A decimal literal: optional sign, digits with an optional point (or a point and digits),
# optional exponent. Text such as "NQ", "-", "nan" or "12d" is not a number here.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_measure(c: Column | str) -> Column:
    """Read a report field as a double when it is a decimal literal, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_LITERAL), c.try_cast("double"))


def implied_liveweight(per_head: Column | str, ckg: Column | str) -> Column:
    """Liveweight in kg implied by dollars per head over cents per kg; NULL when c/kg is 0."""
    per_head, ckg = _col(per_head), _col(ckg)
    return F.when(ckg != 0, per_head / ckg * 100)


def format_metric(c: Column | str) -> Column:
    """Thousands separators and two decimals, rounded half-even on the exact value."""
    return F.format_number(_col(c), 2)
