"""The two jobs whose output SQL does not state, checked against brute-force versions: the
weekly matrix against the weekly series it pivots, and display widths against plain-Python
maxima over the same values written as text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paddock.plans import audit, dashboard
from paddock.sources.tables import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_pivot_is_the_weekly_series_as_a_matrix(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    series = dashboard.weekly_trend(spark, data_dir).collect()
    cells = {(r["week"], r["weight_range"]): r["av_per_head"] for r in series}
    matrix = dashboard.weekly_pivot(spark, data_dir)
    ranges = sorted({r["weight_range"] for r in series})
    assert matrix.columns == ["week", *ranges]
    rows = matrix.collect()
    assert [r["week"] for r in rows] == sorted({r["week"] for r in series})
    for row in rows:
        for weight in ranges:
            expected = cells.get((row["week"], weight))
            got = row[weight]
            assert (got is None and expected is None) or math.isclose(got, expected, rel_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_widths_match_a_brute_force(spark, data_root, folder):
    lines = Warehouse(spark, f"{data_root}/{folder}").price_lines()
    columns = lines.columns
    text = lines.select(*[F.col(c).cast("string").alias(c) for c in columns]).collect()

    def widths(rows, cols):
        return {c: max([len(r[c]) for r in rows if r[c] is not None] + [0, len(c)]) + 2 for c in cols}

    expected = {(None, c): w for c, w in widths(text, columns).items()}
    by_category = {}
    for r in text:
        if r["category"] is not None:
            by_category.setdefault(r["category"], []).append(r)
    others = [c for c in columns if c != "category"]
    for category, rows in by_category.items():
        expected.update({(category, c): w for c, w in widths(rows, others).items()})
    got = {(r["category"], r["column"]): r["width"] for r in audit.column_widths(spark, f"{data_root}/{folder}").collect()}
    assert got == expected
