"""Price movement, late deliveries and missing sale dates on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.operators import market
from paddock.schema import SALE_LINES

D = dt.date


def line(yard, day, category, weight, heads, ckg, per_head):
    return (yard, day, category, weight, "N", heads, None, None, None, ckg, None, None, None, per_head)


def test_price_movement(spark):
    rows = [
        line("Dubbo", D(2025, 4, 1), "Cows", "400+", 10.0, 300.0, 1000.0),
        line("Dubbo", D(2025, 4, 1), "Cows", "400+", 30.0, 300.0, 1200.0),  # same sale: weighted 1150
        line("Dubbo", D(2025, 4, 1), "Cows", "400+", 30.0, 300.0, 1200.0),  # a repeated line counts again
        line("Dubbo", D(2025, 4, 8), "Cows", "400+", 0.0, 300.0, 999.0),  # no heads: no price, skipped
        line("Dubbo", D(2025, 4, 15), "Cows", "400+", 5.0, 300.0, None),  # heads without a price: 0
        line("Dubbo", D(2025, 4, 22), "Cows", "400+", 5.0, 300.0, 900.0),
        line("Dubbo", None, "Cows", "400+", 5.0, 300.0, 900.0),  # no sale date: no sale
        line("Roma", D(2025, 4, 1), "Cows", "400+", 2.0, 300.0, 800.0),
    ]
    got = market.price_movement(spark.createDataFrame(rows, SALE_LINES))
    out = sorted((r["saleyard"], r["report_date"], r["av_per_head"], r["prev_date"], r["change"], r["change_pct"]) for r in got.collect())
    dubbo_first = (10 * 1000 + 60 * 1200) / 70
    assert out[0][:4] == ("Dubbo", D(2025, 4, 1), pytest.approx(dubbo_first), None)
    assert out[0][4:] == (None, None)
    assert out[1] == ("Dubbo", D(2025, 4, 15), 0.0, D(2025, 4, 1), pytest.approx(-dubbo_first), pytest.approx(-100.0))
    assert out[2] == ("Dubbo", D(2025, 4, 22), 900.0, D(2025, 4, 15), 900.0, None)
    assert out[3] == ("Roma", D(2025, 4, 1), 800.0, None, None, None)


def test_late_reports(spark):
    delivery = spark.createDataFrame(
        [("Dubbo", 0), ("Dubbo", 7), ("Dubbo", 8), ("Dubbo", 30), ("Roma", -1)], "saleyard string, lag_days int"
    )
    got = {r["saleyard"]: tuple(r)[1:] for r in market.late_reports(delivery, days=7).collect()}
    assert got == {"Dubbo": (4, 2, 0.5, 30, 11.25), "Roma": (1, 0, 0.0, -1, -1.0)}


def test_missing_sale_dates(spark):
    # Dubbo sells on Tuesdays (one week missing) and once on a Friday; Roma sold only once.
    tuesdays = [D(2025, 4, 1), D(2025, 4, 8), D(2025, 4, 22), D(2025, 4, 29)]
    rows = [line("Dubbo", d, "Cows", "400+", 1.0, 1.0, 1.0) for d in tuesdays]
    rows += [line("Dubbo", D(2025, 4, 8), "Steers", "400+", 1.0, 1.0, 1.0)]  # same report, other line
    rows += [line("Dubbo", D(2025, 4, 4), "Cows", "400+", 1.0, 1.0, 1.0)]  # one Friday: not regular
    rows += [line("Roma", D(2025, 4, 2), "Cows", "400+", 1.0, 1.0, 1.0), line("Roma", None, "Cows", None, 1.0, 1.0, 1.0)]
    got = [tuple(r) for r in market.missing_sale_dates(spark.createDataFrame(rows, SALE_LINES)).collect()]
    assert got == [("Dubbo", "Tuesday", D(2025, 4, 15))]


def spread_line(day, weight, heads, low, avg, high):
    return ("Dubbo", day, "Cows", weight, "N", heads, None, None, None, None, None, low, high, avg)


def test_category_mix(spark):
    rows = [
        line("Dubbo", D(2025, 4, 7), "Cows", "400+", 30.0, 1.0, 1.0),
        line("Dubbo", D(2025, 4, 9), "Cows", "400+", 10.0, 1.0, 1.0),  # same Monday-start week
        line("Dubbo", D(2025, 4, 9), "Steers", "400+", 60.0, 1.0, 1.0),
        line("Dubbo", D(2025, 4, 9), "Heifers", "400+", None, 1.0, 1.0),  # no heads
        line("Roma", D(2025, 4, 8), "Cows", "400+", 0.0, 1.0, 1.0),  # a week with no heads
        line("Roma", None, "Cows", "400+", 5.0, 1.0, 1.0),  # no date: no week
    ]
    got = sorted(tuple(r) for r in market.category_mix(spark.createDataFrame(rows, SALE_LINES)).collect())
    week = D(2025, 4, 7)
    assert got == [
        ("Dubbo", week, "Cows", 40.0, 0.4),
        ("Dubbo", week, "Heifers", 0.0, 0.0),
        ("Dubbo", week, "Steers", 60.0, 0.6),
        ("Roma", week, "Cows", 0.0, None),
    ]


def test_price_spread(spark):
    week = D(2025, 4, 7)
    rows = [
        spread_line(D(2025, 4, 7), "400+", 10.0, 900.0, 1000.0, 1100.0),
        spread_line(D(2025, 4, 10), "400+", 30.0, 1100.0, 1200.0, 1500.0),
        spread_line(D(2025, 4, 10), "400+", 10.0, None, None, None),  # heads without prices
        spread_line(D(2025, 4, 8), "80-200", 0.0, 500.0, 600.0, 700.0),  # no heads: left out
    ]
    got = [tuple(r) for r in market.price_spread(spark.createDataFrame(rows, SALE_LINES)).collect()]
    assert got == [
        (week, "400+", 50.0, 900.0, 1500.0, (9000 + 33000) / 50, (10000 + 36000) / 50, (11000 + 45000) / 50)
    ]


def test_yard_price_index(spark):
    week = D(2025, 4, 7)
    rows = [
        line("Dubbo", D(2025, 4, 7), "Cows", "400+", 30.0, 1.0, 1000.0),  # a yard with most heads
        line("Dubbo", D(2025, 4, 9), "Cows", "400+", 10.0, 1.0, None),  # heads without a price
        line("Roma", D(2025, 4, 8), "Cows", "400+", 10.0, 1.0, 1200.0),
        line("Roma", D(2025, 4, 8), "Cows", "0-280", 0.0, 1.0, 500.0),  # no heads: no price
    ]
    got = {r["saleyard"]: r for r in market.yard_price_index(spark.createDataFrame(rows, SALE_LINES)).collect()}
    assert set(got) == {"Dubbo", "Roma"}
    whole = (30000 + 12000) / 50
    assert got["Dubbo"]["week"] == week and got["Dubbo"]["av_per_head"] == 750.0
    assert got["Dubbo"]["market_av_per_head"] == pytest.approx(whole)
    assert got["Dubbo"]["index"] == pytest.approx(750.0 / whole * 100)
    assert got["Roma"]["index"] == pytest.approx(1200.0 / whole * 100)


def test_seasonal_profile(spark):
    rows = [
        line("Dubbo", D(2024, 4, 2), "Cows", "400+", 10.0, 1.0, 1000.0),
        line("Dubbo", D(2025, 4, 8), "Cows", "400+", 30.0, 1.0, 1400.0),  # April again, next year
        line("Dubbo", D(2025, 4, 8), "Steers", "400+", 10.0, 1.0, None),  # same report, no price
        line("Dubbo", D(2025, 5, 6), "Cows", "400+", 0.0, 1.0, 900.0),  # May: no heads, left out
        line("Dubbo", None, "Cows", "400+", 5.0, 1.0, 900.0),  # no date: no month
    ]
    got = [tuple(r) for r in market.seasonal_profile(spark.createDataFrame(rows, SALE_LINES)).collect()]
    assert got == [("Dubbo", "400+", 4, 50.0, (10000 + 42000) / 50, 2, 2)]


def test_prefix_premium(spark):
    rows = [
        ("Dubbo", D(2025, 4, 7), "Cows", "400+", "N", 30.0) + (None,) * 7 + (1000.0,),
        ("Roma", D(2025, 4, 9), "Cows", "400+", "F", 10.0) + (None,) * 7 + (1400.0,),
    ]
    got = {r["sale_prefix"]: r["premium"] for r in market.prefix_premium(spark.createDataFrame(rows, SALE_LINES)).collect()}
    whole = (30000 + 14000) / 40
    assert got == {"N": pytest.approx(1000.0 - whole), "F": pytest.approx(1400.0 - whole)}


def test_head_change_trend_sums_both_sides_apart(spark):
    rows = [
        ("Roma ", dt.date(2025, 4, 8), 5.0, None),
        ("Roma", dt.date(2025, 4, 13), None, 3.0),
        ("Dalby", dt.date(2025, 4, 7), 4.0, None),
        ("Dalby", None, 9.0, 9.0),
        ("Emerald", dt.date(2025, 4, 14), None, -2.0),
    ]
    lines = spark.createDataFrame(rows, "saleyard string, report_date date, head_count double, head_change double")
    found = {tuple(r) for r in market.head_change_trend(lines).collect()}
    assert found == {
        ("Roma", dt.date(2025, 4, 7), 3.0, 5.0),
        ("Dalby", dt.date(2025, 4, 7), None, 4.0),
        ("Emerald", dt.date(2025, 4, 14), -2.0, 0.0),
    }
