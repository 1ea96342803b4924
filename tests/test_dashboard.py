"""Dashboard rules on small hand-built lines: metrics, the day range, filters, favourites,
options, export scope, labels, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.operators import facets, metrics, quality, selection
from paddock.operators.selection import DashboardView
from paddock.plans.dashboard import export_detail
from paddock.schema import FAVOURITES, SALE_LINES
from tests.conftest import normalize_rows

D = dt.date


def line(yard, day, weight, heads, ckg, per_head, category="Cows", prefix="N"):
    return (yard, day, category, weight, prefix, heads, None, None, None, ckg, None, None, None, per_head)


def frame(spark, rows):
    return selection.normalize_lines(spark.createDataFrame(rows, SALE_LINES))


def by_weight(summary):
    return {r["weight_range"]: r for r in summary.collect()}


def test_metrics_heads_without_price_and_zero_ckg(spark):
    rows = [
        line("Dubbo", D(2025, 4, 7), "400+", 10.0, 300.0, 1500.0),
        line("Dubbo", D(2025, 4, 7), "400+", 10.0, None, None),  # heads, no price: stays in H
        line("Dubbo", D(2025, 4, 7), "330-400", 5.0, 0.0, 900.0),  # c/kg 0: no liveweight term
        line("Dubbo", D(2025, 4, 7), "330-400", 5.0, 250.0, 1000.0),
        line("Dubbo", D(2025, 4, 7), "0-280", 0.0, 300.0, 800.0),  # no heads: zeros
    ]
    got = by_weight(metrics.summary_with_total(frame(spark, rows)))
    assert got["400+"]["av_per_head"] == pytest.approx(1500 * 10 / 20)
    assert got["400+"]["av_lw"] == pytest.approx(1500 / 300 * 100 * 10 / 20)
    assert got["400+"]["av_ckg_lw"] == pytest.approx(300 * 10 / 20 / 100)
    assert got["330-400"]["av_lw"] == pytest.approx(1000 / 250 * 100 * 5 / 10)
    assert got["330-400"]["av_per_head"] == pytest.approx((900 * 5 + 1000 * 5) / 10)
    assert (got["0-280"]["av_lw"], got["0-280"]["av_ckg_lw"], got["0-280"]["av_per_head"]) == (0.0, 0.0, 0.0)
    total = got["Grand Total"]
    assert total["is_total"] and total["pos"] == len(got)
    assert total["av_per_head"] == pytest.approx((15000 + 4500 + 5000) / 30)
    # The summary holds numbers; display text is a separate step.
    assert isinstance(total["av_per_head"], float)
    assert metrics.format_summary(metrics.summary_with_total(frame(spark, rows))).schema["av_per_head"].dataType.typeName() == "string"


def test_summary_order_puts_weight_ranges_in_text_order_and_total_last(spark):
    rows = [line("Dubbo", D(2025, 4, 7), w, 1.0, 1.0, 1.0) for w in ["80-200", "520+", "0-280", None]]
    got = metrics.summary_with_total(frame(spark, rows)).orderBy("pos").collect()
    assert [r["weight_range"] for r in got] == ["0-280", "520+", "80-200", "nan", "Grand Total"]


def test_empty_selection_has_no_summary(spark):
    assert metrics.summary_with_total(frame(spark, [])).count() == 0


def test_weekly_series_drops_zero_head_weeks(spark):
    rows = [
        line("Dubbo", D(2025, 4, 7), "400+", 10.0, 300.0, 1500.0),
        line("Dubbo", D(2025, 4, 13), "400+", 10.0, 300.0, 1700.0),  # Sunday: same week
        line("Dubbo", D(2025, 4, 14), "400+", 0.0, 300.0, 1600.0),  # next week, no heads
    ]
    got = metrics.weekly_metrics(frame(spark, rows)).collect()
    assert [(r["week"], r["weight_range"], r["av_per_head"]) for r in got] == [(D(2025, 4, 7), "400+", 1600.0)]


def test_missing_dimensions_read_as_nan_and_trimmed(spark):
    rows = [line(" Dubbo ", D(2025, 4, 7), None, 1.0, 1.0, 1.0, category=" Cows", prefix=None)]
    got = frame(spark, rows).first()
    assert (got["saleyard"], got["category"], got["weight_range"], got["sale_prefix"]) == ("Dubbo", "Cows", "nan", "nan")


@pytest.mark.parametrize(
    "as_of, first_in",
    [
        (dt.datetime(2025, 4, 15, 0, 0), D(2025, 4, 8)),  # at midnight the report 7 days old is in
        (dt.datetime(2025, 4, 15, 9, 30), D(2025, 4, 9)),  # later in the day it is out
    ],
)
def test_day_range_boundary(spark, as_of, first_in):
    days = [D(2025, 4, 7), D(2025, 4, 8), D(2025, 4, 9), D(2025, 5, 1), None]
    lines = frame(spark, [line("Dubbo", d, "400+", 1.0, 1.0, 1.0) for d in days])
    view = DashboardView(as_of=as_of, days=7)
    got = sorted(r["report_date"] for r in selection.trailing_days(lines, view).collect())
    # No upper bound: a date after as_of stays; a missing date drops out.
    assert got == [d for d in days if d is not None and d >= first_in]


def test_empty_filter_list_means_no_filter(spark):
    lines = frame(spark, [line(y, D(2025, 4, 7), w, 1.0, 1.0, 1.0) for y in ("Dubbo", "Roma") for w in ("400+", "0-280")])
    assert selection.filter_dimensions(lines).count() == 4
    assert selection.filter_dimensions(lines, ["Roma"], [], ["400+"]).count() == 1


def test_favourites_from_each_users_first_row(spark):
    favs = spark.createDataFrame(
        [
            (2, "ann", "Roma", None, "", "Dubbo", None),
            (1, "ann", "Wagga", "Casino", None, None, None),  # ann's first row
            (3, "bob", None, None, None, None, None),  # no usable slot
            (4, "Ann", "Carcoar", None, None, None, None),  # users compare exactly
        ],
        FAVOURITES,
    )
    got = sorted(tuple(r) for r in selection.user_favourites(favs).collect())
    assert got == [("Ann", 1, "Carcoar"), ("ann", 1, "Wagga"), ("ann", 2, "Casino")]
    assert selection.favourite_yards_of(favs, "ann") == ("Wagga", "Casino")
    assert selection.favourite_yards_of(favs, "nobody") == ()


def test_drill_down_replaces_the_yard_list(spark):
    view = DashboardView(as_of=dt.datetime(2025, 4, 8), favourite_yards=("Dubbo", "Roma"))
    assert view.yard_filter == ("Dubbo", "Roma")
    narrowed = selection.drill_down(view, "Roma")
    assert narrowed.yard_filter == ("Roma",)
    lines = frame(spark, [line(y, D(2025, 4, 7), "400+", 1.0, 1.0, 1.0) for y in ("Dubbo", "Roma", "Wagga")])
    assert [r["saleyard"] for r in selection.history_scope(lines, narrowed).collect()] == ["Roma"]


def test_facet_options_cascade(spark):
    rows = [
        line("Dubbo", D(2025, 4, 7), "400+", 1.0, 1.0, 1.0, category="Cows", prefix="N"),
        line("Dubbo", D(2025, 4, 7), "0-280", 1.0, 1.0, 1.0, category="Steers", prefix="F"),
        line("Roma", D(2025, 4, 7), "330-400", 1.0, 1.0, 1.0, category="Heifers", prefix="S"),
        line("Wagga", D(2025, 3, 1), "400+", 1.0, 1.0, 1.0, category="Bulls", prefix="X"),  # out of range
    ]
    view = DashboardView(
        as_of=dt.datetime(2025, 4, 8), yards=("Dubbo",), categories=("Cows",), favourite_yards=("Carcoar",)
    )
    got = {}
    for r in facets.facet_options(frame(spark, rows), view).collect():
        got.setdefault(r["facet"], []).append((r["pos"], r["value"]))
    assert sorted(got["saleyard"]) == [(1, "Carcoar"), (2, "Dubbo"), (3, "Roma")]
    assert sorted(got["category"]) == [(1, "Cows"), (2, "Steers")]
    assert sorted(got["weight_range"]) == [(1, "400+")]
    assert sorted(got["sale_prefix"]) == [(1, "N")]


def test_export_scope_takes_selected_yards_times_selected_dates(spark):
    rows = [
        line("Dubbo", D(2025, 4, 7), "400+", 1.0, 1.0, 1.0, category="Cows"),
        line("Roma", D(2025, 4, 8), "400+", 1.0, 1.0, 1.0, category="Cows"),
        line("Dubbo", D(2025, 4, 8), "400+", 1.0, 1.0, 1.0, category="Steers"),  # Dubbo x Roma's date
        line("Roma", D(2025, 4, 7), "0-280", 1.0, 1.0, 1.0, category="Steers"),  # Roma x Dubbo's date
        line("Roma", D(2025, 4, 6), "400+", 1.0, 1.0, 1.0, category="Cows"),  # date not selected
    ]
    lines = frame(spark, rows)
    wide = DashboardView(as_of=dt.datetime(2025, 4, 9), days=2, yards=(), categories=("Cows",))
    selected = export_detail(lines, wide, all_filters=True)
    assert sorted((r["saleyard"], r["report_date"]) for r in selected.collect()) == [
        ("Dubbo", D(2025, 4, 7)),
        ("Roma", D(2025, 4, 8)),
    ]
    got = sorted((r["saleyard"], r["report_date"], r["category"]) for r in export_detail(lines, wide).collect())
    # Cows were sold at Dubbo on the 7th and at Roma on the 8th: both yards x both dates.
    assert got == [
        ("Dubbo", D(2025, 4, 7), "Cows"),
        ("Dubbo", D(2025, 4, 8), "Steers"),
        ("Roma", D(2025, 4, 7), "Steers"),
        ("Roma", D(2025, 4, 8), "Cows"),
    ]


def test_category_labels_flag_shared_prefixes(spark):
    a = "Yearling Steers Grainfed Short Fed"
    b = "Yearling Steers Grainfed Short Keep"
    lines = spark.createDataFrame([line("Dubbo", D(2025, 4, 7), "400+", 1.0, 1.0, 1.0, category=c) for c in (a, b, "Cows", None)], SALE_LINES)
    got = {r["category"]: (r["label"], r["shared"]) for r in quality.category_sheet_labels(lines).collect()}
    assert got == {a: (a[:31], True), b: (b[:31], True), "Cows": ("Cows", False)}


def test_summary_does_not_depend_on_partitioning(spark):
    rows = [
        line(y, D(2025, 4, d), w, float(h), 200.0 + h, 900.0 + 7 * h)
        for y in ("Dubbo", "Roma")
        for d in (1, 2, 3)
        for w in ("400+", "0-280", "330-400")
        for h in (0, 3, 11)
    ]
    lines = frame(spark, rows)
    one = normalize_rows(metrics.summary_with_total(lines.coalesce(1)).collect())
    many = normalize_rows(metrics.summary_with_total(lines.repartition(13, "report_date")).collect())
    assert one == many
