"""Stored totals, line history and report tracking on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from paddock.operators.selection import DashboardView, resolve_view
from paddock.plans import dashboard, history, ingest, totals, tracking
from paddock.schema import LINE_COLUMNS, REPORT_FILES, SALE_LINES
from paddock.sources.tables import Warehouse
from tests.conftest import _close, normalize_rows, sorted_rows

DAY = dt.date(2025, 4, 7)


def line(yard: str, heads: float, price: float, day: dt.date | None = DAY, category: str = "Cows") -> tuple:
    return (yard, day, category, "400+", None, heads, None, None, None, 250.0, None, None, None, price)


def report(path: str, at: int, *rows: tuple[str, float, float]) -> tuple:
    body = "".join(f"{c},400+,{h},250,{p}\n" for c, h, p in rows)
    content = f"Category,Weight Range,Head Count,Avg Lwt c/kg,Avg $/Head\n{body}".encode()
    return (f"inbox/{path}/Roma_07-04-2025.csv", dt.datetime(2025, 5, at), len(content), bytearray(content))


def folder(spark, path, lines: list[tuple], files: list[tuple]) -> str:
    spark.createDataFrame(lines, SALE_LINES).write.parquet(f"{path}/price_lines.parquet")
    spark.createDataFrame(files, REPORT_FILES).write.parquet(f"{path}/report_files.parquet")
    return str(path)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_totals_give_the_dashboard_without_the_lines(spark, data_root, tmp_path, data):
    source = f"{data_root}/{data}"
    totals.refresh_price_totals(spark, source, str(tmp_path))
    # The merged table holds the lines the totals stand for.
    ingest.ingest_reports(spark, source, str(tmp_path))
    shutil.copy(f"{source}/favourites.parquet", tmp_path)
    merged = Warehouse(spark, str(tmp_path))
    view = resolve_view(dashboard.default_view(merged), merged.favourites())
    for days in (7, 90):
        for from_totals, from_lines in (
            (totals.summary_from_totals, dashboard.market_summary), (totals.weekly_trend_from_totals, dashboard.weekly_trend)
        ):
            found = sorted_rows(from_totals(spark, f"{tmp_path}/price_totals", view.with_days(days)).collect())
            expected = sorted_rows(from_lines(spark, str(tmp_path), view.with_days(days)).collect())
            assert len(found) == len(expected) > 1 and all(map(_close, found, expected))


def test_only_delivered_reports_are_renewed(spark, tmp_path):
    lines = [line("Roma ", 10.0, 900.0)] * 2 + [line("Dubbo", 5.0, 800.0), line("Roma", 1.0, 700.0, None)]
    data = folder(spark, tmp_path, lines, [report("a", 1, ("Cows", 3, 1000)), report("b", 2, ("Bulls", 1, 5))])
    first = totals.refresh_price_totals(spark, data, data).collect()
    found = {(r["saleyard"], r["report_date"], r["category"]): (r["lines"], r["heads"], r["sum_per_head"]) for r in first}
    assert found == {
        ("Roma", DAY, "Cows"): (2, 13.0, 12000.0), ("Roma", DAY, "Bulls"): (1, 1.0, 5.0),
        ("Dubbo", DAY, "Cows"): (1, 5.0, 4000.0), ("Roma", None, "Cows"): (1, 1.0, 700.0),
    }
    renewed = spark.read.parquet(f"{data}/price_totals/renewal=1")
    assert {r["saleyard"] for r in renewed.collect()} == {"Roma"}
    assert normalize_rows(totals.refresh_price_totals(spark, data, data).collect()) == normalize_rows(first)
    # A renewal that was never completed doesn't count.
    (tmp_path / "price_totals" / "renewal=9" / "report_month=2025-04-01").mkdir(parents=True)
    shutil.copytree(f"{data}/price_totals/renewal=1/report_month=2025-04-01", f"{data}/price_totals/renewal=9/report_month=2025-04-01", dirs_exist_ok=True)
    assert normalize_rows(totals.read_totals(spark, f"{data}/price_totals").drop("report_month").collect()) == normalize_rows(first)


def test_history_of_a_corrected_report(spark, tmp_path):
    files = [report("c", 3, ("Cows", 10, 900), ("Bulls", 1, 5)), report("a", 1, ("Cows", 10, 950)), report("b", 2, ("Cows", 10, 950), ("Bulls", 1, 5))]
    data = folder(spark, tmp_path, [line("Roma", 10.0, 900.0), line(" Roma", 10.0, 900.0), line("Yass", 1.0, 2.0), line("Roma", 1.0, 2.0, None)], files)
    rows = history.line_history(spark, data, str(tmp_path / "out"))
    day = lambda value: value and value.day
    found = sorted((r["saleyard"], r["category"], r["avg_per_head"], day(r["valid_from"]) or 0, day(r["valid_to"]) or 0) for r in rows.collect())
    assert found == [
        ("Roma", "Bulls", 5.0, 2, 0), ("Roma", "Cows", 2.0, 0, 0), ("Roma", "Cows", 900.0, 0, 1), ("Roma", "Cows", 900.0, 3, 0),
        ("Roma", "Cows", 950.0, 1, 3), ("Yass", "Cows", 2.0, 0, 0),
    ]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_history_without_an_end_is_the_corrected_table(spark, data_root, tmp_path, data):
    current = history.line_history(spark, f"{data_root}/{data}", str(tmp_path)).where("valid_to is null").select(*LINE_COLUMNS)
    corrected = ingest.replace_reports(spark, f"{data_root}/{data}", str(tmp_path / "corrected"))
    trimmed = corrected.withColumn("saleyard", history.strip_text("saleyard")).distinct()
    assert normalize_rows(current.collect()) == normalize_rows(trimmed.collect())


def test_repairing_a_repaired_ledger_changes_nothing(spark, data_root, tmp_path):
    once = tracking.repair_ledger(spark, f"{data_root}/sf0.01", str(tmp_path / "once"))
    for table in ("price_lines", "report_files", "site_listing"):
        shutil.copy(f"{data_root}/sf0.01/{table}.parquet", tmp_path / "once")
    twice = tracking.repair_ledger(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert normalize_rows(twice.collect()) == normalize_rows(once.collect())
    assert all(spark.read.parquet(str(tmp_path / "twice" / t)).isEmpty() for t in ("removed", "added"))
    assert not spark.read.parquet(str(tmp_path / "once" / "removed")).isEmpty()
