"""A whole dashboard run on hand-built lines: one read of the stored table, and every written output."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from paddock.operators.selection import DashboardView
from paddock.plans import dashboard
from paddock.schema import FAVOURITES, SALE_LINES, STORED_LINES
from paddock.sources.compaction import compact_lines
from paddock.sources.sinks import with_report_month, write_sale_lines
from paddock.sources.tables import Warehouse
from paddock.streaming.ingest import append_new_rows

D = dt.date


def line(yard, day, weight, heads, per_head, category="Cows"):
    return (yard, day, category, weight, "N", heads, None, None, None, 250.0, None, None, None, per_head)


LINES = [
    line("Dubbo", D(2025, 4, 7), "400+", 10.0, 1000.0),
    line(" Dubbo", D(2025, 4, 7), "400+", 30.0, 1400.0),
    line("Dubbo", D(2025, 4, 7), "0-280", 5.0, 600.0, category="Steers"),
    line("Dubbo", D(2025, 4, 1), "400+", 10.0, 900.0),  # before the day range, same weekly series
    line("Dubbo", D(2023, 12, 29), "400+", 10.0, 100.0),  # before the series starts
    line("Roma", D(2025, 4, 7), "400+", 10.0, 5000.0),  # no favourite
    line("Dubbo", None, "400+", 10.0, 5000.0),
]


@pytest.fixture
def folder(spark, tmp_path):
    write_sale_lines(spark.createDataFrame(LINES, SALE_LINES), f"{tmp_path}/price_lines.parquet")
    rows = [(1, "ann", None, "", "Dubbo", None, None), (2, "bob", "Roma", None, None, None, None)]
    spark.createDataFrame(rows, FAVOURITES).write.parquet(f"{tmp_path}/favourites.parquet")
    return str(tmp_path)


@pytest.fixture
def read_once(monkeypatch, folder):
    """Takes the stored lines away as soon as a run has staged its scope, so that a second read fails."""
    stage = dashboard.stage_scope

    def stage_and_hide(*args):
        scope = stage(*args)
        os.rename(f"{folder}/price_lines.parquet", f"{folder}/elsewhere.parquet")
        return scope

    monkeypatch.setattr(dashboard, "stage_scope", stage_and_hide)


VIEW = DashboardView(as_of=dt.datetime(2025, 4, 8), days=2, yards=("Dubbo",), categories=("Cows",))


def test_refresh_reads_the_lines_once_and_writes_every_output(spark, folder, read_once, tmp_path):
    out = f"{tmp_path}/out"
    got = dashboard.dashboard_refresh(spark, folder, VIEW, wanted=("av_per_head", "av_lw"), out_dir=out).orderBy("pos").collect()
    assert [(r["weight_range"], r["av_per_head"]) for r in got] == [("400+", 1300.0), ("Grand Total", 1300.0)]
    read = lambda name: spark.read.parquet(f"{out}/{name}")
    assert read("summary").count() == 2
    # Another category of the same yard and date belongs to the export.
    assert sorted((r["category"], r["head_count"]) for r in read("detail").collect()) == [("Cows", 10.0), ("Cows", 30.0), ("Steers", 5.0)]
    assert sorted(r["category"] for r in spark.read.parquet(f"{out}/by_category").collect()) == ["Cows", "Cows", "Steers"]
    assert sorted(tuple(r) for r in read("category_labels").collect()) == [("Cows", "Cows"), ("Steers", "Steers")]
    weekly = read("weekly")
    assert set(weekly.columns) == {"week", "weight_range", "av_per_head", "av_lw"}
    assert sorted((r["week"], r["av_per_head"]) for r in weekly.collect()) == [(D(2025, 3, 31), 900.0), (D(2025, 4, 7), 1300.0)]
    assert [r["saleyard"] for r in read("reports_used").collect()] == ["Dubbo"]


def test_export_reads_the_lines_once(spark, folder, read_once, tmp_path):
    detail = dashboard.export_report(spark, folder, VIEW, all_filters=True, out_dir=f"{tmp_path}/out")
    assert sorted(r["head_count"] for r in detail.collect()) == [10.0, 30.0]
    assert spark.read.parquet(f"{tmp_path}/out/summary").count() == 2


@pytest.mark.parametrize("run", [dashboard.dashboard_refresh, dashboard.export_report])
@pytest.mark.parametrize("yards, categories", [(("Nowhere",), ()), (("Dubbo",), ("Bulls",))])
def test_an_empty_selection_writes_nothing(spark, folder, tmp_path, run, yards, categories):
    view = DashboardView(as_of=dt.datetime(2025, 4, 8), yards=yards, categories=categories)
    assert run(spark, folder, view, out_dir=f"{tmp_path}/out").count() == 0
    assert not os.path.exists(f"{tmp_path}/out")


def test_an_empty_table_gives_an_empty_run(spark, folder, tmp_path):
    empty = spark.createDataFrame([], SALE_LINES)
    empty.write.mode("overwrite").parquet(f"{folder}/price_lines.parquet")
    assert dashboard.dashboard_refresh(spark, folder, out_dir=f"{tmp_path}/out").count() == 0


def test_a_first_view_opens_on_the_latest_report_for_the_first_user(spark, folder):
    view = dashboard.default_view(Warehouse(spark, folder))
    assert (view.as_of, view.user, view.yard_filter) == (dt.datetime(2025, 4, 8), "ann", ("Dubbo",))


def test_the_latest_date_needs_only_the_latest_month(spark, folder):
    lines = spark.read.schema(STORED_LINES).parquet(f"{folder}/price_lines.parquet")
    # An older month follows where the latest folder has no line.
    assert dashboard.latest_report_date(lines.where("report_date < '2025-04-01'")) == D(2023, 12, 29)
    # Files of an older month that can't be read show that it isn't.
    for month in ("2023-12-01", "__HIVE_DEFAULT_PARTITION__"):
        path = f"{folder}/price_lines.parquet/report_month={month}"
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                with open(f"{path}/{name}", "wb") as file:
                    file.write(b"unreadable")
            elif name.endswith(".crc"):
                os.remove(f"{path}/{name}")
    assert dashboard.latest_report_date(lines) == D(2025, 4, 7)


def scan_of(table) -> str:
    """The lines of a table's plan that tell what its file scan filters by."""
    plan = table._jdf.queryExecution().explainString(table.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return "\n".join(text for text in plan.splitlines() if text.startswith(("PushedFilters", "PartitionFilters")))


def test_yard_filters_reach_the_files_and_find_padded_yards(spark, folder):
    chosen = dashboard.selection_lines(spark, folder, VIEW)
    assert "trimmed_yard,Dubbo" in scan_of(chosen)
    assert "report_month" in scan_of(chosen)
    assert sorted(r["head_count"] for r in chosen.collect()) == [10.0, 30.0]


def test_a_table_without_trimmed_yards_stays_without_them(spark, folder):
    table = f"{folder}/price_lines.parquet"
    lines = spark.createDataFrame(LINES[:1], SALE_LINES)
    with_report_month(lines).write.mode("overwrite").partitionBy("report_month").parquet(table)
    append_new_rows(spark.createDataFrame(LINES[:2], SALE_LINES), table)
    assert compact_lines(spark, table) == ["report_month=2025-04-01"]
    assert "trimmed_yard" not in spark.read.parquet(table).columns
    assert sorted(r["head_count"] for r in dashboard.selection_lines(spark, folder, VIEW).collect()) == [10.0, 30.0]


def test_appended_and_merged_files_keep_the_trimmed_yards(spark, folder):
    table = f"{folder}/price_lines.parquet"
    append_new_rows(spark.createDataFrame([line("Dubbo ", D(2025, 4, 7), "400+", 7.0, 900.0)], SALE_LINES), table)
    assert sorted(r["head_count"] for r in dashboard.selection_lines(spark, folder, VIEW).collect()) == [7.0, 10.0, 30.0]
    assert "report_month=2025-04-01" in compact_lines(spark, table)
    assert sorted(r["head_count"] for r in dashboard.selection_lines(spark, folder, VIEW).collect()) == [7.0, 10.0, 30.0]
