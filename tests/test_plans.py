"""Physical-plan checks: no Python in any job, filters and columns reach the scans, the
summary and its total come from one scan, the listing walk shuffles once, and an append reads
back only the stored rows of the reports it touches."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from paddock.plans import acquisition, audit, dashboard, ingest, market
from paddock.sources.tables import Warehouse
from paddock.streaming.ingest import init_table, missing_rows

READ_ONLY_JOBS = {
    "normalized_lines": dashboard.normalized_lines,
    "user_favourites": dashboard.user_favourites,
    "selection_lines": dashboard.selection_lines,
    "market_summary": dashboard.market_summary,
    "summary_table_text": dashboard.summary_table_text,
    "summary_all_ranges": dashboard.summary_all_ranges,
    "summary_per_user": dashboard.summary_per_user,
    "yard_category_summary": dashboard.yard_category_summary,
    "facet_options": dashboard.facet_options,
    "reports_used": dashboard.reports_used,
    "weekly_trend": dashboard.weekly_trend,
    "weekly_trend_by_yard": dashboard.weekly_trend_by_yard,
    "weekly_pivot": dashboard.weekly_pivot,
    "clean_listing": acquisition.clean_listing,
    "listing_yard_order": acquisition.listing_yard_order,
    "plan_fetches": acquisition.plan_fetches,
    "plan_fetches_carry_over": acquisition.plan_fetches_carry_over,
    "latest_landed": acquisition.latest_landed,
    "fetch_outcomes": acquisition.fetch_outcomes,
    "unloaded_downloads": acquisition.unloaded_downloads,
    "report_coverage": audit.report_coverage,
    "duplicate_lines": audit.duplicate_lines,
    "conflicting_lines": audit.conflicting_lines,
    "category_sheet_labels": audit.category_sheet_labels,
    "column_widths": audit.column_widths,
    "inbox_catalog": ingest.inbox_catalog,
    "parse_reports": ingest.parse_reports,
    "reject_reports": ingest.reject_reports,
    "report_parse_profile": ingest.report_parse_profile,
    "report_delivery_lag": ingest.report_delivery_lag,
    "redelivered_files": ingest.redelivered_files,
    "price_movement": market.price_movement,
    "late_reports": market.late_reports,
    "missing_sale_dates": market.missing_sale_dates,
    "category_mix": market.category_mix,
    "price_spread": market.price_spread,
    "fetch_backlog": acquisition.fetch_backlog,
    "yard_price_index": market.yard_price_index,
    "seasonal_profile": market.seasonal_profile,
    "prefix_premium": market.prefix_premium,
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans_of(plan: str, table: str) -> list[str]:
    """The detail sections of the scans reading ``table``."""
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    return [s for s in sections if re.match(r"\(\d+\) Scan parquet", s) and f"{table}.parquet" in s]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_no_python_in_plans(spark, data_dir, name):
    plan = plan_text(READ_ONLY_JOBS[name](spark, data_dir))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_summary_and_total_from_one_scan(spark, data_dir):
    plan = plan_text(dashboard.market_summary(spark, data_dir))
    scans = scans_of(plan, "price_lines")
    assert len(scans) == 1
    assert "Expand" in plan
    # Partial aggregation before the shuffle, final after it.
    assert plan.count("HashAggregate") >= 4
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(report_date,", scans[0])
    read = re.search(r"ReadSchema: struct<(.*)>", scans[0]).group(1)
    assert "min_per_head" not in read and "category" not in read


@pytest.mark.parametrize("name", ["selection_lines", "yard_category_summary", "facet_options", "reports_used"])
def test_day_range_reaches_the_scan(spark, data_dir, name):
    for scan in scans_of(plan_text(READ_ONLY_JOBS[name](spark, data_dir)), "price_lines"):
        assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(report_date,", scan)


def test_weekly_series_reads_from_the_floor_and_few_columns(spark, data_dir):
    (scan,) = scans_of(plan_text(dashboard.weekly_trend(spark, data_dir)), "price_lines")
    assert "GreaterThanOrEqual(report_date,2024-01-01)" in scan
    read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert "min_lwt_ckg" not in read


def test_listing_walk_shuffles_once(spark, data_dir):
    plan = plan_text(acquisition.clean_listing(spark, data_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_redelivery_check_shuffles_digests_not_contents(spark, data_dir):
    plan = plan_text(ingest.redelivered_files(spark, data_dir))
    first_exchange = re.search(r"\(\d+\) Exchange\n(.*?)(?=\n\(\d+\) )", plan, re.S).group(1)
    assert "content" not in first_exchange


def test_append_reads_back_only_the_touched_reports(spark, data_dir, tmp_path):
    lines = Warehouse(spark, data_dir).price_lines()
    table = str(tmp_path / "table")
    init_table(lines, table)
    day = lines.where(F.col("report_date").isNotNull()).agg(F.max("report_date")).first()[0]
    plan = plan_text(missing_rows(lines.where(F.col("report_date") == F.lit(day)), table))
    stored = [s for s in re.split(r"\n(?=\(\d+\) )", plan) if re.match(r"\(\d+\) Scan parquet", s) and "PartitionFilters" in s]
    (scan,) = [s for s in stored if "report_month" in s]
    assert str(day.replace(day=1)) in scan
    assert re.search(rf"PushedFilters: \[.*report_date,{day}", scan)
    assert "LeftSemi" in plan and "BroadcastExchange" in plan
