"""Every job with reference SQL returns exactly what the SQL states, on two data folders:
a regular scale and a small one full of NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from paddock.plans import acquisition, audit, csv_store, daily, dashboard, history, ingest, market, totals, tracking
from paddock.plans.reference_sql import sql_by_job
from tests.conftest import assert_same_rows

JOBS = {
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
    "export_report": dashboard.export_report,
    "dashboard_refresh": dashboard.dashboard_refresh,
    "clean_listing": acquisition.clean_listing,
    "listing_yard_order": acquisition.listing_yard_order,
    "plan_fetches": acquisition.plan_fetches,
    "plan_fetches_carry_over": acquisition.plan_fetches_carry_over,
    "latest_landed": acquisition.latest_landed,
    "fetch_outcomes": acquisition.fetch_outcomes,
    "record_downloads": acquisition.record_downloads,
    "unloaded_downloads": acquisition.unloaded_downloads,
    "report_coverage": audit.report_coverage,
    "duplicate_lines": audit.duplicate_lines,
    "conflicting_lines": audit.conflicting_lines,
    "category_sheet_labels": audit.category_sheet_labels,
    "inbox_catalog": ingest.inbox_catalog,
    "parse_reports": ingest.parse_reports,
    "reject_reports": ingest.reject_reports,
    "report_parse_profile": ingest.report_parse_profile,
    "report_delivery_lag": ingest.report_delivery_lag,
    "redelivered_files": ingest.redelivered_files,
    "ingest_reports": ingest.ingest_reports,
    "daily_update": daily.daily_update,
    "replace_reports": ingest.replace_reports,
    "refresh_price_totals": totals.refresh_price_totals,
    "line_history": history.line_history,
    "repair_ledger": tracking.repair_ledger,
    "track_reports": tracking.track_reports,
    "line_audit": audit.line_audit,
    "head_change_trend": market.head_change_trend,
    "export_csv_store": csv_store.export_csv_store,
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

SQL = sql_by_job()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(JOBS[name](spark, data_dir), SQL[name], data_dir)
