"""The whole run after a fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import listing, selection
from paddock.operators.selection import DashboardView
from paddock.plans import acquisition, dashboard, ingest
from paddock.session import fresh_work_dir
from paddock.sources.tables import Warehouse


def daily_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Update the ledger, ingest the inbox, list what to fetch next and summarise the market per user.

    Writes under ``out_dir``: ``fetch_ledger.parquet``, the outputs of ``ingest_files`` (merged lines,
    quarantine, archived paths), ``pending`` fetches and ``summary``, which is returned: the seven
    days up to the latest report, just ingested ones included, for every user's favourite yards.
    Running again on the tables written gives the same rows.
    """
    wh = Warehouse(spark, data_dir)
    out_dir = out_dir or fresh_work_dir(spark, "daily")
    acquisition.record_downloads(spark, data_dir, f"{out_dir}/fetch_ledger.parquet")
    lines = ingest.ingest_reports(spark, data_dir, out_dir)
    pending = listing.plan_fetches(wh.site_listing(), Warehouse(spark, out_dir).fetch_ledger())
    acquisition.write_plan(pending, f"{out_dir}/pending")
    view = DashboardView(as_of=dashboard.after_latest_report(lines), days=7)
    summary = dashboard.summarise_users(selection.normalize_lines(lines), wh.favourites(), view)
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")
