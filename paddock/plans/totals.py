"""Stored sums per report and kind of cattle, from which summaries and weekly series are made without the lines.

Each run adds a folder ``renewal=<n>`` with the totals of the reports it touched; a report's totals are those of its
latest complete folder. Nothing is rewritten, so a run that stops midway leaves the totals as they were.
"""

from __future__ import annotations

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.text import strip_text
from paddock.operators import metrics, parse, selection
from paddock.operators.selection import DashboardView
from paddock.plans.ingest import all_lines
from paddock.schema import DIMENSIONS, LINE_COLUMNS, MONTH, REPORT_KEY, TRIMMED_YARD
from paddock.session import fresh_work_dir
from paddock.sources.inbox import open_path
from paddock.sources.sinks import in_date_order, with_report_month, with_trimmed_yard
from paddock.sources.tables import Warehouse

KEYS = REPORT_KEY + DIMENSIONS
SUMS = ("lines", "heads", "sum_lw", "sum_ckg_lw", "sum_per_head")
STORED = (
    f"saleyard string, report_date date, {', '.join(f'{c} string' for c in DIMENSIONS)}, lines bigint, "
    f"{', '.join(f'{c} double' for c in SUMS[1:])}, renewal int, {MONTH} date"
)


def _renewals(path: str) -> dict[int, bool]:
    """The numbers of the stored renewals and whether each is complete."""
    filesystem, root = open_path(path)
    folders = [f for f in filesystem.get_file_info(FileSelector(root, allow_not_found=True)) if f.base_name.startswith("renewal=")]
    done = filesystem.get_file_info([f"{f.path}/_SUCCESS" for f in folders]) if folders else []
    return {int(f.base_name.removeprefix("renewal=")): d.is_file for f, d in zip(folders, done)}


def line_totals(lines: DataFrame, n_rows: int) -> DataFrame:
    """The totals of these lines, about ``n_rows``, each distinct whole row counted once. The lines are shuffled once."""
    rows = in_date_order(with_trimmed_yard(lines.select(*LINE_COLUMNS)), n_rows, (TRIMMED_YARD,)).distinct()
    return metrics.price_totals(selection.normalize_lines(rows), KEYS)


def store_totals(lines: DataFrame, path: str, n_rows: int) -> None:
    """Adds a renewal with the totals of these lines, about ``n_rows``. They must be all lines of their reports."""
    number = max(_renewals(path), default=-1) + 1
    clustered = with_report_month(line_totals(lines, n_rows)).sortWithinPartitions(MONTH, "saleyard", "report_date")
    clustered.write.partitionBy(MONTH).parquet(f"{path}/renewal={number}")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Every report's latest totals, with the month that date bounds prune by."""
    complete = [f"{path}/renewal={n}" for n, done in sorted(_renewals(path).items()) if done]
    stored = spark.read.schema(STORED).option("basePath", path).parquet(*complete)
    # Only renewed reports are looked up, and lines without a date are never renewed.
    renewed = stored.where("renewal > 0").groupBy(F.col("saleyard").alias("yard"), F.col("report_date").alias("day"))
    latest = stored.join(
        renewed.agg(F.max("renewal").alias("latest")), (F.col("saleyard") == F.col("yard")) & (F.col("report_date") == F.col("day")), "left"
    )
    return latest.where(F.col("renewal") == F.coalesce("latest", F.lit(0))).select(*KEYS, *SUMS, MONTH)


def renew_totals(new_lines: DataFrame, stored_lines: DataFrame, path: str) -> None:
    """Renews the totals of the reports that ``new_lines`` hold, from these and the stored lines.

    Of the stored lines only those dated between the first and last new report are read.
    """
    reports = new_lines.select(strip_text("saleyard").alias("yard"), F.col("report_date").alias("day")).distinct()
    span = reports.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is None:
        return
    within = F.col("report_date").between(span["first"], span["last"])
    if MONTH in stored_lines.columns:
        within &= F.col(MONTH).between(span["first"].replace(day=1), span["last"])
    same_report = (strip_text("saleyard") == F.col("yard")) & (F.col("report_date") == F.col("day"))
    # Most reports are stored with about as many lines as they are delivered with.
    lines = all_lines(stored_lines.where(within).join(reports, same_report, "left_semi"), new_lines)
    store_totals(lines, path, 2 * new_lines.count())


def refresh_price_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The totals of the stored lines, renewed for every report that the inbox holds.

    Writes ``price_totals`` under ``out_dir``; if it is there already, only the renewal is done.
    """
    wh = Warehouse(spark, data_dir)
    out_dir = out_dir or fresh_work_dir(spark, "totals")
    path = f"{out_dir}/price_totals"
    if not any(_renewals(path).values()):
        store_totals(wh.price_lines(), path, wh.price_lines().count())
    staged = f"{fresh_work_dir(spark, 'totals-staged')}/lines"
    parse.report_lines(wh.report_files()).write.parquet(staged)
    renew_totals(spark.read.parquet(staged), wh.price_lines(with_month=True), path)
    return read_totals(spark, path).drop(MONTH)


def summary_from_totals(spark: SparkSession, path: str, view: DashboardView) -> DataFrame:
    """The market summary of a view (its yards given, or none), from stored totals."""
    chosen = selection.selection_lines(read_totals(spark, path), view)
    return metrics.summary_with_total(metrics.partials_of_totals(chosen), sums=metrics.combined_sums())


def weekly_trend_from_totals(spark: SparkSession, path: str, view: DashboardView) -> DataFrame:
    """The weekly series of a view, from stored totals."""
    chosen = selection.history_scope(read_totals(spark, path), view)
    return metrics.weekly_metrics(metrics.partials_of_totals(chosen), sums=metrics.combined_sums())
