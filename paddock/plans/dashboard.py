"""Dashboard jobs: the selection, summaries, weekly series, options, reports used and exports.

Every job takes ``(spark, data_dir)`` and an optional :class:`DashboardView`. Without one,
:func:`default_view` opens the dashboard as of midnight after the latest stored report, over
the default 7-day range, for the user on the first row of the favourites table.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.operators import facets, metrics, reports, selection
from paddock.operators.metrics import METRICS
from paddock.operators.selection import DAY_RANGES, DashboardView
from paddock.schema import FAVOURITE_SLOTS, LINE_COLUMNS, MONTH
from paddock.session import fresh_work_dir
from paddock.sources.sinks import write_by_category
from paddock.sources.tables import Warehouse

# Keys that the all-yards summary is dealt over when users without favourites meet it.
SUMMARY_SLOTS = 16


def latest_report_date(lines: DataFrame) -> dt.date | None:
    """The latest report date of stored lines.

    Where they are stored by month and keep that column, the names of the table's folders give the latest
    month, and only that month is read; an older one follows only if a folder holds no lines.
    """
    latest = F.max("report_date")
    if MONTH not in lines.columns:
        return lines.agg(latest).first()[0]
    months = {found[1] for file in lines.inputFiles() if (found := re.search(rf"/{MONTH}=([0-9-]{{10}})/", file))}
    for month in sorted(months, reverse=True):
        found = lines.where(F.col(MONTH) == F.lit(dt.date.fromisoformat(month))).agg(latest).first()[0]
        if found:
            return found
    return None


def after_latest_report(lines: DataFrame) -> dt.datetime:
    """Midnight at the start of the day after the latest report."""
    latest = latest_report_date(lines)
    return dt.datetime.combine((latest or dt.date(1970, 1, 1)) + dt.timedelta(days=1), dt.time(0))


def default_view(wh: Warehouse, days: int = 7) -> DashboardView:
    """The view a user first sees: as of midnight after the latest stored report date, the
    first-listed user's favourites as yard filter, no other filter."""
    as_of = after_latest_report(wh.price_lines(with_month=True))
    first = wh.favourites().orderBy("row_no").first()
    if first is None or first["user"] is None:
        return DashboardView(as_of=as_of, days=days)
    yards = tuple(first[slot] for slot in FAVOURITE_SLOTS if first[slot])
    return DashboardView(as_of=as_of, days=days, user=first["user"], favourite_yards=yards)


def _load(spark: SparkSession, data_dir: str, view: DashboardView | None):
    wh = Warehouse(spark, data_dir)
    view = selection.resolve_view(view, wh.favourites()) if view else default_view(wh)
    return wh, view, selection.normalize_lines(wh.price_lines(with_month=True))


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored lines as the analytics read them: dimensions trimmed, NULL text as ``nan``."""
    return selection.normalize_lines(Warehouse(spark, data_dir).price_lines())


def user_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's favourite yards in slot order, from that user's first row."""
    return selection.user_favourites(Warehouse(spark, data_dir).favourites())


def selection_lines(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """Normalized lines in the trailing day range passing the yard, category, weight and prefix filters."""
    _, view, lines = _load(spark, data_dir, view)
    return selection.selection_lines(lines, view)


def market_summary(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """Head-weighted metrics per weight range of the selection, with a grand total row."""
    _, view, lines = _load(spark, data_dir, view)
    return metrics.summary_with_total(selection.selection_lines(lines, view))


def summary_table_text(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """The summary as displayed: metrics as text, thousands separated, two decimals."""
    return metrics.format_summary(market_summary(spark, data_dir, view))


def summary_all_ranges(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """The summary for all five day ranges in one pass over the widest range.

    The ranges nest, so each line feeds the conditional sums of every range it falls in; one
    rollup produces every (range, weight range) group and every total. A range whose
    selection is empty has no rows.
    """
    _, view, lines = _load(spark, data_dir, view)
    widest = view.with_days(max(DAY_RANGES))
    base = selection.selection_lines(lines, widest)
    aggs = []
    for d in DAY_RANGES:
        aggs += metrics.partial_sums(F.col("report_date") >= F.lit(view.with_days(d).first_date), suffix=f"_{d}")
    sums = base.rollup("weight_range").agg(*aggs, F.grouping("weight_range").alias("_total"))
    per_range = F.array(
        *[
            F.struct(F.lit(d).alias("days"), F.col(f"lines_{d}").alias("lines"), *metrics.metrics_from_sums(f"_{d}"))
            for d in DAY_RANGES
        ]
    )
    long = sums.select(
        F.when(F.col("_total") == 1, F.lit("Grand Total")).otherwise(F.col("weight_range")).alias("weight_range"),
        (F.col("_total") == 1).alias("is_total"),
        F.explode(per_range).alias("r"),
    ).where(F.col("r.lines") > 0)
    flat = long.select("r.days", "weight_range", "is_total", *[F.col(f"r.{m}").alias(m) for m in METRICS])
    return metrics.order_summary(flat, partition=["days"])


def summary_per_user(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """The summary for every user's favourite yards, in one run."""
    wh, view, lines = _load(spark, data_dir, view)
    return summarise_users(lines, wh.favourites(), view)


def summarise_users(lines: DataFrame, favourites: DataFrame, view: DashboardView) -> DataFrame:
    """The summary of normalized lines in the view's day range for every user's favourite yards.

    Lines in the day range are first reduced to partial sums per (yard, weight range); only
    those few rows meet the (user, yard) favourites, and the per-user sums are added up from
    them. A user without favourites gets the all-yards summary, joined on a key that splits its rows.
    """
    partials = metrics.metric_partials(selection.trailing_days(lines, view), ["saleyard", "weight_range"])
    favs = selection.user_favourites(favourites).select("user", "saleyard").distinct()
    per_user = (
        partials.join(favs, "saleyard")
        .groupingSets([["user", "weight_range"], ["user"]], "user", "weight_range")
        .agg(*metrics.combined_sums(), F.grouping("weight_range").alias("_total"))
    )
    listed = per_user.select(
        "user",
        F.when(F.col("_total") == 1, F.lit("Grand Total")).otherwise(F.col("weight_range")).alias("weight_range"),
        (F.col("_total") == 1).alias("is_total"),
        *metrics.metrics_from_sums(),
    )
    everyone = (
        partials.rollup("weight_range")
        .agg(*metrics.combined_sums(), F.grouping("weight_range").alias("_total"))
        .select(
            F.when(F.col("_total") == 1, F.lit("Grand Total")).otherwise(F.col("weight_range")).alias("weight_range"),
            (F.col("_total") == 1).alias("is_total"),
            *metrics.metrics_from_sums(),
        )
    )
    slot = F.pmod(F.hash("weight_range"), F.lit(SUMMARY_SLOTS))
    unlisted = favourites.select("user").distinct().join(favs.select("user").distinct(), "user", "left_anti")
    slots = unlisted.select("user", F.explode(F.sequence(F.lit(0), F.lit(SUMMARY_SLOTS - 1))).alias("slot"))
    everyone_else = slots.join(everyone.withColumn("slot", slot), "slot").select(*listed.columns)
    listed = listed.unionByName(everyone_else)
    return metrics.order_summary(listed, partition=["user"])


def yard_category_summary(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """Head-weighted metrics per (yard, category) of the selection, with line and head counts."""
    _, view, lines = _load(spark, data_dir, view)
    return metrics.weighted_metrics(selection.selection_lines(lines, view), ["saleyard", "category"])


def facet_options(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """The cascading filter choices for the view."""
    _, view, lines = _load(spark, data_dir, view)
    return facets.facet_options(lines, view)


def reports_used(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """Per yard of the selection, its report dates oldest first, in words."""
    _, view, lines = _load(spark, data_dir, view)
    return reports.report_dates_by_yard(reports.reports_used(selection.selection_lines(lines, view)))


def _weekly(lines: DataFrame, view: DashboardView, by: Sequence[str], wanted: Sequence[str] = METRICS) -> DataFrame:
    if selection.selection_lines(lines, view).isEmpty():
        return metrics.weekly_metrics(selection.history_scope(lines, view).limit(0), by, wanted)
    return metrics.weekly_metrics(selection.history_scope(lines, view), by, wanted)


def weekly_trend(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """Metrics per Monday-start week and weight range from the series floor, with the view's
    filters but no day range; nothing when the selection itself is empty."""
    _, view, lines = _load(spark, data_dir, view)
    return _weekly(lines, view, ["weight_range"])


def weekly_trend_by_yard(spark: SparkSession, data_dir: str, view: DashboardView | None = None) -> DataFrame:
    """The weekly series per week, yard and weight range."""
    _, view, lines = _load(spark, data_dir, view)
    return _weekly(lines, view, ["saleyard", "weight_range"])


def weekly_pivot(
    spark: SparkSession, data_dir: str, view: DashboardView | None = None, metric: str = "av_per_head"
) -> DataFrame:
    """The weekly series of one metric as a matrix: a row per week, a column per weight range."""
    _, view, lines = _load(spark, data_dir, view)
    weekly = _weekly(lines, view, ["weight_range"], [metric])
    columns = weekly.select("weight_range").distinct().orderBy("weight_range").collect()
    return metrics.weekly_pivot(weekly, metric, [row["weight_range"] for row in columns])


def export_detail(lines: DataFrame, view: DashboardView, all_filters: bool = False) -> DataFrame:
    """The detail rows of an export.

    With ``all_filters`` it is the selection. Otherwise it is every line dated on one of the
    selection's dates and sold at one of its yards, the two tests made independently, so
    other categories and yard-date pairs absent from the selection can enter. Both key sets
    are distinct values of the selection; the scan also carries the selection's own date
    bound and yard list, which every such row satisfies, so it stays pruned.
    """
    sel = selection.selection_lines(lines, view)
    if all_filters:
        return sel
    dates = sel.select("report_date").distinct()
    yards = sel.select("saleyard").distinct()
    scope = selection.filter_dimensions(selection.trailing_days(lines, view), view.yard_filter)
    return scope.join(dates, "report_date", "left_semi").join(yards, "saleyard", "left_semi").select(*LINE_COLUMNS)


def stage_scope(lines: DataFrame, view: DashboardView, first_date: dt.date) -> DataFrame | None:
    """The lines at the view's yards from ``first_date`` on, written to a table of this run's own.

    Everything a run shows or exports lies in it, so the stored lines are read once. The same pass counts
    the lines that the view selects; without any, there is no table and the result is ``None``.
    """
    since = F.col("report_date") >= F.lit(first_date)
    bound = selection.month_bound(lines, first_date)
    scope = lines.where(since if bound is None else bound & since).select(*LINE_COLUMNS)
    selected = Observation()
    path = f"{fresh_work_dir(lines.sparkSession, 'scope')}/lines"
    counted = selection.filter_dimensions(scope, view.yard_filter).observe(
        selected, F.count_if(selection.is_selected(view)).alias("lines")
    )
    counted.write.parquet(path)
    return lines.sparkSession.read.schema(scope.schema).parquet(path) if selected.get.get("lines") else None


def write_export(summary: DataFrame, detail: DataFrame, out_dir: str) -> None:
    """Write the summary, the detail rows and the detail split by full category value.

    The detail is computed once and written; the per-category split and its labels are read
    from that written table, so they neither recompute the selection nor depend on cached
    blocks that a lost executor would take with it.
    """
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    detail.write.mode("overwrite").parquet(f"{out_dir}/detail")
    written = detail.sparkSession.read.parquet(f"{out_dir}/detail")
    labels = write_by_category(written, f"{out_dir}/by_category")
    labels.write.mode("overwrite").parquet(f"{out_dir}/category_labels")


def export_report(
    spark: SparkSession,
    data_dir: str,
    view: DashboardView | None = None,
    all_filters: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the current view and return the detail rows as written.

    Writes ``summary``, ``detail``, ``by_category`` (one folder per full category value) and
    ``category_labels`` (each category's 31-character sheet label) under ``out_dir``, a new
    folder under the checkpoint root when not given. An empty selection writes nothing.
    """
    _, view, lines = _load(spark, data_dir, view)
    scope = stage_scope(lines, view, view.first_date)
    if scope is None:
        return export_detail(lines, view, all_filters).limit(0)
    out_dir = out_dir or fresh_work_dir(spark, "export")
    summary = metrics.summary_with_total(selection.selection_lines(scope, view))
    write_export(summary, export_detail(scope, view, all_filters), out_dir)
    return spark.read.parquet(f"{out_dir}/detail")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    view: DashboardView | None = None,
    all_filters: bool = False,
    wanted: Sequence[str] = ("av_per_head",),
    out_dir: str | None = None,
) -> DataFrame:
    """One dashboard run: summary, export, weekly series and reports used, from one load.

    The stored lines are read once, from the start of the day range or of the weekly series, whichever is
    earlier; every output is made from that copy. Returns the summary as written. An empty selection
    writes nothing.
    """
    _, view, lines = _load(spark, data_dir, view)
    scope = stage_scope(lines, view, min(view.first_date, view.floor) if wanted else view.first_date)
    if scope is None:
        return metrics.summary_with_total(selection.selection_lines(lines, view)).limit(0)
    out_dir = out_dir or fresh_work_dir(spark, "dashboard")
    sel = selection.selection_lines(scope, view)
    write_export(metrics.summary_with_total(sel), export_detail(scope, view, all_filters), out_dir)
    if wanted:
        weekly = metrics.weekly_metrics(selection.history_scope(scope, view), ["weight_range"], wanted)
        weekly.write.mode("overwrite").parquet(f"{out_dir}/weekly")
    used = reports.report_dates_by_yard(reports.reports_used(sel))
    used.write.mode("overwrite").parquet(f"{out_dir}/reports_used")
    return spark.read.parquet(f"{out_dir}/summary")
