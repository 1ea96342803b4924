"""Market direction and report completeness: price movement between consecutive sales,
each yard's and each sale prefix's prices against the all-values figure, each category's share of a yard's weekly
heads, weekly price spread, reports that arrive late, and regular sale dates with no stored
report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import week_start
from paddock.functions.text import strip_text
from paddock.operators.metrics import combined_sums, metrics_from_sums, partial_sums

MOVEMENT_KEYS = ("saleyard", "category", "weight_range")

# Days after the sale beyond which a delivered report counts as late.
LATE_AFTER_DAYS = 7

# Share of a yard's sales a weekday must hold to count as one of its regular sale days.
REGULAR_DAY_SHARE = 0.25


def price_movement(lines: DataFrame, by: Sequence[str] = MOVEMENT_KEYS) -> DataFrame:
    """Per group and sale, head-weighted dollars per head and its change from the group's
    previous sale.

    Each sale (a report date) of a group is first reduced to its partial sums, so a yard
    holding a large share of all lines is combined map-side; the window that pairs each
    sale with the previous one then runs over one row per sale. Sales without heads carry
    no price and are left out; lines without a date belong to no sale. ``change_pct`` is
    NULL when the previous price is 0; the first sale of a group has no previous one.
    """
    keys = [*by, "report_date"]
    sales = (
        lines.where(F.col("report_date").isNotNull())
        .groupBy(*keys)
        .agg(*partial_sums())
        .where(F.col("heads") != 0)
        .select(*keys, "heads", *metrics_from_sums(wanted=("av_per_head",)))
    )
    previous = Window.partitionBy(*by).orderBy("report_date")
    prev_price = F.lag("av_per_head").over(previous)
    return (
        sales.withColumn("prev_date", F.lag("report_date").over(previous))
        .withColumn("prev_av_per_head", prev_price)
        .withColumn("change", F.col("av_per_head") - F.col("prev_av_per_head"))
        .withColumn(
            "change_pct",
            F.when(F.col("prev_av_per_head") != 0, F.col("change") / F.col("prev_av_per_head") * 100),
        )
    )


def late_reports(delivery: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per yard: usable report files, how many landed more than ``days`` after their sale,
    that share, and the largest and mean delay in days. Input: rows of
    ``report_delivery_lag``. One partial aggregate per yard."""
    lag = F.col("lag_days")
    return delivery.groupBy("saleyard").agg(
        F.count("*").alias("files"),
        F.count(F.when(lag > days, 1)).alias("late_files"),
        (F.count(F.when(lag > days, 1)) / F.count("*")).alias("late_share"),
        F.max(lag).alias("max_lag_days"),
        F.avg(lag).alias("mean_lag_days"),
    )


def missing_sale_dates(lines: DataFrame, min_share: float = REGULAR_DAY_SHARE) -> DataFrame:
    """Regular sale dates of each yard with no stored report.

    A weekday is regular for a yard when it holds at least two of the yard's report dates
    and at least ``min_share`` of them. Every week from the yard's first to its last sale on
    that weekday is expected to have a sale; the dates without a stored report are returned
    as ``(saleyard, weekday, expected_date)``. Work is per report, not per line: lines are
    reduced to distinct (yard, date) pairs first, and the expected dates grow with each
    yard's selling span, not with the data.
    """
    reports = lines.where(F.col("report_date").isNotNull()).select("saleyard", "report_date").distinct()
    day = F.weekday("report_date")
    per_day = reports.groupBy("saleyard", day.alias("day")).agg(
        F.count("*").alias("sales"),
        F.min("report_date").alias("first_sale"),
        F.max("report_date").alias("last_sale"),
    )
    per_yard = reports.groupBy("saleyard").agg(F.count("*").alias("yard_sales"))
    regular = per_day.join(per_yard, "saleyard").where(
        (F.col("sales") >= 2) & (F.col("sales") >= F.col("yard_sales") * F.lit(min_share))
    )
    expected = regular.select(
        "saleyard",
        F.explode(F.sequence("first_sale", "last_sale", F.expr("INTERVAL 7 DAYS"))).alias("expected_date"),
    )
    missing = expected.join(
        reports.withColumnRenamed("report_date", "expected_date"), ["saleyard", "expected_date"], "left_anti"
    )
    return missing.select("saleyard", F.date_format("expected_date", "EEEE").alias("weekday"), "expected_date")


def category_mix(lines: DataFrame) -> DataFrame:
    """Per yard and Monday-start week, each category's heads and its share of the yard's
    heads that week (NULL when the week has no heads).

    Heads are summed per (yard, week, category) first, a partial aggregate; the weekly
    total is a window over those few rows per yard and week, not over lines.
    """
    per_category = (
        lines.where(F.col("report_date").isNotNull())
        .groupBy("saleyard", week_start("report_date").alias("week"), "category")
        .agg(F.coalesce(F.sum("head_count"), F.lit(0.0)).alias("heads"))
    )
    week_total = F.sum("heads").over(Window.partitionBy("saleyard", "week"))
    return per_category.withColumn("share", F.when(week_total != 0, F.col("heads") / week_total))


def price_spread(lines: DataFrame, by: Sequence[str] = ("weight_range",)) -> DataFrame:
    """Per Monday-start week and group: the lowest minimum and highest maximum dollars per
    head, and the head-weighted minimum, average and maximum.

    Head-weighted values follow the dashboard's rule: a term with a missing price is
    skipped but its heads stay in the denominator. Weeks whose groups have no heads are
    left out. One partial aggregate.
    """
    h = F.col("head_count")
    sums = (
        lines.where(F.col("report_date").isNotNull())
        .groupBy(week_start("report_date").alias("week"), *by)
        .agg(
            F.coalesce(F.sum(h), F.lit(0.0)).alias("heads"),
            F.min("min_per_head").alias("low_per_head"),
            F.max("max_per_head").alias("high_per_head"),
            F.coalesce(F.sum(F.col("min_per_head") * h), F.lit(0.0)).alias("_min_sum"),
            F.coalesce(F.sum(F.col("avg_per_head") * h), F.lit(0.0)).alias("_avg_sum"),
            F.coalesce(F.sum(F.col("max_per_head") * h), F.lit(0.0)).alias("_max_sum"),
        )
        .where(F.col("heads") != 0)
    )
    return sums.select(
        "week",
        *by,
        "heads",
        "low_per_head",
        "high_per_head",
        (F.col("_min_sum") / F.col("heads")).alias("av_min_per_head"),
        (F.col("_avg_sum") / F.col("heads")).alias("av_per_head"),
        (F.col("_max_sum") / F.col("heads")).alias("av_max_per_head"),
    )


def _against_all(lines: DataFrame, part: str) -> DataFrame:
    """Per ``part`` value, Monday-start week and weight range: heads, head-weighted dollars
    per head, and the figure over all values of ``part`` for the same week and weight range.

    Lines are reduced once to partial sums per (part, week, weight range); the all-values
    sums are added up from those few rows, not from lines, and joined back on (week, weight
    range). Groups without heads carry no price and are left out, as in the weekly series.
    """
    keys = ["week", "weight_range"]
    per_part = (
        lines.where(F.col("report_date").isNotNull())
        .groupBy(part, week_start("report_date").alias("week"), "weight_range")
        .agg(*partial_sums())
        .where(F.col("heads") != 0)
    )
    market = per_part.groupBy(*keys).agg(*combined_sums()).select(
        *keys, metrics_from_sums(wanted=("av_per_head",))[0].alias("market_av_per_head")
    )
    parts = per_part.select(part, *keys, "heads", *metrics_from_sums(wanted=("av_per_head",)))
    return parts.join(market, keys).select(part, *keys, "heads", "av_per_head", "market_av_per_head")


def yard_price_index(lines: DataFrame) -> DataFrame:
    """Per yard, Monday-start week and weight range: head-weighted dollars per head, the
    all-yards figure for the same week and weight range, and the yard's figure as a
    percentage of it (NULL when the all-yards figure is 0)."""
    index = F.when(F.col("market_av_per_head") != 0, F.col("av_per_head") / F.col("market_av_per_head") * 100)
    return _against_all(lines, "saleyard").withColumn("index", index)


def prefix_premium(lines: DataFrame) -> DataFrame:
    """Per sale prefix, Monday-start week and weight range: head-weighted dollars per head,
    the figure over all prefixes for the same week and weight range, and the difference in
    dollars per head (the prefix's premium, negative for a discount)."""
    return _against_all(lines, "sale_prefix").withColumn("premium", F.col("av_per_head") - F.col("market_av_per_head"))


def seasonal_profile(lines: DataFrame, by: Sequence[str] = ("saleyard", "weight_range")) -> DataFrame:
    """Per group and calendar month (1 to 12) across all years: heads, head-weighted dollars
    per head, and how many reports and years they come from.

    Sums are partial (map-side); the two distinct counts are planned by Spark as a two-step
    aggregation, so a yard with most of the lines is still reduced in parallel. Groups
    without heads carry no price and are left out.
    """
    sums = (
        lines.where(F.col("report_date").isNotNull())
        .groupBy(*by, F.month("report_date").alias("month"))
        .agg(
            *partial_sums(),
            F.countDistinct("report_date").alias("reports"),
            F.countDistinct(F.year("report_date")).alias("years"),
        )
        .where(F.col("heads") != 0)
    )
    return sums.select(*by, "month", "heads", *metrics_from_sums(wanted=("av_per_head",)), "reports", "years")


def head_change_trend(lines: DataFrame) -> DataFrame:
    """Per yard and Monday-start week, the summed head changes that reports give, and heads sold.

    The change is NULL where no line of the week reports one; heads are then still counted.
    """
    dated = lines.where(F.col("report_date").isNotNull())
    return dated.groupBy(strip_text("saleyard").alias("saleyard"), week_start("report_date").alias("week")).agg(
        F.sum("head_change").alias("head_change"), F.coalesce(F.sum("head_count"), F.lit(0.0)).alias("heads")
    )
