"""Market and completeness jobs over a data folder: price movement between sales, late
report deliveries and regular sale dates missing from the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import market, parse, selection
from paddock.sources.tables import Warehouse


def price_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yard, category and weight range, head-weighted dollars per head at each sale and
    its change from the previous sale, over the normalized stored lines."""
    lines = selection.normalize_lines(Warehouse(spark, data_dir).price_lines())
    return market.price_movement(lines)


def late_reports(spark: SparkSession, data_dir: str, days: int = market.LATE_AFTER_DAYS) -> DataFrame:
    """Per yard, the share of usable inbox report files that landed more than ``days``
    days after their sale."""
    delivery = parse.report_delivery_lag(Warehouse(spark, data_dir).report_files())
    return market.late_reports(delivery, days)


def missing_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular weekly sale dates of each yard that have no stored report, to steer fetching."""
    lines = selection.normalize_lines(Warehouse(spark, data_dir).price_lines())
    return market.missing_sale_dates(lines)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yard and week, each category's share of the heads sold, over the normalized lines."""
    lines = selection.normalize_lines(Warehouse(spark, data_dir).price_lines())
    return market.category_mix(lines)


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and weight range, the low, high and head-weighted dollars per head."""
    lines = selection.normalize_lines(Warehouse(spark, data_dir).price_lines())
    return market.price_spread(lines)


def yard_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yard, week and weight range, dollars per head against the all-yards figure."""
    lines = selection.normalize_lines(Warehouse(spark, data_dir).price_lines())
    return market.yard_price_index(lines)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yard, weight range and calendar month, heads and dollars per head across years."""
    lines = selection.normalize_lines(Warehouse(spark, data_dir).price_lines())
    return market.seasonal_profile(lines)


def prefix_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale prefix, week and weight range, dollars per head against all prefixes."""
    lines = selection.normalize_lines(Warehouse(spark, data_dir).price_lines())
    return market.prefix_premium(lines)


def head_change_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yard and week, reported changes in head numbers beside heads sold."""
    return market.head_change_trend(Warehouse(spark, data_dir).price_lines())
