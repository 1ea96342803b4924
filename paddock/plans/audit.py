"""Data-quality jobs over a data folder's stored line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import quality
from paddock.sources.tables import Warehouse


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yard: reports and lines held, lines without a date, first and last report date."""
    return quality.report_coverage(Warehouse(spark, data_dir).price_lines())


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats in the stored table, with how many copies of each exist."""
    return quality.duplicate_lines(Warehouse(spark, data_dir).price_lines())


def conflicting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines stored in more than one version."""
    return quality.conflicting_lines(Warehouse(spark, data_dir).price_lines())


def line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines that distort or drop out of the averages, each with all its problems."""
    return quality.line_audit(Warehouse(spark, data_dir).price_lines())


def category_sheet_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's 31-character output label and whether it is shared."""
    return quality.category_sheet_labels(Warehouse(spark, data_dir).price_lines())


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display width per column of the stored lines, overall and per category."""
    return quality.column_widths_report(Warehouse(spark, data_dir).price_lines())
