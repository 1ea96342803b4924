"""The reports behind a selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reports_used(selection: DataFrame) -> DataFrame:
    """Distinct non-NULL ``(saleyard, report_date)`` pairs of the selection."""
    return selection.select("saleyard", "report_date").dropna().distinct()


def report_dates_by_yard(used: DataFrame) -> DataFrame:
    """Per yard, its report dates oldest first, written ``7 April 2025`` and joined by ``, ``."""
    return used.groupBy("saleyard").agg(
        F.expr("listagg(date_format(report_date, 'd MMMM yyyy'), ', ') WITHIN GROUP (ORDER BY report_date)").alias(
            "report_dates"
        )
    )
