"""Head-weighted price metrics.

With ``h = head_count``, ``c = avg_lwt_ckg`` and ``d = avg_per_head`` over a group of lines
and ``H`` the sum of non-NULL ``h``:

* ``av_lw``       = 100 * sum(d / c * h) / H   (kg per animal)
* ``av_ckg_lw``   = sum(c * h) / H / 100       (dollars per kg)
* ``av_per_head`` = sum(d * h) / H             (dollars per animal)

A term with a NULL factor, or with ``c = 0``, is skipped; an empty sum is 0; when ``H = 0``
all three are 0. Heads without a price therefore stay in the denominator.

All four sums are decomposable, so every aggregation here runs as a partial (map-side)
aggregate followed by a final one, and partial sums can be combined again later (see
:func:`metric_partials` and :func:`combine_partials`). A hot yard or weight range never
gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRICS = ("av_lw", "av_ckg_lw", "av_per_head")

# Partial sums every metric is computed from, and the lines count.
PARTIALS = ("heads", "lw_sum", "ckg_sum", "dollar_sum", "lines")


def _terms(where: Column | None = None) -> dict[str, Column]:
    h, c, d = F.col("head_count"), F.col("avg_lwt_ckg"), F.col("avg_per_head")
    terms = {
        "heads": h,
        "lw_sum": F.when(c != 0, d / c * h),
        "ckg_sum": F.when(c != 0, c * h),
        "dollar_sum": d * h,
        "lines": F.lit(1),
    }
    if where is not None:
        terms = {k: F.when(where, v) for k, v in terms.items()}
    return terms


def partial_sums(where: Column | None = None, suffix: str = "") -> list[Column]:
    """Aggregate expressions for the partial sums, optionally only over rows matching ``where``."""
    out = []
    for name, term in _terms(where).items():
        agg = F.count(term) if name == "lines" else F.coalesce(F.sum(term), F.lit(0.0))
        out.append(agg.alias(name + suffix))
    return out


def combined_sums(suffix: str = "") -> list[Column]:
    """Aggregate expressions that add up partial sums computed earlier."""
    return [
        (F.coalesce(F.sum(n + suffix), F.lit(0)) if n == "lines" else F.coalesce(F.sum(n + suffix), F.lit(0.0))).alias(
            n + suffix
        )
        for n in PARTIALS
    ]


def metrics_from_sums(suffix: str = "", wanted: Sequence[str] = METRICS) -> list[Column]:
    """The three metrics from partial sums; all 0 when the head sum is 0."""
    heads = F.col("heads" + suffix)
    exprs = {
        "av_lw": F.col("lw_sum" + suffix) / heads * 100,
        "av_ckg_lw": F.col("ckg_sum" + suffix) / heads / 100,
        "av_per_head": F.col("dollar_sum" + suffix) / heads,
    }
    return [F.when(heads != 0, exprs[m]).otherwise(F.lit(0.0)).alias(m) for m in wanted]


def metric_partials(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Partial sums per group; combine them later with :func:`combined_sums`."""
    return lines.groupBy(*by).agg(*partial_sums())


def price_totals(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """The sums to store per group. Added up over any groups and divided by the added heads they give the metrics."""
    return metric_partials(lines, by).select(
        *by,
        "lines",
        "heads",
        (F.col("lw_sum") * 100).alias("sum_lw"),
        (F.col("ckg_sum") / 100).alias("sum_ckg_lw"),
        F.col("dollar_sum").alias("sum_per_head"),
    )


def partials_of_totals(totals: DataFrame) -> DataFrame:
    """Stored sums as partial sums, for :func:`combined_sums`."""
    sums = {"lw_sum": F.col("sum_lw") / 100, "ckg_sum": F.col("sum_ckg_lw") * 100, "dollar_sum": F.col("sum_per_head")}
    return totals.withColumns(sums)


def weighted_metrics(lines: DataFrame, by: Sequence[str] = (), wanted: Sequence[str] = METRICS) -> DataFrame:
    """The metrics per group (or over all rows when ``by`` is empty), with heads and lines."""
    sums = lines.groupBy(*by).agg(*partial_sums())
    return sums.select(*by, "lines", "heads", *metrics_from_sums(wanted=wanted))


def summary_with_total(
    selection: DataFrame, by: str = "weight_range", total_label: str = "Grand Total", sums: Sequence[Column] | None = None
) -> DataFrame:
    """Metrics per weight range plus a total row computed from the lines, in one aggregation.

    Where ``selection`` holds partial sums, pass ``combined_sums()`` as ``sums``.

    ``rollup`` expands each row into its group and the total before the partial aggregate,
    so the selection is scanned once. Spark's rollup over no rows yields no rows, which is
    what an empty selection must give.
    """
    sums = selection.rollup(by).agg(*(sums or partial_sums()), F.grouping(by).alias("_total"))
    return order_summary(
        sums.select(
            F.when(F.col("_total") == 1, F.lit(total_label)).otherwise(F.col(by)).alias(by),
            (F.col("_total") == 1).alias("is_total"),
            *metrics_from_sums(),
        )
    )


def order_summary(summary: DataFrame, by: str = "weight_range", partition: Sequence[str] = ()) -> DataFrame:
    """Number the rows: weight ranges in code-point order from 1, the total last."""
    from paddock.operators.selection import ordinal

    pos = ordinal([F.col("is_total"), F.col(by)], partition)
    return summary.select(*partition, pos.alias("pos"), by, "is_total", *METRICS)


def weekly_metrics(
    history: DataFrame, by: Sequence[str] = ("weight_range",), wanted: Sequence[str] = METRICS, sums: Sequence[Column] | None = None
) -> DataFrame:
    """Metrics per Monday-start week and group; groups whose head sum is 0 are left out.

    Where ``history`` holds partial sums, pass ``combined_sums()`` as ``sums``.
    """
    from paddock.operators.selection import with_week

    sums = with_week(history).groupBy("week", *by).agg(*(sums or partial_sums()))
    return sums.where(F.col("heads") != 0).select("week", *by, *metrics_from_sums(wanted=wanted))


def weekly_pivot(weekly: DataFrame, metric: str = "av_per_head", values: Sequence[str] | None = None) -> DataFrame:
    """Weeks as rows and weight ranges as columns; absent cells are NULL.

    Pass ``values`` when the weight ranges are known, to spare Spark the job that finds them.
    """
    grouped = weekly.groupBy("week")
    pivoted = grouped.pivot("weight_range", list(values)) if values is not None else grouped.pivot("weight_range")
    return pivoted.agg(F.first(metric)).orderBy("week")


def format_summary(summary: DataFrame) -> DataFrame:
    """The summary as displayed: each metric as text with thousands separators and two decimals."""
    from paddock.functions.values import format_metric

    keep = [c for c in summary.columns if c not in METRICS]
    return summary.select(*keep, *[format_metric(m).alias(m) for m in METRICS])
