"""Data-quality views of the stored line table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.names import category_label
from paddock.functions.text import strip_text
from paddock.schema import LINE_COLUMNS, MEASURES
from paddock.session import tasks_for

REPORT_LINE_KEY = ("saleyard", "report_date", "category", "weight_range", "sale_prefix")


def report_coverage(lines: DataFrame) -> DataFrame:
    """Per trimmed yard: lines, lines without a date, distinct report dates, first and last date.

    Lines are first counted per (yard, date), a partial aggregate that leaves one row per
    report, and the per-yard figures are added up from those.
    """
    per_report = lines.groupBy(strip_text("saleyard").alias("saleyard"), "report_date").agg(F.count("*").alias("n"))
    return per_report.groupBy("saleyard").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("report_date").isNull(), F.col("n"))), F.lit(0)).alias("null_date_lines"),
        F.count("report_date").alias("reports"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )


def row_copies(lines: DataFrame) -> DataFrame:
    """Distinct whole rows (NULL equal to NULL) with the number of times each occurs.

    Lines are dealt over as many tasks as their number asks for, since a task holds all distinct rows of its share.
    """
    n_tasks = max(tasks_for(lines.count()), lines.sparkSession.sparkContext.defaultParallelism)
    return lines.repartition(n_tasks, *REPORT_LINE_KEY).groupBy(*LINE_COLUMNS).agg(F.count("*").alias("copies"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Whole-row repeats of the stored table, with their number of copies."""
    return row_copies(lines).where(F.col("copies") > 1)


def conflicting_lines(lines: DataFrame) -> DataFrame:
    """Report lines stored in more than one version: same yard, date and dimensions, other values.

    Whole rows are first reduced to distinct versions with their copy counts; grouping those
    by the line key then counts versions without a distinct-count aggregate.
    """
    return (
        row_copies(lines)
        .groupBy(*REPORT_LINE_KEY)
        .agg(
            F.count("*").alias("versions"),
            F.sum("copies").alias("lines"),
            F.min("avg_per_head").alias("min_avg_per_head"),
            F.max("avg_per_head").alias("max_avg_per_head"),
        )
        .where(F.col("versions") >= 2)
    )


def line_audit(lines: DataFrame) -> DataFrame:
    """Lines that distort or drop out of the published averages, with ``problems``, all that apply.

    * ``no_date``: no day range includes the line.
    * ``no_heads``: its prices carry no weight.
    * ``no_price``: it has heads but lacks an average price, so its heads pull an average down.
    * ``zero_ckg``: no liveweight follows from a price per head and 0 cents per kg.
    * ``disorder``: of minimum, average and maximum, an earlier one is above a later one.

    NaN counts as missing. Repeated lines are listed each time.
    """
    known = {c: F.nanvl(c, F.lit(None).cast("double")) for c in MEASURES}
    heads, ckg, per_head = known["head_count"], known["avg_lwt_ckg"], known["avg_per_head"]
    above = F.lit(False)
    for unit in ("lwt_ckg", "per_head"):
        low, mean, high = (known[f"{part}_{unit}"] for part in ("min", "avg", "max"))
        for earlier, later in ((low, mean), (mean, high), (low, high)):
            above = above | F.coalesce(earlier > later, F.lit(False))
    checks = {
        "no_date": F.col("report_date").isNull(),
        "no_heads": heads.isNull(),
        "no_price": (heads > 0) & (ckg.isNull() | per_head.isNull()),
        "zero_ckg": (ckg == 0) & (per_head > 0),
        "disorder": above,
    }
    problems = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in checks.items()]))
    return lines.select(*LINE_COLUMNS, problems.alias("problems")).where(F.size("problems") > 0)


def category_sheet_labels(lines: DataFrame) -> DataFrame:
    """Each stored category (as stored), its 31-character output label, and whether another
    category shares that label."""
    cats = lines.where(F.col("category").isNotNull()).select("category").distinct()
    labelled = cats.withColumn("label", category_label("category"))
    return labelled.withColumn("shared", F.count("*").over(Window.partitionBy("label")) > 1)


def column_widths(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Display width per column: the longest value text or the column name, plus two.

    One aggregation computes every column's width (overall, or per group of ``by``), then an
    unpivot gives one ``(column, width)`` row each.
    """
    cols = [c for c in lines.columns if c not in by]
    widths = lines.groupBy(*by).agg(
        *[
            (F.greatest(F.coalesce(F.max(F.length(F.col(c).cast("string"))), F.lit(0)), F.lit(len(c))) + 2)
            .cast("int")
            .alias(c)
            for c in cols
        ]
    )
    return widths.unpivot(list(by), cols, "column", "width")


def column_widths_report(lines: DataFrame) -> DataFrame:
    """Widths for the all-rows output (``category`` NULL) and for each category's output."""
    overall = column_widths(lines).select(F.lit(None).cast("string").alias("category"), "column", "width")
    per_category = column_widths(lines.where(F.col("category").isNotNull()), ["category"])
    return overall.unionByName(per_category.select("category", "column", "width"))
