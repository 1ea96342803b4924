"""Where each report stands between the site's listing and the stored table, and a ledger put right by it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.dates import parse_label_date
from paddock.functions.text import strip_text
from paddock.operators import listing, parse
from paddock.plans.acquisition import write_plan
from paddock.session import fresh_work_dir
from paddock.sources.tables import Warehouse

STAGES = ("listed", "fetched", "deliveries", "rejected", "lines")


def track_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (yard, date) that any table knows: whether it was listed and fetched, how many usable and rejected files
    arrived for it and how many lines are stored."""
    wh = Warehouse(spark, data_dir)
    is_usable = F.col("reason").isNull()

    def known(rows: DataFrame, **counts: Column) -> DataFrame:
        """One row per report and source, so that the final shuffle carries no lines."""
        sums = [F.sum(counts.get(stage, F.lit(0)).cast("long")).alias(stage) for stage in STAGES]
        return rows.groupBy(strip_text("saleyard").alias("saleyard"), "report_date").agg(*sums)

    one = F.lit(1)
    sources = [
        known(listing.clean_listing(wh.site_listing()), listed=one),
        known(listing.ledger_pairs(wh.fetch_ledger()), fetched=one),
        known(parse.inspect_reports(wh.report_files()), deliveries=is_usable, rejected=~is_usable),
        known(wh.price_lines(), lines=one),
    ]
    reports = sources[0]
    for source in sources[1:]:
        reports = reports.unionAll(source)
    found = reports.where("report_date is not null").groupBy("saleyard", "report_date").agg(*[F.sum(s).alias(s) for s in STAGES])
    return found.withColumns({stage: F.col(stage) > 0 for stage in ("listed", "fetched")})


def arrived_reports(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The (yard, date) of every report with stored lines or a usable file."""
    usable = parse.inspect_reports(files).where("reason is null")
    both = lines.select("saleyard", "report_date").unionAll(usable.select("saleyard", "report_date"))
    return both.select(strip_text("saleyard").alias("saleyard"), "report_date").where("report_date is not null").distinct()


def repair_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The pending fetches after the ledger was put right: it holds the reports that arrived and no others.

    Writes under ``out_dir``: ``fetch_ledger.parquet``, the ``removed`` entries as they were written, the ``added`` ones
    and the ``pending`` fetches, which are returned. Repairing the repaired ledger changes nothing.
    """
    wh = Warehouse(spark, data_dir)
    out_dir = out_dir or fresh_work_dir(spark, "repaired")
    ledger = f"{out_dir}/fetch_ledger.parquet"
    arrived_reports(wh.price_lines(), wh.report_files()).write.mode("overwrite").parquet(ledger)
    arrived = spark.read.parquet(ledger)
    entries = wh.fetch_ledger().withColumns(
        {"yard": strip_text("saleyard"), "day": parse_label_date(strip_text("report_date"))}
    )
    reports = arrived.select(F.col("saleyard").alias("yard"), F.col("report_date").alias("day"))
    removed = entries.join(reports, ["yard", "day"], "left_anti").select("saleyard", "report_date")
    removed.write.mode("overwrite").parquet(f"{out_dir}/removed")
    added = reports.join(entries.select("yard", "day"), ["yard", "day"], "left_anti").toDF("saleyard", "report_date")
    added.write.mode("overwrite").parquet(f"{out_dir}/added")
    return write_plan(listing.plan_fetches(wh.site_listing(), Warehouse(spark, out_dir).fetch_ledger()), f"{out_dir}/pending")
