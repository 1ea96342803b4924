"""Every version of each report line with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.text import strip_text
from paddock.operators import parse
from paddock.schema import LINE_COLUMNS, REPORT_KEY
from paddock.session import fresh_work_dir, tasks_for
from paddock.sources.tables import Warehouse


def line_versions(stored: DataFrame, delivered: DataFrame, files: DataFrame) -> DataFrame:
    """One row per line and unbroken run of a report's versions that hold it, with ``valid_from`` and ``valid_to``.

    A report's versions are its stored lines, if any, then its deliveries in the order they landed. A line is
    valid from the first delivery of its run (null: stored from the start) to the delivery that lacks it (null: still valid).
    Lines without a date have no versions. Yards are trimmed.
    """
    delivered = delivered.withColumn("saleyard", strip_text("saleyard"))
    report = Window.partitionBy("saleyard", "report_date").orderBy("modified_at", "path")
    versions = (
        delivered.select("saleyard", "report_date", "path")
        .distinct()
        .join(files.select("path", "modified_at"), "path")
        .withColumn("version", F.row_number().over(report))
        .withColumn("next_at", F.lead("modified_at").over(report))
    )
    first = versions.where("version = 1").select("saleyard", "report_date", F.col("modified_at").alias("first_at"))
    no_time = F.lit(None).cast("timestamp")
    before = stored.withColumn("saleyard", strip_text("saleyard"))
    before = before.select(*LINE_COLUMNS, F.lit(0).alias("version"), no_time.alias("at"), no_time.alias("next_at"))
    later = delivered.join(versions.select("path", "version", F.col("modified_at").alias("at"), "next_at"), "path")
    held = before.unionByName(later.select(*LINE_COLUMNS, "version", "at", "next_at"))
    # Lines are shuffled once, by report; the steps from here on need no other order.
    held = held.repartition(tasks_for(stored.count() + delivered.count()), *REPORT_KEY).distinct()
    # Versions that follow each other keep the same distance to the line's own count.
    run = F.col("version") - F.row_number().over(Window.partitionBy(*LINE_COLUMNS).orderBy("version"))
    return (
        held.withColumn("run", run)
        .groupBy(*LINE_COLUMNS, "run")
        .agg(F.min_by("at", "version").alias("valid_from"), F.max_by("next_at", "version").alias("valid_to"), F.max("version").alias("last"))
        # A report's stored lines come before its first delivery.
        .join(first, list(REPORT_KEY), "left")
        .select(*LINE_COLUMNS, "valid_from", F.when(F.col("last") == 0, F.col("first_at")).otherwise(F.col("valid_to")).alias("valid_to"))
    )


def line_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of all stored and delivered lines.

    Writes it as ``line_history.parquet`` under ``out_dir`` and the rejected files to ``quarantine``. The rows without
    ``valid_to`` are the lines that count today.
    """
    wh = Warehouse(spark, data_dir)
    out_dir = out_dir or fresh_work_dir(spark, "history")
    parse.stage_reports(wh.report_files()).write.mode("overwrite").parquet(f"{out_dir}/staged")
    staged = spark.read.parquet(f"{out_dir}/staged")
    staged.where("reason is not null").select("path", "file_name", "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    history = line_versions(wh.price_lines(), staged.where("reason is null"), wh.report_files())
    history.write.mode("overwrite").parquet(f"{out_dir}/line_history.parquet")
    return spark.read.parquet(f"{out_dir}/line_history.parquet")
