"""Batch ingestion: parse inbox report files and merge their lines into the stored table.

Lines merge by whole row: two rows are the same when all 14 columns are equal, NULL equal
to NULL, and one copy of each is kept. A corrected line (same report and dimensions, other
values) is a different row and is kept beside the old one. Reports of any age are taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.text import strip_text
from paddock.operators import parse
from paddock.schema import LINE_COLUMNS, SALE_LINES
from paddock.session import fresh_work_dir
from paddock.sources.compaction import finish_merges
from paddock.sources.inbox import move_files, read_inbox
from paddock.sources.sinks import write_by_category, write_distinct_lines
from paddock.sources.tables import Warehouse
from paddock.streaming.ingest import append_new_rows


def inbox_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inbox file: whether ingestion takes it, and the yard and date its name encodes."""
    return parse.inbox_catalog(Warehouse(spark, data_dir).report_files())


def reject_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox report files ingestion skips, each with the first reason that applies."""
    return parse.reject_reports(Warehouse(spark, data_dir).report_files())


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable inbox report file parsed into typed lines."""
    return parse.parse_reports(Warehouse(spark, data_dir).report_files())


def report_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation profile per report file with a table."""
    return parse.report_parse_profile(Warehouse(spark, data_dir).report_files())


def report_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each usable report's sale date and its landing in the inbox."""
    return parse.report_delivery_lag(Warehouse(spark, data_dir).report_files())


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names delivered more than once, with how many distinct contents arrived."""
    return parse.redelivered_files(Warehouse(spark, data_dir).report_files())


def all_lines(stored: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The rows of stored and new lines together, repeated ones too."""
    return stored.select(*LINE_COLUMNS).unionByName(new_lines.select(*LINE_COLUMNS))


def merge_lines(stored: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The distinct rows of stored and new lines together.

    ``distinct`` runs as a partial aggregate before the shuffle, so repeated rows (a report
    delivered many times) collapse where they are read, not in one task.
    """
    return all_lines(stored, new_lines).distinct()


def ingest_files(
    files: DataFrame,
    stored: DataFrame,
    out_dir: str,
    archive: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Ingest a listing of inbox files ``(path, modified_at, length, content)``.

    Writes under ``out_dir``: ``quarantine`` (rejected files and reasons), ``price_lines``
    (the merged table, partitioned by report month) and ``by_category`` (one folder per full
    category value). The raw contents are parsed once and staged as a written table under
    ``out_dir``, which also cuts the lineage to the inbox. ``archive``
    receives all processed paths, rejected ones too, only after the table write has committed. If no file
    yields a line nothing is written to the table and the stored lines are returned as
    they stand. Returns the stored table as written.
    """
    spark = files.sparkSession
    parse.stage_reports(files).write.mode("overwrite").parquet(f"{out_dir}/staged")
    staged = spark.read.parquet(f"{out_dir}/staged")
    rejects = staged.where(F.col("reason").isNotNull()).select("path", "file_name", "reason")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    lines = staged.where(F.col("reason").isNull())
    if lines.isEmpty():
        if archive is not None:
            archive(staged.select("path").distinct())
        return stored.select(*LINE_COLUMNS)
    table = f"{out_dir}/price_lines.parquet"
    write_distinct_lines(all_lines(stored, lines), table, stored.count() + lines.count())
    written = spark.read.parquet(table).select(*LINE_COLUMNS)
    write_by_category(written, f"{out_dir}/by_category").write.mode("overwrite").parquet(
        f"{out_dir}/category_labels"
    )
    if archive is not None:
        archive(staged.select("path").distinct())
    return written


def ingest_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the data folder's inbox files into its stored lines; return the merged table.

    The inbox is a table here, so its processed files are archived as a list of paths, ``archived``.
    """
    wh = Warehouse(spark, data_dir)
    out_dir = out_dir or fresh_work_dir(spark, "ingest")
    archive = lambda paths: paths.write.mode("overwrite").parquet(f"{out_dir}/archived")
    return ingest_files(wh.report_files(), wh.price_lines(), out_dir, archive)


def latest_deliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``path``, ``saleyard`` and ``report_date`` of the file that counts for each delivered report.

    That is the one that landed last; between files of the same time, the last path.
    """
    delivered = lines.select("path", "saleyard", "report_date").distinct().join(files.select("path", "modified_at"), "path")
    newest = F.max_by("path", F.struct("modified_at", "path")).alias("path")
    return delivered.groupBy("saleyard", "report_date").agg(newest)


def replace_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored lines with every report that was delivered again replaced by its latest delivery.

    Stored lines of a delivered yard (trimmed) and date go, also those the new delivery lacks; lines
    without a date stay. Whole rows are kept once. Writes ``price_lines.parquet`` and the rejected files,
    which replace nothing, to ``quarantine`` under ``out_dir``. Returns the table as written.
    """
    wh = Warehouse(spark, data_dir)
    out_dir = out_dir or fresh_work_dir(spark, "corrections")
    parse.stage_reports(wh.report_files()).write.mode("overwrite").parquet(f"{out_dir}/staged")
    staged = spark.read.parquet(f"{out_dir}/staged")
    rejects = staged.where(F.col("reason").isNotNull()).select("path", "file_name", "reason")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    lines = staged.where(F.col("reason").isNull())
    latest = latest_deliveries(lines, wh.report_files())
    reports = latest.select(F.col("saleyard").alias("yard"), F.col("report_date").alias("date"))
    same_report = (strip_text("saleyard") == F.col("yard")) & (F.col("report_date") == F.col("date"))
    others = wh.price_lines().join(reports, same_report, "left_anti")
    table = f"{out_dir}/price_lines.parquet"
    newest = lines.join(latest.select("path"), "path", "left_semi")
    write_distinct_lines(all_lines(others, newest), table, wh.price_lines().count() + lines.count())
    return spark.read.parquet(table).select(*LINE_COLUMNS)


def ingest_inbox(
    spark: SparkSession,
    inbox_dir: str,
    stored_path: str | None,
    out_dir: str,
    archive_dir: str | None = None,
) -> DataFrame:
    """Batch-ingest an inbox folder: read every file with its name and bytes, merge into the
    stored table at ``stored_path`` (absent counts as empty), write under ``out_dir`` and,
    after the table commits, move the processed files to ``archive_dir``."""
    files = read_inbox(spark, inbox_dir, "*.csv")
    stored = spark.read.schema(SALE_LINES).parquet(stored_path) if stored_path else spark.createDataFrame([], SALE_LINES)
    archive = (lambda paths: move_files(paths, inbox_dir, archive_dir)) if archive_dir else None
    return ingest_files(files, stored, out_dir, archive)


def append_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table_path: str,
    work_dir: str,
    archive_dir: str | None = None,
) -> DataFrame:
    """Batch-ingest an inbox folder into a stored table this library wrote, appending only
    the rows it lacks.

    The full merge of :func:`ingest_inbox` rewrites and de-duplicates the whole table, a
    shuffle of all history on every run. A table written by :func:`write_sale_lines` or
    ``init_table`` already holds one copy of each row, so here the inbox is parsed once into
    ``work_dir`` (rejects to ``work_dir/quarantine``) and only the missing rows are appended,
    with the same narrowed anti join as the incremental stream: the stored side is read
    only for the reports the inbox touches. Files move to ``archive_dir`` after the append
    commits. Returns the stored table.
    """
    finish_merges(spark, table_path)
    files = read_inbox(spark, inbox_dir, "*.csv")
    parse.stage_reports(files).write.mode("overwrite").parquet(f"{work_dir}/staged")
    staged = spark.read.parquet(f"{work_dir}/staged")
    staged.where(F.col("reason").isNotNull()).select("path", "file_name", "reason").write.mode("overwrite").parquet(
        f"{work_dir}/quarantine"
    )
    lines = staged.where(F.col("reason").isNull())
    if not lines.isEmpty():
        append_new_rows(lines, table_path)
    if archive_dir:
        move_files(staged.select("path").distinct(), inbox_dir, archive_dir)
    return spark.read.parquet(table_path).select(*LINE_COLUMNS)
