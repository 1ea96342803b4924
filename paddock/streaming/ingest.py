"""Incremental ingest: report files as they arrive, each once, appending only new rows.

Each delivery lands in its own subfolder, so the same file name under a new folder is a new path and is
parsed again, while the source's log and the checkpoint make sure every path is processed once across stops and
restarts. Each micro-batch is parsed and de-duplicated, then anti-joined (NULL-safe, all 14 columns) against the
stored rows of the reports it touches, and only the missing rows are appended. Replaying a batch after a failure
therefore adds nothing. No watermark is used: reports months late are normal and must count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators import parse
from paddock.schema import LINE_COLUMNS, MONTH, REPORT_FILES, STORED_LINES
from paddock.sources.compaction import finish_merges
from paddock.sources.inbox import move_files
from paddock.sources.sinks import write_distinct_lines, write_sale_lines
from paddock.streaming.inbox_source import InboxSource

# Seconds between two looks at the inbox while a query keeps running.
INTERVAL = 60


def init_table(lines: DataFrame, table_path: str) -> None:
    """Create the stored table from existing lines, one copy of each whole row."""
    write_distinct_lines(lines, table_path, lines.count())


def missing_rows(batch_lines: DataFrame, table_path: str) -> DataFrame:
    """The batch's distinct rows that the stored table at ``table_path`` lacks.

    A stored row can only equal a new row of the same report, so the stored side is narrowed before
    the NULL-safe anti join on all 14 columns: the batch's months prune ``report_month`` folders (their
    number is bounded by the calendar), its first and last date reach the Parquet scan, and a semi join on the batch's (yard, date) keys, of
    the type Spark finds fit, leaves only rows of reports delivered again.
    """
    spark = batch_lines.sparkSession
    new = batch_lines.select(*LINE_COLUMNS).distinct()
    month = F.trunc("report_date", "month").alias("month")
    spans = new.groupBy(month).agg(F.min("report_date").alias("first"), F.max("report_date").alias("last")).collect()
    dated = [span for span in spans if span["month"] is not None]
    scope = F.lit(False)
    if dated:
        within = F.col("report_date").between(min(s["first"] for s in dated), max(s["last"] for s in dated))
        scope = F.col(MONTH).isin([s["month"] for s in dated]) & within
    stored = spark.read.schema(STORED_LINES).parquet(table_path)
    have = stored.where(scope | F.col(MONTH).isNull() if len(dated) < len(spans) else scope)
    keys = new.select(F.col("saleyard").alias("k_yard"), F.col("report_date").alias("k_date")).distinct()
    same_report = F.col("saleyard").eqNullSafe(F.col("k_yard")) & F.col("report_date").eqNullSafe(F.col("k_date"))
    have = have.select(*LINE_COLUMNS).join(keys, same_report, "left_semi")
    cond = [new[c].eqNullSafe(have[c]) for c in LINE_COLUMNS]
    return new.join(have, cond, "left_anti")


def append_new_rows(batch_lines: DataFrame, table_path: str) -> None:
    """Append the batch's distinct rows that the stored table lacks (see :func:`missing_rows`),
    clustered by month and sorted by yard and date like the rest of the table."""
    write_sale_lines(missing_rows(batch_lines, table_path), table_path, "append")


def _process_batch(table_path: str, quarantine_path: str, staging_path: str, inbox_dir: str, archive_dir: str | None):
    def run(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        # Parse once into a written table: the raw files are read a single time, and the
        # later steps (rejects, date list, key check, append) restart from it, not from the
        # inbox, if a task or executor is lost. A replayed batch rewrites it first.
        parse.stage_reports(files).write.mode("overwrite").parquet(staging_path)
        staged = spark.read.parquet(staging_path)
        rejects = staged.where(F.col("reason").isNotNull()).select("path", "file_name", "reason")
        rejects.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        append_new_rows(staged.where(F.col("reason").isNull()), table_path)
        if archive_dir:
            move_files(staged.select("path").distinct(), inbox_dir, archive_dir)

    return run


def ingest_stream(
    spark: SparkSession,
    inbox_dir: str,
    table_path: str,
    checkpoint_path: str,
    quarantine_path: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    staging_path: str | None = None,
    packed: bool = False,
) -> StreamingQuery:
    """Start the incremental ingest of every report under ``inbox_dir``.

    The inbox holds ``.csv`` files, found in all its subfolders; a file must be complete when it gets its name
    there. With ``packed`` the inbox holds Parquet files instead, each a delivery with a row
    ``(path, modified_at, length, content)`` for every report file.

    ``table_path`` must already hold the stored table (see :func:`init_table`). With ``archive_dir`` processed
    files are moved there once their rows are stored, which keeps the listing as small as the backlog.

    ``available_now`` processes what is there and stops, otherwise the query keeps running and looks for new
    files every ``INTERVAL`` seconds. ``max_files_per_trigger`` bounds each batch; raw files that are processed with
    ``available_now`` form one batch, whatever their number. ``staging_path`` holds each micro-batch's parsed
    rows while it is processed (default: ``<checkpoint_path>-staged``).
    """
    finish_merges(spark, table_path)
    checkpoint_path = checkpoint_path.rstrip("/")
    staging_path = staging_path or f"{checkpoint_path}-staged"
    if packed:
        reader = spark.readStream.format("parquet").schema(REPORT_FILES)
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if archive_dir:
            reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    else:
        spark.dataSource.register(InboxSource)
        reader = spark.readStream.format(InboxSource.name()).option("log", f"{checkpoint_path}/inbox")
        if max_files_per_trigger and not available_now:
            reader = reader.option("maxFiles", str(max_files_per_trigger))
        if archive_dir:
            reader = reader.option("archive", archive_dir)
    process = _process_batch(table_path, quarantine_path, staging_path, inbox_dir, None if packed else archive_dir)
    writer = reader.load(inbox_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{INTERVAL} seconds"}
    return writer.trigger(**trigger).start()
