"""Fetch attempts: which downloaded file to keep, what each attempt produced, the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.names import file_extension, report_file_name
from paddock.operators.listing import ledger_pairs
from paddock.functions.text import strip_text

PARTIAL_SUFFIX = ".crdownload"
REPORT_SUFFIXES = (".csv", ".xlsx")


def _is_report(name):
    return F.col(name).endswith(REPORT_SUFFIXES[0]) | F.col(name).endswith(REPORT_SUFFIXES[1])


def landed_by_request(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per request that saw files: file count, partial-download flag, the newest
    fresh report file, and whether a stale one exists.

    A file is fresh when modified strictly after the request start minus one second. The
    newest fresh file wins and a time tie goes to the greatest name. All four aggregates are
    partial (map-side), so a request with very many files is still reduced in parallel.
    """
    started = F.col("started_at") - F.expr("INTERVAL 1 SECOND")
    files = landed.join(requests.select("request_id", "started_at"), "request_id")
    report = _is_report("file_name")
    fresh = report & (F.col("modified_at") > started)
    return files.groupBy("request_id").agg(
        F.count("*").alias("files"),
        F.bool_or(F.col("file_name").endswith(PARTIAL_SUFFIX)).alias("partial"),
        F.max_by(
            F.when(fresh, F.struct("file_name", "modified_at")),
            F.when(fresh, F.struct("modified_at", "file_name")),
        ).alias("winner"),
        F.bool_or(report & ~(F.col("modified_at") > started)).alias("stale"),
    )


def latest_landed(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Per fetch attempt, the file to keep and the name it is saved under.

    No row while any ``.crdownload`` file exists, or when no fresh ``.csv``/``.xlsx`` landed.
    """
    per_request = landed_by_request(requests, landed).where(~F.col("partial") & F.col("winner").isNotNull())
    return requests.join(per_request, "request_id").select(
        "request_id",
        "saleyard",
        "report_date",
        F.col("winner.file_name").alias("file_name"),
        F.col("winner.modified_at").alias("modified_at"),
        report_file_name("saleyard", "report_date", "winner.file_name").alias("target_name"),
    )


def fetch_outcomes(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Every fetch attempt classified as partial, saved_csv, saved_xlsx, stale or none."""
    per_request = landed_by_request(requests, landed)
    ext = file_extension("winner.file_name")
    outcome = (
        F.when(F.coalesce(F.col("partial"), F.lit(False)), F.lit("partial"))
        .when(F.col("winner").isNotNull(), F.concat(F.lit("saved_"), F.substring(ext, 2, 10)))
        .when(F.coalesce(F.col("stale"), F.lit(False)), F.lit("stale"))
        .otherwise(F.lit("none"))
    )
    return requests.join(per_request, "request_id", "left").select(
        "request_id",
        "saleyard",
        "report_date",
        outcome.alias("outcome"),
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
    )


def record_downloads(ledger: DataFrame, landed_reports: DataFrame) -> DataFrame:
    """The ledger after an update: its distinct (yard, date) pairs plus every attempt that
    landed a file. Failed attempts add nothing and stay pending."""
    fetched = landed_reports.select("saleyard", "report_date")
    return ledger_pairs(ledger).unionByName(fetched).distinct()


def new_ledger_rows(stored_pairs: DataFrame, landed_reports: DataFrame) -> DataFrame:
    """Pairs to append to a stored, typed ledger: fetched pairs not already in it (NULL-safe)."""
    have = stored_pairs.select("saleyard", "report_date")
    fetched = landed_reports.select("saleyard", "report_date").distinct()
    cond = [fetched[c].eqNullSafe(have[c]) for c in ("saleyard", "report_date")]
    return fetched.join(have, cond, "left_anti")


def unloaded_downloads(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Ledger reports with no stored line, such as spreadsheet downloads never ingested.

    The stored lines are first reduced to their distinct (yard, date) pairs (a partial
    aggregate, one row per report), so the anti join compares reports, not lines.
    """
    pairs = ledger_pairs(ledger).where(F.col("report_date").isNotNull()).distinct()
    stored = lines.select(strip_text("saleyard").alias("saleyard"), "report_date").distinct()
    return pairs.join(stored, ["saleyard", "report_date"], "left_anti")
