"""Acquisition jobs: fetch planning, landed downloads and the fetch ledger.

The site listing and the ledger come in; a table of pending reports comes out. Fetching
itself (a browser session against the source site) happens outside Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.operators import landing, listing
from paddock.schema import FETCH_LEDGER, FETCH_LEDGER_TYPED
from paddock.session import fresh_work_dir
from paddock.sources.sinks import read_csv_table
from paddock.sources.tables import Warehouse


def clean_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site listing tidied: trimmed, repeated and empty labels removed, dates parsed."""
    return listing.clean_listing(Warehouse(spark, data_dir).site_listing())


def listing_yard_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing run, the distinct yard names in order of first appearance."""
    return listing.listing_yard_order(Warehouse(spark, data_dir).site_listing())


def write_plan(plan: DataFrame, path: str) -> DataFrame:
    """Store a pending list and return it as stored."""
    plan.write.mode("overwrite").parquet(path)
    return plan.sparkSession.read.parquet(path)


def plan_fetches(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Reports still to fetch: blank yards skipped, each walk stopped at the cutoff, ledger
    reports dropped. The pending list is written as a table and returned as written."""
    wh = Warehouse(spark, data_dir)
    plan = listing.plan_fetches(wh.site_listing(), wh.fetch_ledger())
    return write_plan(plan, out_path or fresh_work_dir(spark, "plan_fetches"))


def plan_fetches_carry_over(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The fetch plan with the carry-over guard on, written as a table."""
    wh = Warehouse(spark, data_dir)
    plan = listing.plan_fetches_carry_over(wh.site_listing(), wh.fetch_ledger())
    return write_plan(plan, out_path or fresh_work_dir(spark, "plan_fetches_carry_over"))


def plan_from_csv_ledger(spark: SparkSession, data_dir: str, ledger_csv: str) -> DataFrame:
    """The fetch plan against a header-CSV ledger (``Saleyard,Report Date``); absent is empty."""
    ledger = read_csv_table(spark, ledger_csv, FETCH_LEDGER)
    return listing.plan_fetches(Warehouse(spark, data_dir).site_listing(), ledger)


def latest_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch attempt, the downloaded file to keep and its target file name."""
    wh = Warehouse(spark, data_dir)
    return landing.latest_landed(wh.fetch_requests(), wh.landed_files())


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch attempt classified by what landed."""
    wh = Warehouse(spark, data_dir)
    return landing.fetch_outcomes(wh.fetch_requests(), wh.landed_files())


def _existing(spark: SparkSession, schema: StructType, read: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``read`` opens, or an empty one if its path does not exist."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def record_downloads(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Update the fetch ledger with every attempt that landed a file.

    The stored ledger (typed, one row per pair) at ``ledger_path`` gets only the pairs it
    lacks appended: those of the data folder's ledger and those just landed. An absent ledger
    counts as empty; one that cannot be read is an error and stays as it is. Returns the updated
    ledger as stored.
    """
    wh = Warehouse(spark, data_dir)
    ledger = _existing(spark, FETCH_LEDGER, wh.fetch_ledger)
    landed = landing.latest_landed(wh.fetch_requests(), wh.landed_files())
    path = ledger_path or fresh_work_dir(spark, "fetch_ledger")
    stored = _existing(spark, FETCH_LEDGER_TYPED, lambda: spark.read.schema(FETCH_LEDGER_TYPED).parquet(path))
    landing.new_ledger_rows(stored, landing.record_downloads(ledger, landed)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def unloaded_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger reports with no stored line."""
    wh = Warehouse(spark, data_dir)
    return landing.unloaded_downloads(wh.fetch_ledger(), wh.price_lines())


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing run and yard, how many reports the fetch plan has pending and their date span."""
    wh = Warehouse(spark, data_dir)
    return listing.fetch_backlog(listing.plan_fetches(wh.site_listing(), wh.fetch_ledger()))
