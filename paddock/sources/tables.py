"""The tables of a data folder, each read with its fixed schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paddock.functions.dates import format_report_date
from paddock.schema import LINE_COLUMNS, MONTH, TABLES, TRIMMED_YARD


@dataclass(frozen=True)
class Warehouse:
    """A folder holding one Parquet dataset per table, named ``<table>.parquet``.

    A dataset may be a single file or a folder of files, partitioned or not; the stored line
    table written by :func:`paddock.sources.sinks.write_sale_lines` is read back the same way.
    """

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = TABLES[name]
        return self.spark.read.schema(schema).parquet(self.path(name))

    def price_lines(self, with_month: bool = False) -> DataFrame:
        """The stored report lines, 14 columns.

        ``with_month`` also keeps ``report_month`` where the table is partitioned by it, so that date
        bounds can leave out whole folders, and the trimmed yard where it is stored.
        """
        lines = self.spark.read.parquet(self.path("price_lines"))
        stored = [c for c in (MONTH, TRIMMED_YARD) if with_month and c in lines.columns]
        return lines.select(*LINE_COLUMNS, *stored)

    def report_files(self) -> DataFrame:
        return self.table("report_files")

    def site_listing(self) -> DataFrame:
        return self.table("site_listing")

    def fetch_ledger(self) -> DataFrame:
        """Yards and date labels. An updated ledger holds dates; they are read as labels too."""
        ledger = self.spark.read.parquet(self.path("fetch_ledger"))
        dated = ledger.schema["report_date"].dataType.typeName() == "date"
        return ledger.select("saleyard", format_report_date("report_date").alias("report_date") if dated else "report_date")

    def fetch_requests(self) -> DataFrame:
        return self.table("fetch_requests")

    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    def favourites(self) -> DataFrame:
        return self.table("favourites")
