"""Exchange of the stored tables with other tools, as header CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from paddock.schema import FAVOURITES, FETCH_LEDGER, LINE_COLUMNS, SALE_LINES
from paddock.session import fresh_work_dir
from paddock.sources.sinks import read_csv_table, write_csv_table, write_distinct_lines
from paddock.sources.tables import Warehouse

# The line file's records, with the date as the text written.
LINE_RECORDS = StructType([StructField(f.name, StringType()) if f.name == "report_date" else f for f in SALE_LINES.fields])


def export_csv_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored lines to ``lines.csv`` and the distinct ledger rows to ``ledger.csv``.

    Both are folders of header CSV files under ``out_dir``. Repeated lines are kept. Returns the
    line records as read back.
    """
    wh = Warehouse(spark, data_dir)
    out_dir = out_dir or fresh_work_dir(spark, "csv-store")
    write_csv_table(wh.price_lines(), f"{out_dir}/lines.csv")
    write_csv_table(wh.fetch_ledger().distinct(), f"{out_dir}/ledger.csv")
    return read_csv_table(spark, f"{out_dir}/lines.csv", LINE_RECORDS)


def import_csv_store(spark: SparkSession, lines_csv: str, ledger_csv: str, favourites_csv: str, out_dir: str) -> DataFrame:
    """Load header CSV files of lines, fetch ledger and favourites into a data folder, ``out_dir``.

    Each distinct line is kept once, and favourites are numbered in file order, from 1. A missing file
    counts as empty. Returns the loaded lines.
    """
    table = f"{out_dir}/price_lines.parquet"
    lines = read_csv_table(spark, lines_csv, SALE_LINES)
    write_distinct_lines(lines, table, lines.count())
    read_csv_table(spark, ledger_csv, FETCH_LEDGER).write.mode("overwrite").parquet(f"{out_dir}/fetch_ledger.parquet")
    favourites = read_csv_table(spark, favourites_csv, FAVOURITES, row_number="row_no")
    favourites.write.mode("overwrite").parquet(f"{out_dir}/favourites.parquet")
    return spark.read.parquet(table).select(*LINE_COLUMNS)
