"""Writers for the stored line table, per-category outputs and header CSV tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paddock.functions.dates import format_report_date, parse_label_date
from paddock.functions.names import category_label
from paddock.functions.text import blank_to_null, dimension_text
from paddock.functions.values import parse_measure
from paddock.schema import CSV_HEADERS, DIMENSIONS, LINE_COLUMNS, MONTH, TRIMMED_YARD
from paddock.session import tasks_for

CSV_FORMAT = {"header": True, "quote": '"', "escape": '"'}
CSV_FILE_ROWS = 1_000_000


def with_report_month(lines: DataFrame) -> DataFrame:
    """Add the partition column: the first day of the report's month (NULL for no date)."""
    return lines.withColumn(MONTH, F.trunc("report_date", "month"))


def keeps_trimmed_yards(spark: SparkSession, path: str) -> bool:
    """Whether the files of a stored table hold the trimmed yard; a table without files will."""
    try:
        return TRIMMED_YARD in spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return True
        raise


def with_trimmed_yard(lines: DataFrame) -> DataFrame:
    return lines.withColumn(TRIMMED_YARD, dimension_text("saleyard"))


def write_sale_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store report lines partitioned by report month, sorted by yard and date in each file.

    Month partitions let date-range queries prune whole folders; sorting inside the files
    keeps row-group statistics tight for yard and date filters. The ``rebalance`` hint
    clusters rows by month but lets adaptive execution split a large month into several
    tasks and merge small ones, so no month is written by a single task.

    The trimmed yard is stored beside the yard as written. A filter on it skips row groups by their statistics
    and dictionaries. A table that lacks the column doesn't get it from appended files, since readers
    rely on its being in all of them.
    """
    rows = with_report_month(lines.select(*LINE_COLUMNS))
    (
        (with_trimmed_yard(rows) if mode != "append" or keeps_trimmed_yards(lines.sparkSession, path) else rows)
        .hint("rebalance", MONTH)
        .sortWithinPartitions(MONTH, "saleyard", "report_date")
        .write.mode(mode)
        .partitionBy(MONTH)
        .parquet(path)
    )


def in_date_order(lines: DataFrame, n_rows: int, by: tuple[str, ...] = ("saleyard", *DIMENSIONS)) -> DataFrame:
    """Deals about ``n_rows`` lines over tasks by date, then by the columns ``by``.

    Equal rows meet in one task, as do most lines of a report, and a task has few months. So rows can be made distinct,
    summed by report and written by month without being shuffled again.
    """
    return lines.repartitionByRange(tasks_for(n_rows), "report_date", *by)


def distinct_lines(lines: DataFrame, n_rows: int) -> DataFrame:
    """One copy of each whole row of these lines, about ``n_rows``, which are shuffled once."""
    return in_date_order(lines.select(*LINE_COLUMNS), n_rows).distinct()


def write_distinct_lines(lines: DataFrame, path: str, n_rows: int) -> None:
    """Store one copy of each whole row in place of the table at ``path``, laid out as by :func:`write_sale_lines`."""
    rows = with_trimmed_yard(with_report_month(distinct_lines(lines, n_rows))).sortWithinPartitions(MONTH, "saleyard", "report_date")
    rows.write.mode("overwrite").partitionBy(MONTH).parquet(path)


def write_by_category(lines: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """One output folder per non-null category, split on the full value, in one pass.

    The folder name comes from a copy of the column, so the files keep the value itself, also a blank
    one, which no folder name can hold.

    Returns the label table ``(category, label)`` naming each output by its first 31
    characters; two categories may share a label, never an output.
    """
    rows = lines.where(F.col("category").isNotNull())
    named = rows.withColumn("category_folder", F.col("category"))
    named.hint("rebalance", "category_folder").write.mode(mode).partitionBy("category_folder").parquet(path)
    return rows.select("category").distinct().withColumn("label", category_label("category"))


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write header CSV files, with the column names users see and dates as ``dd/MM/yyyy``.

    Fields are quoted where they need it, with inner quotes doubled, and keep their white space and line
    breaks. NULL, empty text and measures that are not finite are empty fields. Files are kept to
    ``CSV_FILE_ROWS`` rows, since a file whose fields hold line breaks is read by one task.
    """

    def written(f: StructField) -> Column:
        if f.dataType.typeName() == "date":
            return format_report_date(f.name)
        if f.dataType.typeName() == "double":
            return F.when(F.abs(f.name) < float("inf"), F.col(f.name))
        return F.col(f.name)

    out = df.select(*[written(f).alias(CSV_HEADERS.get(f.name, f.name)) for f in df.schema.fields])
    options = {"emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode(mode).options(**CSV_FORMAT, **options, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Adds each row's position in its files, from 1, in the order of the file names.

    ``rows`` must come straight from files that are not split. Only one row per file is ordered.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"))
    files = placed.groupBy("_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file")) - F.col("_rows")
    files = files.select("_file", (before - F.col("_first") + 1).alias("_shift"))
    return placed.join(files, "_file").withColumn(name, F.col("_at") + F.col("_shift")).drop("_file", "_at", "_shift")


def read_csv_table(spark: SparkSession, path: str, schema: StructType, row_number: str | None = None) -> DataFrame:
    """Read header CSV files with a fixed schema, columns matched by header name in any order.

    Dates are read day-first and measures as decimal literals; anything else is NULL there. Text stays as
    written, and an empty field is NULL. An absent path counts as an empty table; columns the file
    lacks are NULL and unknown ones are left out. ``row_number`` names a column for the row's position.
    """
    try:
        rows = spark.read.options(**CSV_FORMAT, multiLine=True).csv(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    if row_number:
        rows = number_rows(rows.drop(row_number), row_number)
    parsers = {"date": parse_label_date, "double": parse_measure, "string": blank_to_null}

    def column(f: StructField) -> Column:
        name = CSV_HEADERS.get(f.name, f.name)
        found = parsers.get(f.dataType.typeName(), F.col)(name) if name in rows.columns else F.lit(None)
        return found.cast(f.dataType).alias(f.name)

    return rows.select(*[column(f) for f in schema.fields])
