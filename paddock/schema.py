"""Fixed schemas and column names of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Dimension columns of a report line, in table order.
DIMENSIONS = ("category", "weight_range", "sale_prefix")

# Measure columns of a report line, in table order.
MEASURES = (
    "head_count",
    "head_change",
    "min_lwt_ckg",
    "max_lwt_ckg",
    "avg_lwt_ckg",
    "avg_lwt_change",
    "min_per_head",
    "max_per_head",
    "avg_per_head",
)

# The report key, taken from the report's file name.
REPORT_KEY = ("saleyard", "report_date")

# All 14 columns of the stored line table, in order.
LINE_COLUMNS = REPORT_KEY + DIMENSIONS + MEASURES

# Column names as written in a report header, in the order of DIMENSIONS + MEASURES.
REPORT_HEADER_NAMES = (
    "Category",
    "Weight Range",
    "Sale Prefix",
    "Head Count",
    "Head Change",
    "Min Lwt c/kg",
    "Max Lwt c/kg",
    "Avg Lwt c/kg",
    "Avg Lwt Change",
    "Min $/Head",
    "Max $/Head",
    "Avg $/Head",
)

# Report header name -> line table column.
HEADER_TO_COLUMN = dict(zip(REPORT_HEADER_NAMES, DIMENSIONS + MEASURES))

# Line table, ledger and favourites column -> its name in a header CSV file.
CSV_HEADERS = {
    "saleyard": "Saleyard",
    "report_date": "Report Date",
    **{column: name for name, column in HEADER_TO_COLUMN.items()},
    "user": "User",
    **{f"favourite_{i}": f"Favourite_{i}" for i in range(1, 6)},
}

SALE_LINES = StructType(
    [StructField("saleyard", StringType()), StructField("report_date", DateType())]
    + [StructField(c, StringType()) for c in DIMENSIONS]
    + [StructField(c, DoubleType()) for c in MEASURES]
)

REPORT_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

SITE_LISTING = StructType(
    [
        StructField("run_id", LongType()),
        StructField("yard_pos", IntegerType()),
        StructField("saleyard", StringType()),
        StructField("date_pos", IntegerType()),
        StructField("raw_date", StringType()),
    ]
)

FETCH_LEDGER = StructType(
    [StructField("saleyard", StringType()), StructField("report_date", StringType())]
)

# The ledger as stored after an update: one row per (yard, date).
FETCH_LEDGER_TYPED = StructType(
    [StructField("saleyard", StringType()), StructField("report_date", DateType())]
)

FETCH_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("saleyard", StringType()),
        StructField("report_date", DateType()),
        StructField("started_at", TimestampType()),
    ]
)

LANDED_FILES = StructType(
    [
        StructField("request_id", LongType()),
        StructField("file_name", StringType()),
        StructField("modified_at", TimestampType()),
    ]
)

FAVOURITE_SLOTS = tuple(f"favourite_{i}" for i in range(1, 6))

FAVOURITES = StructType(
    [StructField("row_no", LongType()), StructField("user", StringType())]
    + [StructField(c, StringType()) for c in FAVOURITE_SLOTS]
)

# Table name -> schema, for the tables a data folder holds.
TABLES = {
    "price_lines": SALE_LINES,
    "report_files": REPORT_FILES,
    "site_listing": SITE_LISTING,
    "fetch_ledger": FETCH_LEDGER,
    "fetch_requests": FETCH_REQUESTS,
    "landed_files": LANDED_FILES,
    "favourites": FAVOURITES,
}

# Partition column of the stored table: the first day of the report's month.
MONTH = "report_month"

# Column of the stored table that holds the trimmed yard. Filters on yards reach the files through it.
TRIMMED_YARD = "trimmed_yard"

# The stored table as written: the line columns and the partition column. Tables may hold ``TRIMMED_YARD`` too.
STORED_LINES = StructType(SALE_LINES.fields + [StructField(MONTH, DateType())])
