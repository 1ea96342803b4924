"""Report-file parsing, entirely with Spark's array and string functions.

A report file is named ``<Yard with _ for spaces>_<dd-mm-yyyy>.csv``; yard and date come
only from the name. Its content is a preamble, a header line starting ``Category,``, body
lines up to the first blank line, then possibly more tables, which are ignored.

Each file is one row; lines are an array column, so finding the header and the body is a
per-row expression and the whole parse is one narrow stage. Only the final ``explode`` turns
body lines into rows. Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.dates import parse_file_date
from paddock.functions.names import NAME_TAIL, file_name_of_path, yard_from_file_name
from paddock.functions.text import blank_to_null, is_blank, strip_text
from paddock.functions.values import parse_measure
from paddock.schema import DIMENSIONS, LINE_COLUMNS, MEASURES, REPORT_HEADER_NAMES

HEADER_MARKER = "Category,"

# Skip reasons, in the order they are tested.
REASONS = ("short_name", "bad_date", "bad_encoding", "no_table", "no_rows")

_LINE_BREAK = "\r\n|\r|\n"


def _fields(line: Column) -> Column:
    return F.split(strip_text(line), ",", -1)


def catalog_files(files: DataFrame) -> DataFrame:
    """Add ``file_name``, ``taken`` and the yard and date a taken name encodes.

    A file is taken when its name ends in ``.csv`` (case counts) and does not start with
    ``combined``. For taken names longer than 15 characters the date is the 10 characters
    before ``.csv`` read as ``dd-MM-yyyy`` and the yard is the rest with ``_`` as spaces.
    """
    name = F.col("file_name")
    decodable = F.col("taken") & (F.length(name) > NAME_TAIL)
    return (
        files.withColumn("file_name", file_name_of_path("path"))
        .withColumn("taken", name.endswith(".csv") & ~name.startswith("combined"))
        .withColumn("saleyard", F.when(decodable, yard_from_file_name(name)))
        .withColumn(
            "report_date",
            F.when(decodable, parse_file_date(F.substring(name, F.length(name) - 13, 10))),
        )
    )


def _evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator.

    The optimizer substitutes a projected expression into every later filter and expression
    that uses it; for the chained array expressions of a parse that multiplies the work per
    file. Columns produced by a generator are plain attributes to the operators above it, so
    each of these is evaluated exactly once per file.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def spread(files: DataFrame) -> DataFrame:
    """Spread a file listing over the cores before parsing, if it arrives in fewer partitions.

    Parsing is CPU-bound per file; a listing read from one small file would otherwise be parsed by
    one task. A listing in more partitions stays as it is, since its size is not known here.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(cores) if files.rdd.getNumPartitions() < cores else files


def split_tables(catalogued: DataFrame) -> DataFrame:
    """Add the file's lines, its header and its body lines.

    ``lines``: the UTF-8 text without a leading byte-order mark, split at CRLF, CR or LF
    (NULL when the bytes are not valid UTF-8). ``header_line``: 1-based number of the first
    line that, trimmed, starts with ``Category,``; 0 when none. ``header``: that line split on
    commas. ``body``: the lines after it up to the first white-space-only line.
    """
    text = F.col("content").cast("string")
    valid = F.is_valid_utf8(text)
    with_lines = _evaluate_once(
        catalogued,
        valid_utf8=valid,
        lines=F.when(valid, F.split(F.regexp_replace(text, "^\ufeff", ""), _LINE_BREAK, -1)),
    )
    lines = F.col("lines")
    header_at = F.coalesce(
        F.array_position(F.transform(lines, lambda l: strip_text(l).startswith(HEADER_MARKER)), True),
        F.lit(0),
    ).cast("int")
    with_header = _evaluate_once(with_lines, header_line=header_at)
    at = F.col("header_line")
    after = F.when(at > 0, F.slice(lines, at + 1, F.greatest(F.size(lines) - at, F.lit(0))))
    with_after = _evaluate_once(
        with_header,
        header=F.when(at > 0, _fields(F.get(lines, at - 1))),
        _after=after,
    )
    stop = F.array_position(F.transform("_after", is_blank), True)
    return _evaluate_once(
        with_after,
        body=F.when(stop > 0, F.slice("_after", 1, stop - 1)).otherwise(F.col("_after")),
    ).drop("_after")


def _kept(line: Column) -> Column:
    return F.size(_fields(line)) >= F.size("header")


def with_reject_reason(tables: DataFrame) -> DataFrame:
    """Add ``reason``: the first skip reason that applies to a taken file, else NULL."""
    name = F.col("file_name")
    return tables.withColumn(
        "reason",
        F.when(F.length(name) <= NAME_TAIL, F.lit("short_name"))
        .when(F.col("report_date").isNull(), F.lit("bad_date"))
        .when(~F.col("valid_utf8"), F.lit("bad_encoding"))
        .when(F.col("header_line") == 0, F.lit("no_table"))
        .when(~F.exists("body", _kept), F.lit("no_rows")),
    )


def inspect_reports(files: DataFrame) -> DataFrame:
    """Taken files with their tables split out and their skip reason (NULL when usable)."""
    taken = catalog_files(files).where(F.col("taken"))
    return with_reject_reason(split_tables(spread(taken)))


def inbox_catalog(files: DataFrame) -> DataFrame:
    """Every inbox file: whether ingestion takes it, and the yard and date its name encodes."""
    return catalog_files(files).select("path", "file_name", "taken", "saleyard", "report_date")


def reject_reports(files: DataFrame) -> DataFrame:
    """Taken files that ingestion skips, each with the first reason that applies."""
    return inspect_reports(files).where(F.col("reason").isNotNull()).select("path", "file_name", "reason")


def _project_fields(fields: Column, header: Column) -> list[Column]:
    out = []
    for name, column in zip(REPORT_HEADER_NAMES, DIMENSIONS + MEASURES):
        value = F.get(fields, F.array_position(header, name).cast("int") - 1)
        out.append((blank_to_null(value) if column in DIMENSIONS else parse_measure(value)).alias(column))
    return out


def explode_lines(inspected: DataFrame) -> DataFrame:
    """Body lines of usable files as typed rows ``(path, line_no, <14 line columns>)``.

    Lines shorter than the header are dropped and longer ones cut; fields go to columns by
    exact header name, unknown columns are ignored and absent ones are NULL. Dimension text
    stays as written (empty is NULL); measures are doubles when they are decimal literals.
    """
    usable_body = F.when(F.col("reason").isNull(), F.col("body"))
    rows = inspected.select(
        "path",
        "header",
        "header_line",
        "saleyard",
        "report_date",
        F.posexplode(usable_body).alias("pos", "line"),
    )
    rows = rows.select(
        "path",
        (F.col("header_line") + 1 + F.col("pos")).cast("int").alias("line_no"),
        "saleyard",
        "report_date",
        "header",
        _fields(F.col("line")).alias("fields"),
    ).where(F.size("fields") >= F.size("header"))
    return rows.select("path", "line_no", "saleyard", "report_date", *_project_fields(F.col("fields"), F.col("header")))


def parse_reports(files: DataFrame) -> DataFrame:
    """Every usable report file's lines, typed, with yard and date from the file name."""
    return explode_lines(inspect_reports(files))


def report_lines(files: DataFrame) -> DataFrame:
    """Parsed lines in the stored table's 14 columns (path and line number left out)."""
    return parse_reports(files).select(*LINE_COLUMNS)


def report_parse_profile(files: DataFrame) -> DataFrame:
    """Validation profile per file with a table: header, body lines kept, dropped or cut,
    and which known columns the header lacks or adds."""
    known = F.array(*[F.lit(n) for n in REPORT_HEADER_NAMES])
    tables = inspect_reports(files).where(F.col("reason").isNull() | (F.col("reason") == "no_rows"))
    kept = F.size(F.filter("body", _kept))
    return tables.select(
        "path",
        "header_line",
        "header",
        F.size("body").alias("body_lines"),
        kept.alias("kept"),
        (F.size("body") - kept).alias("dropped_short"),
        F.size(F.filter("body", lambda l: F.size(_fields(l)) > F.size("header"))).alias("cut_long"),
        F.filter(known, lambda n: ~F.array_contains("header", n)).alias("missing"),
        F.filter("header", lambda f: ~F.array_contains(known, f)).alias("extra"),
    )


def report_delivery_lag(files: DataFrame) -> DataFrame:
    """Days from each usable file's sale date to the UTC date it landed in the inbox."""
    from paddock.functions.dates import utc_date

    usable = inspect_reports(files).where(F.col("reason").isNull())
    return usable.select(
        "path",
        "saleyard",
        "report_date",
        utc_date("modified_at").alias("landed_on"),
    ).withColumn("lag_days", F.datediff("landed_on", "report_date").cast("int"))


def redelivered_files(files: DataFrame) -> DataFrame:
    """File names delivered under two or more paths, with how many distinct contents arrived.

    Contents are compared by SHA-256 digest, so only 32 bytes per file cross the shuffle; the
    first aggregate counts paths per (name, digest), the second adds them up per name.
    """
    per_version = (
        files.select(file_name_of_path("path").alias("file_name"), F.sha2("content", 256).alias("digest"), "modified_at")
        .groupBy("file_name", "digest")
        .agg(F.count("*").alias("n"), F.min("modified_at").alias("first_at"), F.max("modified_at").alias("last_at"))
    )
    return (
        per_version.groupBy("file_name")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def stage_reports(files: DataFrame) -> DataFrame:
    """One pass over the files giving both outcomes of ingestion.

    Rows are ``(path, file_name, reason, line_no, <14 line columns>)``: one row per skipped
    file with its reason and no line, and one row per kept body line of each usable file
    with ``reason`` NULL. Staging both in one frame means the raw contents are read once
    even though rejects and lines go to different outputs.
    """
    inspected = inspect_reports(files)
    items = F.when(F.col("reason").isNull(), F.col("body")).otherwise(F.array(F.lit(None).cast("string")))
    rows = inspected.select(
        "path",
        "file_name",
        "reason",
        "header",
        "header_line",
        "saleyard",
        "report_date",
        F.posexplode(items).alias("pos", "line"),
    )
    fields = F.when(F.col("reason").isNull(), _fields(F.col("line")))
    rows = rows.select(
        "path",
        "file_name",
        "reason",
        F.when(F.col("reason").isNull(), F.col("header_line") + 1 + F.col("pos")).cast("int").alias("line_no"),
        "saleyard",
        "report_date",
        "header",
        fields.alias("fields"),
    ).where(F.col("reason").isNotNull() | (F.size("fields") >= F.size("header")))
    return rows.select(
        "path",
        "file_name",
        "reason",
        "line_no",
        "saleyard",
        "report_date",
        *_project_fields(F.col("fields"), F.col("header")),
    )
