"""Merging of the small files that each ingest adds to the stored line table.

Months with more files than their size calls for are written again, with few files, into a hidden folder of
the table. Once that copy is complete, a note of the files it replaces is written; from then on the merge is bound
to happen. Each month's old files move into the hidden folder and its new ones take their place. If that stops
halfway, every row is still in one of the two places, and ``finish_merges`` does the rest.
"""

from __future__ import annotations

import math
import uuid
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.schema import LINE_COLUMNS, MONTH, STORED_LINES
from paddock.sources.inbox import open_path
from paddock.sources.sinks import keeps_trimmed_yards, with_trimmed_yard

FILE_BYTES = 128 << 20
MERGES = "_merges"


def month_files(folder: str) -> dict[str, dict[str, int]]:
    """Each month folder's Parquet files and their sizes; what Spark hides stays hidden."""
    filesystem, root = open_path(folder)
    months: dict[str, dict[str, int]] = {}
    for month in filesystem.get_file_info(FileSelector(root)):
        if month.type == FileType.Directory and month.base_name.startswith(f"{MONTH}="):
            infos = filesystem.get_file_info(FileSelector(month.path))
            files = {info.base_name: info.size for info in infos if info.type == FileType.File and not info.base_name.startswith(("_", "."))}
            months[month.base_name] = files
    return months


def _most_files(files: dict[str, int], file_bytes: int) -> int:
    return max(1, math.ceil(sum(files.values()) / file_bytes))


def _has_too_many(files: dict[str, int], file_bytes: int) -> bool:
    return len(files) > _most_files(files, file_bytes)


def _write_merged(rows: DataFrame, n_files: dict[str, int], path: str, trimmed: bool) -> None:
    """Writes each month into at most so many files, a report's lines in one of them. A task writes one file."""
    folder = F.concat(F.lit(f"{MONTH}="), F.coalesce(F.col(MONTH).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
    first = dict(zip(n_files, accumulate(n_files.values(), initial=0)))
    by_month = lambda numbers: F.create_map(*[F.lit(x) for month in numbers.items() for x in month])[folder]
    file = by_month(first) + F.pmod(F.xxhash64("saleyard", "report_date"), by_month(n_files))
    dealt = rows.repartitionById(sum(n_files.values()), file.cast("int"))
    dealt = with_trimmed_yard(dealt) if trimmed else dealt
    dealt.sortWithinPartitions(MONTH, "saleyard", "report_date").write.partitionBy(MONTH).parquet(path)


def _move_in_order(moves: DataFrame) -> None:
    """Moves files (``month``, ``step``, ``old``, ``new``), a month's in the order of their steps; those already moved are skipped."""

    def move(rows):
        for row in rows:
            filesystem, old = open_path(row["old"])
            _, new = open_path(row["new"])
            here, there = (info.type != FileType.NotFound for info in filesystem.get_file_info([old, new]))
            if here or not there:
                filesystem.create_dir(new.rsplit("/", 1)[0], recursive=True)
                filesystem.move(old, new)

    moves.repartition("month").sortWithinPartitions("month", "step").foreachPartition(move)


def finish_merges(spark: SparkSession, table_path: str) -> None:
    """Carries out merges whose copy is complete but whose files haven't all changed places."""
    table_path = table_path.rstrip("/")
    filesystem, merges = open_path(f"{table_path}/{MERGES}")
    for merge in filesystem.get_file_info(FileSelector(merges, allow_not_found=True)):
        own = f"{table_path}/{MERGES}/{merge.base_name}"
        note, done = filesystem.get_file_info([f"{merge.path}/files.parquet", f"{merge.path}/done"])
        if note.type == FileType.NotFound or done.type != FileType.NotFound:
            continue
        rows = pq.read_table(note.path, filesystem=filesystem).to_pylist()
        moves = [
            (r["month"], 0, f"{table_path}/{r['month']}/{r['name']}", f"{own}/replaced/{r['month']}/{r['name']}") if r["copy"] is None
            else (r["month"], 1, f"{own}/{r['copy']}/{r['month']}/{r['name']}", f"{table_path}/{r['month']}/{r['name']}")
            for r in rows
        ]
        _move_in_order(spark.createDataFrame(moves, "month string, step int, old string, new string"))
        filesystem.open_output_stream(f"{merge.path}/done").close()


def compact_lines(spark: SparkSession, table_path: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merges the files of every month that has more than one for each started ``file_bytes``; returns the months.

    Rows stay as they are, repeated ones too, and other months aren't touched. Files that an ingest adds meanwhile
    stay beside the merged ones; readers should wait, since a month's files change places one by one. The
    replaced files are kept in the table's ``_merges`` folder, which readers ignore, until its owner clears it.
    """
    table_path = table_path.rstrip("/")
    finish_merges(spark, table_path)
    old = {month: files for month, files in month_files(table_path).items() if _has_too_many(files, file_bytes)}
    if not old:
        return []
    trimmed = keeps_trimmed_yards(spark, table_path)
    own = f"{table_path}/{MERGES}/{uuid.uuid4().hex[:12]}"
    # A task's share is one file, so months start with as many as their old size allows. Merged files may come out smaller;
    # months that have too many then are merged again.
    n_files = {month: _most_files(files, file_bytes) for month, files in old.items()}
    merged: dict[str, tuple[str, dict[str, int]]] = {}
    for attempt in range(64):
        paths = [f"{table_path}/{month}/{name}" for month in n_files for name in old[month]]
        rows = spark.read.schema(STORED_LINES).option("basePath", table_path).parquet(*paths)
        _write_merged(rows, n_files, f"{own}/copy-{attempt}", trimmed)
        copies = month_files(f"{own}/copy-{attempt}")
        merged |= {month: (f"copy-{attempt}", copies[month]) for month in n_files}
        n_files = {month: _most_files(copies[month], file_bytes) for month in n_files if _has_too_many(copies[month], file_bytes)}
        if not n_files:
            break
    note = [{"month": month, "name": name, "copy": None} for month, files in old.items() for name in files]
    note += [{"month": month, "name": name, "copy": copy} for month, (copy, files) in merged.items() for name in files]
    filesystem, inner = open_path(own)
    columns = pa.schema([("month", pa.string()), ("name", pa.string()), ("copy", pa.string())])
    pq.write_table(pa.Table.from_pylist(note, columns), f"{inner}/files.unfinished", filesystem=filesystem)
    filesystem.move(f"{inner}/files.unfinished", f"{inner}/files.parquet")
    finish_merges(spark, table_path)
    return sorted(old)


def lines_with_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored lines, each with the file that holds it: month folder and name."""
    file = F.substring_index("_metadata.file_path", "/", -2).alias("file")
    return spark.read.schema(STORED_LINES).parquet(table_path).select(*LINE_COLUMNS, file)
