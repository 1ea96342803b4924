"""The report inbox: a folder of raw files, read and archived on the executors."""

from __future__ import annotations

import os
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from paddock.schema import REPORT_FILES


def list_files(inbox_dir: str, entry: str | None = None, glob: str = "*") -> list[tuple[str, int]]:
    """Path and size of every file under one entry of the inbox folder (default: all of it).

    Empty files and names starting with ``_`` or ``.``, which Spark's own file source hides, are listed
    like any other.
    """
    scheme = inbox_dir.partition("://")[0] + "://" if "://" in inbox_dir else ""
    authority = inbox_dir.removeprefix(scheme).partition("/")[0] if scheme not in ("", "file://") else ""
    filesystem, root = open_path(inbox_dir)
    (top,) = filesystem.get_file_info([entry or root])
    infos = filesystem.get_file_info(FileSelector(top.path, recursive=True)) if top.type == FileType.Directory else [top]
    infos = [info for info in infos if info.type == FileType.File and fnmatchcase(info.base_name, glob)]
    return [(f"{scheme}{authority if info.path.startswith('/') else ''}{info.path}", info.size) for info in infos]


def list_inbox(spark: SparkSession, inbox_dir: str, glob: str = "*") -> DataFrame:
    """``path`` and ``size`` of every file under ``inbox_dir`` (subfolders included), without opening any.

    ``glob`` narrows the listing by file name. The driver lists only the inbox folder itself; executors
    list each delivery (see :func:`list_files`).
    """

    def walk(batches):
        for batch in batches:
            for entry in batch.column(0).to_pylist():
                paths, sizes = zip(*list_files(inbox_dir, entry, glob) or [(None, None)])
                listed = pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"])
                yield listed.drop_null()

    filesystem, root = open_path(inbox_dir)
    entries = [(info.path,) for info in filesystem.get_file_info(FileSelector(root))]
    listed = spark.createDataFrame(entries, "entry string")
    return listed.repartition(max(len(entries), 1)).mapInArrow(walk, "path string, size long")


def read_file(path: str) -> pa.RecordBatch:
    """One file as a row ``(path, modified_at, length, content)``."""
    filesystem, inner = open_path(path)
    (info,) = filesystem.get_file_info([inner])
    with filesystem.open_input_stream(inner) as stream:
        content = stream.read()
    columns = [[path], [info.mtime], [len(content)], [content]]
    types = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], REPORT_FILES.names)


def read_files(listed: DataFrame) -> DataFrame:
    """The files of a listing (column ``path``) as ``(path, modified_at, length, content)``.

    They are dealt over four tasks for each core, whatever folders they lie in.
    """

    def read(batches):
        for batch in batches:
            yield from map(read_file, batch.column(0).to_pylist())

    n_tasks = 4 * listed.sparkSession.sparkContext.defaultParallelism
    return listed.select("path").repartition(n_tasks).mapInArrow(read, REPORT_FILES)


def read_inbox(spark: SparkSession, inbox_dir: str, glob: str = "*") -> DataFrame:
    """Every file under ``inbox_dir`` (subfolders included) as ``(path, modified_at, length, content)``.

    Each delivery lands in its own subfolder, so a corrected file under an old name is a new
    path. Files are listed first (see :func:`list_inbox`) and then read by all tasks alike.
    """
    return read_files(list_inbox(spark, inbox_dir, glob))


def open_path(path: str):
    """The file system of ``path`` and the path on it. Names are taken as they are, not as URLs, so
    spaces, ``#`` and letters of any script are fine."""
    scheme, found, rest = path.partition("://")
    if not found or scheme == "file":
        return LocalFileSystem(), os.path.abspath(rest if found else path.removeprefix("file:"))
    authority, _, inner = rest.partition("/")
    filesystem, root = FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, f"{root.rstrip('/')}/{inner}"


def archived_path(path: str, source_root: str, archive_root: str) -> str:
    """Where a file under ``source_root`` goes in the archive: the same place under ``archive_root``."""
    _, source = open_path(source_root)
    _, own = open_path(path)
    inner = own.removeprefix(source.rstrip("/") + "/")
    if inner == own:
        raise ValueError(f"{own} is not under {source}")
    return f"{archive_root.rstrip('/')}/{inner}"


def move_files(paths: DataFrame, source_root: str, archive_root: str) -> None:
    """Move each listed file (column ``path``) from under ``source_root`` to the same place
    under ``archive_root``.

    The moves run on the executors, partition by partition, so archiving many files neither loops
    on the driver nor collects the listing there. A task that runs again skips what its first
    attempt has moved.
    """

    def move_partition(rows):
        filesystem, _ = open_path(source_root)
        for row in rows:
            _, path = open_path(row["path"])
            _, moved = open_path(archived_path(row["path"], source_root, archive_root))
            here, there = (info.type != FileType.NotFound for info in filesystem.get_file_info([path, moved]))
            if there and not here:
                continue
            filesystem.create_dir(moved.rsplit("/", 1)[0], recursive=True)
            filesystem.move(path, moved)

    paths.select("path").foreachPartition(move_partition)
