"""A stream source that hands out the raw files of an inbox, each path once.

Spark's own file source never lists empty files or names starting with ``_`` or ``.``, and plans a task for
each small file. This one takes every file, many to a task.

An offset is the number of a batch. Which files a batch holds is written to a log before Spark sees the
offset, so a restart reads the same files again. The log keeps paths, never contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from paddock.schema import REPORT_FILES
from paddock.sources.inbox import archived_path, list_files, open_path, read_file

# A task reads so many files or bytes.
TASK_FILES, TASK_BYTES = 500, 64 << 20
# Every so many batches the log repeats the older paths still in the inbox, so that a restart reads no further back.
REPEAT_EVERY = 16

LOGGED = pa.schema([("path", pa.string()), ("size", pa.int64()), ("is_new", pa.bool_())])


class InboxReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.inbox, self.log, self.archive = options["path"], options["log"], options.get("archive")
        self.most = int(options.get("maxFiles") or 0) or None
        self.batch, self.known = 0, None

    def __getstate__(self) -> dict:
        # Tasks get their own paths; the paths taken so far stay here.
        return self.__dict__ | {"known": None}

    def _logged(self, batch: int) -> pa.Table:
        filesystem, path = open_path(f"{self.log}/{batch}.parquet")
        return pq.read_table(path, filesystem=filesystem)

    def _recall(self) -> None:
        """Learns the last batch and the paths taken from the log."""
        filesystem, folder = open_path(self.log)
        logged = filesystem.get_file_info(FileSelector(folder, allow_not_found=True))
        self.batch = max((int(info.base_name.removesuffix(".parquet")) for info in logged if info.extension == "parquet"), default=0)
        first = max(1, self.batch - self.batch % REPEAT_EVERY)
        self.known = {path for n in range(first, self.batch + 1) for path in self._logged(n)["path"].to_pylist()}

    def _write_batch(self, new: dict[str, int]) -> None:
        self.batch += 1
        older = self.known if self.batch % REPEAT_EVERY == 0 else ()
        rows = [*((path, size, True) for path, size in new.items()), *((path, None, False) for path in older)]
        filesystem, folder = open_path(self.log)
        filesystem.create_dir(folder, recursive=True)
        unfinished = f"{folder}/{self.batch}.unfinished"
        pq.write_table(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), LOGGED)], schema=LOGGED), unfinished, filesystem=filesystem)
        filesystem.move(unfinished, f"{folder}/{self.batch}.parquet")
        self.known.update(new)

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        if self.known is None:
            self._recall()
        present = dict(list_files(self.inbox, glob="*.csv"))
        # A path that left the inbox may come back with another file.
        self.known &= present.keys()
        new = sorted(present.keys() - self.known)[: self.most]
        if new:
            self._write_batch({path: present[path] for path in new})
        return {"batch": self.batch}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        tasks, n_bytes = [[]], 0
        for batch in range(start["batch"] + 1, end["batch"] + 1):
            for path, size, is_new in zip(*(column.to_pylist() for column in self._logged(batch).columns)):
                if not is_new:
                    continue
                if len(tasks[-1]) == TASK_FILES or n_bytes > TASK_BYTES:
                    tasks.append([])
                    n_bytes = 0
                tasks[-1].append(path)
                n_bytes += size
        return [InputPartition(paths) for paths in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            filesystem, inner = open_path(path)
            (info,) = filesystem.get_file_info([inner])
            if info.type == FileType.NotFound and self.archive:
                # The batch runs again after its files were moved.
                row = read_file(archived_path(path, self.inbox, self.archive))
                yield row.set_column(0, "path", pa.array([path]))
            else:
                yield read_file(path)


class InboxSource(DataSource):
    """Format ``report_inbox``. Options: ``path`` (the inbox), ``log`` (a folder kept with the checkpoint),
    ``archive`` (where processed files go, if they do) and ``maxFiles`` in a batch."""

    @classmethod
    def name(cls) -> str:
        return "report_inbox"

    def schema(self) -> StructType:
        return REPORT_FILES

    def streamReader(self, schema: StructType) -> InboxReader:
        return InboxReader(self.options)
