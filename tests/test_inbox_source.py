"""The inbox stream source on its own: batches, restarts, archived files and returning paths."""

from __future__ import annotations

import shutil

import pytest

from paddock.streaming import inbox_source
from paddock.streaming.inbox_source import InboxReader


def files_between(reader: InboxReader, start: int, end: int) -> list[str]:
    parts = reader.partitions({"batch": start}, {"batch": end})
    return [row["path"][0].as_py().rsplit("/", 1)[1] for part in parts for row in reader.read(part)]


@pytest.fixture
def options(tmp_path):
    (tmp_path / "inbox" / "a").mkdir(parents=True)
    return {"path": str(tmp_path / "inbox"), "log": str(tmp_path / "log"), "maxFiles": "2"}


def test_batches_survive_restarts(options, tmp_path, monkeypatch):
    monkeypatch.setattr(inbox_source, "REPEAT_EVERY", 3)
    reader = InboxReader(options)
    assert reader.latestOffset() == {"batch": 0} and files_between(reader, 0, 0) == []
    names = [f"{i:02d}.csv" for i in range(9)] + ["_hidden.csv", ".dot.csv"]
    for name in [*names, "other.txt"]:
        (tmp_path / "inbox" / "a" / name).write_text("" if name == "_hidden.csv" else name)
    offsets = []
    for _ in range(8):
        # Each look at the inbox comes after a restart.
        reader = InboxReader(options)
        offsets.append(reader.latestOffset()["batch"])
    assert offsets == [1, 2, 3, 4, 5, 6, 6, 6]
    assert sorted(files_between(reader, 0, 6)) == sorted(names)
    assert len(files_between(reader, 2, 3)) == 2 and files_between(reader, 6, 6) == []


def test_archived_files_are_read_again_and_paths_may_return(options, tmp_path):
    path, archive = tmp_path / "inbox" / "a" / "x.csv", tmp_path / "archive"
    options |= {"archive": str(archive)}
    path.write_text("first")
    reader = InboxReader(options)
    assert reader.latestOffset() == {"batch": 1}
    (archive / "a").mkdir(parents=True)
    shutil.move(path, archive / "a" / "x.csv")
    (row,) = reader.read(reader.partitions({"batch": 0}, {"batch": 1})[0])
    assert (row["path"][0].as_py(), row["content"][0].as_py()) == (str(path), b"first")
    assert reader.latestOffset() == {"batch": 1}
    path.write_text("second")
    assert reader.latestOffset() == {"batch": 2} and files_between(reader, 1, 2) == ["x.csv"]


def test_many_files_share_a_task(options, tmp_path, monkeypatch):
    monkeypatch.setattr(inbox_source, "TASK_FILES", 4)
    for i in range(10):
        (tmp_path / "inbox" / f"{i}.csv").write_text("x")
    reader = InboxReader(options | {"maxFiles": ""})
    assert [len(p.value) for p in reader.partitions({"batch": 0}, reader.latestOffset())] == [4, 4, 2]
