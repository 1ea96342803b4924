"""Merging of small files: same rows, few files, safe to stop and to repeat."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from paddock.schema import LINE_COLUMNS, MEASURES, SALE_LINES
from paddock.sources import compaction
from paddock.sources.compaction import compact_lines, finish_merges, lines_with_files, month_files
from paddock.sources.sinks import write_sale_lines
from tests.conftest import normalize_rows


def random_lines(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    days = [None, *(dt.date(2025, m, d) for m in (1, 2) for d in (3, 17, 28))]
    texts = ["Cows", " Cows\t", "", None]
    return [
        (rng.choice(["Roma", "Dubbo ", "Wagga"]), rng.choice(days), *rng.choices(texts, k=3), *(rng.choice([None, 1.5, float("nan")]) for _ in MEASURES))
        for _ in range(n)
    ]


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "lines")
    batches = [random_lines(seed % 5, 40) for seed in range(7)]
    for rows in batches:
        write_sale_lines(spark.createDataFrame(rows, SALE_LINES), path, "append")
    one = [("Yass", dt.date(2024, 12, 2), *[None] * 12)]
    write_sale_lines(spark.createDataFrame(one, SALE_LINES), path, "append")
    return path, normalize_rows(sum(batches, []) + one)


def rows_of(spark, path):
    return normalize_rows(spark.read.parquet(path).select(*LINE_COLUMNS).collect())


def test_months_get_one_file_and_keep_their_rows(spark, table):
    path, rows = table
    before = month_files(path)
    assert compact_lines(spark, path) == [m for m in sorted(before) if len(before[m]) > 1] and len(before) == 4
    after = month_files(path)
    assert [len(files) for files in after.values()] == [1] * 4
    assert after["report_month=2024-12-01"] == before["report_month=2024-12-01"]
    assert rows_of(spark, path) == rows
    assert compact_lines(spark, path) == [] and month_files(path) == after
    months = {(r["file"], r["report_date"] and r["report_date"].replace(day=1)) for r in lines_with_files(spark, path).collect()}
    assert len(months) == 4 and {f for f, _ in months} == {f"{m}/{name}" for m, files in after.items() for name in files}


def test_large_months_get_several_files(spark, table):
    path, rows = table
    size = max(sum(files.values()) for files in month_files(path).values()) // 6
    compact_lines(spark, path, size)
    after = month_files(path)
    assert max(map(len, after.values())) > 1 and rows_of(spark, path) == rows
    assert not any(compaction._has_too_many(files, size) for files in after.values())
    assert compact_lines(spark, path, size) == [] and month_files(path) == after


def test_a_merge_that_stops_midway_is_finished_later(spark, table, monkeypatch):
    path, rows = table
    move = compaction._move_in_order
    # The first merge stops after moving a month and half of another one; the second copy is never noted.
    monkeypatch.setattr(compaction, "_move_in_order", lambda moves: move(moves.orderBy("month", "step").limit(12)) or 1 / 0)
    with pytest.raises(ZeroDivisionError):
        compact_lines(spark, path)
    assert rows_of(spark, path) != rows
    monkeypatch.setattr(compaction, "_move_in_order", move)
    finish_merges(spark, path)
    assert rows_of(spark, path) == rows and {len(files) for files in month_files(path).values()} == {1}


def test_a_copy_without_its_note_changes_nothing(spark, table, monkeypatch):
    path, rows = table
    before = month_files(path)
    monkeypatch.setattr(compaction.pq, "write_table", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        compact_lines(spark, path)
    monkeypatch.undo()
    finish_merges(spark, path)
    assert month_files(path) == before and rows_of(spark, path) == rows
    assert os.listdir(f"{path}/_merges")
