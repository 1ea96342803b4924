"""Report parsing, merging and the incremental ingest, on report files written by the tests.

Every report file here is made up for the tests: rendered from random typed lines with a
preamble, reordered and extra columns, both line endings, a byte-order mark and a trailing
second table, plus deliberately broken files for the skip reasons.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from paddock.operators import parse
from paddock.plans.ingest import append_inbox, ingest_inbox, merge_lines
from paddock.schema import LINE_COLUMNS, MEASURES, REPORT_FILES, REPORT_HEADER_NAMES, SALE_LINES
from paddock.sources.inbox import read_inbox
from paddock.streaming import ingest_stream, init_table
from paddock.streaming.ingest import append_new_rows
from tests.conftest import normalize_rows

YARDS = ["Wagga Wagga", "Dubbo", "Roma", "Carcoar"]
CATEGORIES = ["Trade Steers", "Cows", "Heifers", "Yearling Steers (Grainfed)", None]
WEIGHTS = ["0-280", "280-330", "330-400", "400+", "80-200", None]
PREFIXES = ["N", "F", "S", None]


def random_line(rng: random.Random, yard: str, day: dt.date) -> tuple:
    dims = (rng.choice(CATEGORIES), rng.choice(WEIGHTS), rng.choice(PREFIXES))
    measures = tuple(
        None if rng.random() < 0.1 else rng.choice([float(rng.randint(0, 900)), round(rng.uniform(-50, 3000), 2), 1e-05])
        for _ in MEASURES
    )
    return (yard, day) + dims + measures


def render(lines: list[tuple], rng: random.Random) -> bytes:
    """A report file for one (yard, date): preamble, the table, a blank line, another table."""
    # A table's header starts with "Category,"; the other columns come in any order.
    rest = list(range(1, len(REPORT_HEADER_NAMES)))
    rng.shuffle(rest)
    order = [0] + rest
    extra = rng.randint(1, len(order))
    header = [REPORT_HEADER_NAMES[i] for i in order]
    header.insert(extra, "Notes")
    body = []
    for line in lines:
        values = line[2:]
        fields = ["" if values[i] is None else (values[i] if isinstance(values[i], str) else repr(values[i])) for i in order]
        fields.insert(extra, "x")
        body.append(",".join(fields))
    newline = rng.choice(["\n", "\r\n"])
    text = newline.join(
        ["Market report", "Saleyard summary, all categories", "", " " + ",".join(header) + " "]
        + body
        + ["  ", "Category,Head Count", "Other,5", ""]
    )
    prefix = "﻿" if rng.random() < 0.3 else ""
    return (prefix + text).encode("utf-8")


def file_row(path: str, content: bytes, at: dt.datetime = dt.datetime(2025, 5, 1)) -> tuple:
    return (path, at, len(content), bytearray(content))


def file_name(yard: str, day: dt.date) -> str:
    return f"{yard.replace(' ', '_')}_{day:%d-%m-%Y}.csv"


def random_reports(seed: int, count: int):
    rng = random.Random(seed)
    files, expected = [], []
    for k in range(count):
        yard, day = rng.choice(YARDS), dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 120))
        lines = [random_line(rng, yard, day) for _ in range(rng.randint(1, 12))]
        files.append(file_row(f"inbox/d{k:03d}/{file_name(yard, day)}", render(lines, rng)))
        expected.extend(lines)
    return files, expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_render_then_parse_returns_the_lines(spark, seed):
    files, expected = random_reports(seed, 25)
    df = spark.createDataFrame(files, REPORT_FILES)
    assert normalize_rows(parse.report_lines(df).collect()) == normalize_rows(expected)
    assert parse.reject_reports(df).count() == 0


def test_short_long_and_unknown_fields(spark):
    text = "\n".join(
        [
            "Category,Weight Range,Head Count,Avg $/Head,Colour",
            "Cows,400+,12,1500.5,red,extra,fields",  # longer: cut
            "Cows,330-400",  # shorter than the header: dropped
            "Heifers,,NQ,-,blue",  # empty text is NULL; text measures are NULL
            "",
        ]
    ).encode()
    df = spark.createDataFrame([file_row("in/Roma_07-04-2025.csv", text)], REPORT_FILES)
    got = [r.asDict() for r in parse.parse_reports(df).orderBy("line_no").collect()]
    assert [(r["line_no"], r["category"], r["weight_range"], r["head_count"], r["avg_per_head"]) for r in got] == [
        (2, "Cows", "400+", 12.0, 1500.5),
        (4, "Heifers", None, None, None),
    ]
    assert all(r["sale_prefix"] is None and r["min_lwt_ckg"] is None for r in got)
    assert {(r["saleyard"], r["report_date"]) for r in got} == {("Roma", dt.date(2025, 4, 7))}


def test_quotes_are_not_honoured(spark):
    # A quoted thousands separator splits the field, so later fields shift by one.
    text = b'Category,Head Count,Avg $/Head\nCows,"1,400",950\n'
    df = spark.createDataFrame([file_row("in/Roma_07-04-2025.csv", text)], REPORT_FILES)
    (got,) = parse.parse_reports(df).collect()
    assert (got["category"], got["head_count"], got["avg_per_head"]) == ("Cows", None, None)

def test_skip_reasons_and_catalog(spark):
    good = "Category,Head Count\nCows,3\n".encode()
    files = [
        file_row("in/a/Db_7-4-2025.csv", good),  # 15 characters: short_name
        file_row("in/b/Dubbo_31-02-2025.csv", good),  # not a date: bad_date
        file_row("in/c/Dubbo_07-04-2025.csv", b"Category,Head Count\nCows,\xff\xfe\n"),  # bad_encoding
        file_row("in/d/Dubbo_08-04-2025.csv", b"no table here\n1,2\n"),  # no_table
        file_row("in/e/Dubbo_09-04-2025.csv", b"Category,Head Count,Avg $/Head\nCows\n\nCows,1,2\n"),  # no_rows
        file_row("in/f/combined_07-04-2025.csv", good),  # not taken
        file_row("in/g/Dubbo_10-04-2025.CSV", good),  # not taken: the suffix is case-sensitive
        file_row("in/h/Dubbo_11-04-2025.csv", good),  # usable
    ]
    df = spark.createDataFrame(files, REPORT_FILES)
    reasons = {r["path"].split("/")[1]: r["reason"] for r in parse.reject_reports(df).collect()}
    assert reasons == {"a": "short_name", "b": "bad_date", "c": "bad_encoding", "d": "no_table", "e": "no_rows"}
    catalog = {r["path"].split("/")[1]: (r["taken"], r["saleyard"], r["report_date"]) for r in parse.inbox_catalog(df).collect()}
    assert catalog["f"][0] is False and catalog["g"][0] is False
    assert catalog["a"] == (True, None, None)
    assert catalog["h"] == (True, "Dubbo", dt.date(2025, 4, 11))
    assert parse.report_lines(df).count() == 1


def lines_df(spark, rows):
    return spark.createDataFrame(rows, SALE_LINES)


def test_merging_twice_changes_nothing(spark):
    day = dt.date(2025, 4, 7)
    nulls = (None,) * len(MEASURES)
    stored = [("Dubbo", day, "Cows", None, "N") + nulls, ("Dubbo", day, "Cows", None, "N") + nulls]
    new = [
        ("Dubbo", day, "Cows", None, "N") + nulls,  # equal, NULLs included: merged away
        ("Dubbo", day, "Cows", None, "N") + (1.0,) + nulls[1:],  # corrected values: kept beside
        ("Roma", None, None, None, None) + nulls,
    ]
    once = merge_lines(lines_df(spark, stored), lines_df(spark, new))
    twice = merge_lines(once, lines_df(spark, new))
    assert once.count() == 3
    assert normalize_rows(twice.collect()) == normalize_rows(once.collect())


def write_inbox(root, files) -> None:
    for path, _, _, content in files:
        target = os.path.join(root, path.split("/", 1)[1])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(content))


def stored_lines(spark, table):
    return normalize_rows(spark.read.parquet(table).select(*LINE_COLUMNS).collect())


def test_stream_restart_replay_and_late_reports(spark, tmp_path):
    files, _ = random_reports(7, 30)
    first, second = files[:18], files[18:]
    # A late delivery: a report from a year earlier, and a redelivery of an old file under a
    # new folder with one line changed.
    rng = random.Random(8)
    late_lines = [random_line(rng, "Roma", dt.date(2024, 3, 4)) for _ in range(3)]
    late = file_row("inbox/late/" + file_name("Roma", dt.date(2024, 3, 4)), render(late_lines, rng))
    again = file_row("inbox/again/" + first[0][0].rsplit("/", 1)[1], bytes(first[0][3]).replace(b"Market", b"Marked"))
    second = second + [late, again]

    stored_rows = [random_line(random.Random(9), "Dubbo", dt.date(2023, 11, 20)) for _ in range(4)]
    inbox, table = str(tmp_path / "inbox"), str(tmp_path / "price_lines")
    init_table(lines_df(spark, stored_rows + stored_rows[:1]), table)
    args = dict(
        inbox_dir=inbox,
        table_path=table,
        checkpoint_path=str(tmp_path / "checkpoint"),
        quarantine_path=str(tmp_path / "quarantine"),
        max_files_per_trigger=5,
    )
    write_inbox(inbox, first)
    ingest_stream(spark, **args).awaitTermination()
    after_first = stored_lines(spark, table)

    # Restart: nothing new arrived, so nothing changes.
    ingest_stream(spark, **args).awaitTermination()
    assert stored_lines(spark, table) == after_first

    write_inbox(inbox, second)
    ingest_stream(spark, **args).awaitTermination()
    streamed = stored_lines(spark, table)

    batch = merge_lines(lines_df(spark, stored_rows), parse.report_lines(spark.createDataFrame(files + [late, again], REPORT_FILES)))
    assert streamed == normalize_rows(batch.collect())

    # Replaying a batch after a failure appends nothing.
    append_new_rows(parse.report_lines(spark.createDataFrame(second, REPORT_FILES)), table)
    assert stored_lines(spark, table) == streamed


def test_stream_archives_processed_files(spark, tmp_path):
    files, expected = random_reports(11, 6)
    inbox, archive, table = str(tmp_path / "inbox"), str(tmp_path / "archive"), str(tmp_path / "t")
    write_inbox(inbox, files)
    init_table(lines_df(spark, []), table)
    ingest_stream(
        spark,
        inbox_dir=inbox,
        table_path=table,
        checkpoint_path=str(tmp_path / "ck"),
        quarantine_path=str(tmp_path / "q"),
        archive_dir=archive,
        max_files_per_trigger=2,
    ).awaitTermination()
    assert stored_lines(spark, table) == normalize_rows(
        lines_df(spark, expected).distinct().collect()
    )
    archived = [n for _, _, names in os.walk(archive) for n in names if n.endswith(".csv")]
    assert len(archived) >= 1


@pytest.mark.parametrize("available_now", [True, False])
def test_stream_takes_hidden_and_empty_files(spark, tmp_path, monkeypatch, available_now):
    monkeypatch.setattr("paddock.streaming.ingest.INTERVAL", 1)
    rng = random.Random(21)
    lines = [random_line(rng, "Roma", dt.date(2025, 4, 7)) for _ in range(3)]
    inbox, table, quarantine = tmp_path / "inbox", str(tmp_path / "t"), str(tmp_path / "q")
    inbox.mkdir()
    stored = lines_df(spark, [random_line(rng, "Dubbo", dt.date(2024, 1, 8))])
    init_table(stored, table)
    args = dict(inbox_dir=str(inbox), table_path=table, checkpoint_path=str(tmp_path / "ck"), quarantine_path=quarantine)
    query = None if available_now else ingest_stream(spark, **args, available_now=False)
    (inbox / "Dubbo_07-04-2025.csv").write_bytes(b"")
    (inbox / "_Roma_07-04-2025.csv").write_bytes(render(lines, rng))
    if query is None:
        ingest_stream(spark, **args).awaitTermination()
    else:
        for _ in range(40):
            if len(stored_lines(spark, table)) > 1 or query.awaitTermination(1):
                break
        query.processAllAvailable()
        query.stop()
    batch = merge_lines(stored, parse.report_lines(read_inbox(spark, str(inbox)))).collect()
    assert stored_lines(spark, table) == normalize_rows(batch) and len(batch) > 1
    assert [r["file_name"] for r in spark.read.parquet(quarantine).collect()] == ["Dubbo_07-04-2025.csv"]


def test_files_of_one_folder_are_read_by_several_tasks(spark, tmp_path):
    folder = tmp_path / "inbox" / "delivery"
    folder.mkdir(parents=True)
    for i in range(40):
        (folder / f"{i}.csv").write_text(str(i))
    read = read_inbox(spark, str(tmp_path / "inbox")).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(int(r["content"]) for r in read) == list(range(40)) and len({r["task"] for r in read}) > 1


def test_batch_ingest_of_a_folder_moves_files_after_commit(spark, tmp_path):
    files, expected = random_reports(12, 5)
    inbox, archive = str(tmp_path / "inbox"), str(tmp_path / "archive")
    write_inbox(inbox, files)
    out = ingest_inbox(spark, inbox, None, str(tmp_path / "out"), archive_dir=archive)
    assert normalize_rows(out.collect()) == normalize_rows(lines_df(spark, expected).distinct().collect())
    left = [n for _, _, names in os.walk(inbox) for n in names]
    moved = [n for _, _, names in os.walk(archive) for n in names]
    assert left == [] and len(moved) == len(files)
    by_category = spark.read.parquet(str(tmp_path / "out" / "by_category"))
    assert by_category.where(F.col("category").isNull()).count() == 0
    assert by_category.count() == out.where(F.col("category").isNotNull()).count()


def test_append_inbox_equals_the_full_merge(spark, tmp_path):
    files, _ = random_reports(13, 12)
    stored_rows = [random_line(random.Random(14), "Dubbo", dt.date(2025, 2, 3)) for _ in range(5)]
    # Part of the inbox repeats stored rows: a redelivered report must add nothing.
    again = file_row("inbox/again/" + file_name("Dubbo", dt.date(2025, 2, 3)), render(stored_rows[:3], random.Random(15)))
    inbox, table, archive = str(tmp_path / "inbox"), str(tmp_path / "table"), str(tmp_path / "archive")
    write_inbox(inbox, files + [again])
    init_table(lines_df(spark, stored_rows + stored_rows[:2]), table)
    appended = append_inbox(spark, inbox, table, str(tmp_path / "work"), archive_dir=archive)
    merged = merge_lines(lines_df(spark, stored_rows), parse.report_lines(spark.createDataFrame(files + [again], REPORT_FILES)))
    assert normalize_rows(appended.collect()) == normalize_rows(merged.collect())
    assert [n for _, _, names in os.walk(inbox) for n in names] == []
    # Nothing new on a second run: the table stays as it is.
    again_run = append_inbox(spark, inbox, table, str(tmp_path / "work2"))
    assert normalize_rows(again_run.collect()) == normalize_rows(merged.collect())


def test_folder_ingest_reads_hidden_and_empty_files(spark, tmp_path):
    rng = random.Random(21)
    lines = [random_line(rng, "Roma", dt.date(2025, 4, 7))]
    files = [file_row("inbox/a/_" + file_name("Roma", dt.date(2025, 4, 7)), render(lines, rng)), file_row("inbox/a/" + file_name("Dalby", dt.date(2025, 4, 8)), b"")]
    inbox, archive, out = str(tmp_path / "inbox"), str(tmp_path / "archive"), str(tmp_path / "out")
    write_inbox(inbox, files)
    assert ingest_inbox(spark, inbox, None, out, archive_dir=archive).count() == 1
    assert [r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["no_table"]
    assert sorted(os.listdir(f"{archive}/a")) == sorted(f[0].rsplit("/", 1)[1] for f in files)
