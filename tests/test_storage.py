"""Stored tables: the fetch ledger, archiving, month folders, category outputs and header CSVs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from paddock.operators.selection import DashboardView
from paddock.plans import acquisition, csv_store, daily, dashboard, ingest
from paddock.schema import FAVOURITE_SLOTS, FAVOURITES, FETCH_LEDGER, REPORT_FILES, SALE_LINES
from paddock.sources.inbox import move_files
from paddock.sources.sinks import read_csv_table, write_by_category, write_csv_table, write_sale_lines
from tests.conftest import normalize_rows


def acquisition_folder(data_root: str, folder: str, with_ledger: bool = True) -> str:
    os.makedirs(folder)
    for table in ("fetch_requests", "landed_files", *(["fetch_ledger"] if with_ledger else [])):
        shutil.copy(f"{data_root}/sf0.001/{table}.parquet", folder)
    return folder


def test_ledger_grows_and_survives_a_bad_file(spark, data_root, tmp_path):
    full = acquisition_folder(data_root, str(tmp_path / "full"))
    bare = acquisition_folder(data_root, str(tmp_path / "bare"), with_ledger=False)
    path = str(tmp_path / "ledger")
    landed = acquisition.record_downloads(spark, bare, path).count()
    assert landed == acquisition.latest_landed(spark, bare).select("saleyard", "report_date").distinct().count()
    everything = {tuple(r) for r in acquisition.record_downloads(spark, full, path).collect()}
    assert everything == {tuple(r) for r in acquisition.record_downloads(spark, full).collect()}
    assert acquisition.record_downloads(spark, full, path).count() == len(everything)
    bad = os.path.join(path, "part-99999-broken.parquet")
    with open(bad, "wb") as f:
        f.write(b"not a table")  # made up for the test
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        acquisition.record_downloads(spark, full, path)
    assert set(before) <= set(os.listdir(path))


def test_archive_takes_any_name_and_can_be_repeated(spark, tmp_path):
    names = ["Kelvarro Central_09-04-2025.csv", "Söll#1_09-04-2025.csv", "a%20b.csv"]
    inbox, archive = tmp_path / "inbox", tmp_path / "archive"
    (inbox / "day 1").mkdir(parents=True)
    for name in names:
        (inbox / "day 1" / name).write_text("x")
    paths = spark.createDataFrame([(f"file:{inbox}/day 1/{name}",) for name in names], "path string")
    move_files(paths.limit(1), str(inbox), str(archive))
    move_files(paths, str(inbox), str(archive))
    assert sorted(os.listdir(archive / "day 1")) == sorted(names) and not os.listdir(inbox / "day 1")


def stored_lines(spark, rows):
    values = [{**dict.fromkeys(SALE_LINES.fieldNames()), **row} for row in rows]
    return spark.createDataFrame([tuple(v[c] for c in SALE_LINES.fieldNames()) for v in values], SALE_LINES)


def test_dashboard_reads_only_the_months_it_needs(spark, tmp_path):
    lines = stored_lines(spark, [{"saleyard": "Roma", "report_date": dt.date(2025, m, 8), "head_count": 1.0} for m in (1, 3, 6)])
    write_sale_lines(lines, str(tmp_path / "price_lines.parquet"))
    slots = ", ".join(f"{c} string" for c in FAVOURITE_SLOTS)
    spark.createDataFrame([], f"row_no long, user string, {slots}").write.parquet(str(tmp_path / "favourites.parquet"))
    view = DashboardView(as_of=dt.datetime(2025, 6, 9), days=7)
    for job in (dashboard.market_summary, dashboard.selection_lines):
        found = job(spark, str(tmp_path), view)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "report_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
        assert found.count() and "report_month" not in found.columns


def test_categories_keep_blank_values(spark, tmp_path):
    lines = stored_lines(spark, [{"saleyard": "Roma", "category": c} for c in ("", "Cows", "Cows / Dry", None)])
    write_by_category(lines, str(tmp_path / "by_category"))
    found = spark.read.parquet(str(tmp_path / "by_category"))
    assert {r["category"] for r in found.collect()} == {"", "Cows", "Cows / Dry"}


def test_csv_round_trip_with_other_column_order(spark, tmp_path):
    lines = stored_lines(spark, [{"saleyard": "Roma", "report_date": dt.date(2025, 4, 7), "head_count": 2.5, "category": "Cows, dry"}])
    write_csv_table(lines.select(*reversed(lines.columns)), str(tmp_path / "lines"))
    assert read_csv_table(spark, str(tmp_path / "lines"), SALE_LINES).collect() == lines.collect()
    assert read_csv_table(spark, str(tmp_path / "absent"), FETCH_LEDGER).count() == 0


def test_csv_files_keep_odd_text_and_number_favourites(spark, tmp_path):
    texts = [' a, "b" ', "back\\slash\\", "two\nlines", "carriage\rreturn", "both\r\nends", '"', "\tx\u00a0", "#x", "'", ""]
    dated = {"saleyard": "Roma", "report_date": dt.date(2025, 4, 7)}
    rows = [{**dated, "category": t, "sale_prefix": t, "avg_per_head": 0.1 + 0.2} for t in texts]
    lines = stored_lines(spark, [*rows, rows[0], {"saleyard": "Roma", "head_count": float("nan"), "head_change": float("inf")}])
    lines.write.parquet(str(tmp_path / "price_lines.parquet"))
    ledger = [("Roma", " 7/4/2025 "), ("Roma", " 7/4/2025 "), ("Roma", "n/a")]
    spark.createDataFrame(ledger, FETCH_LEDGER).write.parquet(str(tmp_path / "fetch_ledger.parquet"))
    written = csv_store.export_csv_store(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(r["category"] or "" for r in written) == sorted([*texts, texts[0], ""])
    assert {r["report_date"] for r in written} == {"07/04/2025", None}
    assert {r["avg_per_head"] for r in written} == {0.1 + 0.2, None} and {r["head_count"] for r in written} == {None}

    # Made up for the test: a favourites file with other columns, in another order.
    users = tmp_path / "favourites.csv"
    users.write_text("Favourite_2,Note,User\nRoma,x, ann\n,y,bob\nDalby,,cy\n")
    for _ in range(2):
        loaded = csv_store.import_csv_store(
            spark, str(tmp_path / "out/lines.csv"), str(tmp_path / "out/ledger.csv"), str(users), str(tmp_path / "store")
        )
        assert loaded.count() == len(texts) + 1
    found = spark.read.parquet(str(tmp_path / "store/favourites.parquet")).orderBy("row_no")
    assert [(r["row_no"], r["user"], r["favourite_2"]) for r in found.collect()] == [(1, " ann", "Roma"), (2, "bob", None), (3, "cy", "Dalby")]
    assert spark.read.parquet(str(tmp_path / "store/fetch_ledger.parquet")).count() == 2


def test_rows_are_numbered_across_files(spark, tmp_path):
    for name, rows in (("b.csv", range(3, 9)), ("a.csv", range(3))):
        (tmp_path / name).write_text("User\n" + "".join(f"u{i}\n" for i in rows))
    found = read_csv_table(spark, str(tmp_path), FAVOURITES, row_number="row_no").collect()
    assert {(r["row_no"], r["user"]) for r in found} == {(i + 1, f"u{i}") for i in range(9)}


def test_latest_delivery_replaces_a_report(spark, tmp_path):
    day = dt.date(2025, 4, 7)
    stored = [(" Roma", day, "Old"), ("Roma", None, "Undated"), ("roma", day, "Other yard"), ("Roma", dt.date(2025, 4, 8), "Next day")]
    rows = [{"saleyard": y, "report_date": d, "category": c} for y, d, c in stored]
    stored_lines(spark, rows).write.parquet(str(tmp_path / "price_lines.parquet"))
    at = dt.datetime(2025, 5, 1)
    files = [("1", at, "First"), ("2", at, "Second"), ("3", at - dt.timedelta(1), "Early")]
    contents = [(f"inbox/{f}/Roma_07-04-2025.csv", t, 9, f"Category,Head Count\n{c},5\n".encode()) for f, t, c in files]
    contents.append(("inbox/4/Roma_08-04-2025.csv", at, 0, b""))
    spark.createDataFrame(contents, REPORT_FILES).write.parquet(str(tmp_path / "report_files.parquet"))
    found = ingest.replace_reports(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r["category"] for r in found.collect()} == {"Second", "Undated", "Other yard", "Next day"}
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 1


def test_daily_update_can_run_on_its_own_tables(spark, data_root, tmp_path):
    data, again = f"{data_root}/sf0.001", tmp_path / "again"
    first = daily.daily_update(spark, data, str(tmp_path / "first")).collect()
    again.mkdir()
    for table in ("report_files", "fetch_requests", "landed_files", "site_listing", "favourites"):
        shutil.copy(f"{data}/{table}.parquet", again)
    for table in ("price_lines", "fetch_ledger"):
        shutil.copytree(tmp_path / f"first/{table}.parquet", again / f"{table}.parquet")
    assert normalize_rows(daily.daily_update(spark, str(again)).collect()) == normalize_rows(first)
    archived = spark.read.parquet(str(tmp_path / "first/archived")).count()
    assert archived == ingest.inbox_catalog(spark, data).where("taken").count()


def test_summary_for_users_without_favourites_has_no_size_limit(spark, tmp_path):
    lines = spark.range(12_000).select(
        F.lit("Roma").alias("saleyard"),
        F.lit(dt.date(2025, 6, 8)).alias("report_date"),
        F.concat(F.lit("w"), "id").alias("weight_range"),
        F.lit(1.0).alias("head_count"),
    )
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SALE_LINES.fields if f.name not in lines.columns]
    lines.select("*", *missing).select(*SALE_LINES.fieldNames()).write.parquet(str(tmp_path / "price_lines.parquet"))
    slots = ", ".join(f"{c} string" for c in FAVOURITE_SLOTS)
    users = spark.createDataFrame([(1, "ann", *[None] * 5), (2, "bob", *[None] * 5)], f"row_no long, user string, {slots}")
    users.write.parquet(str(tmp_path / "favourites.parquet"))
    view = DashboardView(as_of=dt.datetime(2025, 6, 9), days=7)
    assert dashboard.summary_per_user(spark, str(tmp_path), view).count() == 2 * 12_001


def test_weekly_matrix_ignores_the_pivot_limit(spark, data_root):
    spark.conf.set("spark.sql.pivotMaxValues", "1")
    try:
        assert len(dashboard.weekly_pivot(spark, f"{data_root}/sf0.001").columns) > 2
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")
