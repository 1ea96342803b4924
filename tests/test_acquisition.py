"""Fetch planning and fetch bookkeeping against plain-Python statements of the same rules.

Listings, ledgers and landed files here are made up for the tests: small random runs with
padded names, repeated and empty labels, ``(Blank)`` yards, unreadable labels and exact
duplicate rows.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from paddock.functions.dates import format_report_date
from paddock.operators import landing, listing
from paddock.schema import FETCH_LEDGER, FETCH_REQUESTS, LANDED_FILES, SITE_LISTING
from tests.conftest import normalize_rows

CUTOFF = listing.FETCH_CUTOFF


def parse_label(text: str):
    parts = text.split("/")
    if len(parts) != 3 or not all(p.isdigit() for p in parts):
        return None
    d, m, y = parts
    if not (1 <= len(d) <= 2 and 1 <= len(m) <= 2 and len(y) == 4):
        return None
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def walk_by_hand(rows, ledger, carry_over):
    """The planning rules as a loop: per run, yards in position order, labels in order."""
    done = {(y.strip(), parse_label(d.strip())) for y, d in ledger}
    out = []
    for run in sorted({r[0] for r in rows}):
        run_rows = sorted(set(r for r in rows if r[0] == run), key=lambda r: (r[1], r[3]))
        first_pos = {}
        for _, pos, name, _, _ in run_rows:
            if name.strip():
                first_pos.setdefault(name.strip(), pos)
                first_pos[name.strip()] = min(first_pos[name.strip()], pos)
        state = ""
        for name, pos in sorted(first_pos.items(), key=lambda kv: kv[1]):
            labels, seen = [], set()
            for _, p, n, date_pos, raw in run_rows:
                label = raw.strip()
                if p == pos and n.strip() == name and label and label not in seen:
                    seen.add(label)
                    labels.append((date_pos, label))
            if not labels or labels[0][1] == listing.BLANK_LABEL:
                continue
            if carry_over and labels[0][1] == state:
                continue
            pending = []
            for date_pos, label in labels:
                day = parse_label(label)
                if day is None:
                    continue
                if day <= CUTOFF:
                    break
                if (name, day) not in done:
                    pending.append((run, pos, name, date_pos, label, day))
            out.extend(pending)
            if pending:
                state = pending[-1][4]
    return out


def random_listing(rng: random.Random):
    names = ["Wagga", " Wagga ", "Dubbo", "Roma", "Casino ", "", "Carcoar"]
    days = [dt.date(2023, 12, 30), dt.date(2024, 1, 1), dt.date(2024, 1, 2)] + [
        dt.date(2025, rng.randint(1, 4), rng.randint(1, 28)) for _ in range(6)
    ]

    def spell(day):
        return rng.choice([f"{day.day}/{day.month}/{day.year}", day.strftime("%d/%m/%Y"), f" {day:%d/%m/%Y} "])

    rows = []
    for run in range(rng.randint(1, 2)):
        for pos in range(rng.randint(1, 6)):
            name = rng.choice(names)
            labels = [listing.BLANK_LABEL] if rng.random() < 0.15 else []
            labels += [
                rng.choice([spell(rng.choice(days)), spell(rng.choice(days)), "", "31/02/2025", "soon"])
                for _ in range(rng.randint(0, 6))
            ]
            for date_pos, label in enumerate(labels):
                rows.append((run, pos, name, date_pos, label))
    rows += rng.sample(rows, min(2, len(rows)))
    ledger = [
        (rng.choice(names) or "Roma", spell(rng.choice(days)))
        for _ in range(rng.randint(0, 8))
    ] + [(" Dubbo", "junk")]
    return rows, ledger


def as_rows(df):
    return normalize_rows(df.collect())


@pytest.mark.parametrize("seed", range(12))
def test_plans_match_a_hand_walk(spark, seed):
    rng = random.Random(seed)
    rows, ledger = random_listing(rng)
    listing_df = spark.createDataFrame(rows, SITE_LISTING)
    ledger_df = spark.createDataFrame(ledger, FETCH_LEDGER)
    plain = listing.plan_fetches(listing_df, ledger_df)
    guarded = listing.plan_fetches_carry_over(listing_df, ledger_df)
    assert as_rows(plain) == normalize_rows(walk_by_hand(rows, ledger, carry_over=False))
    assert as_rows(guarded) == normalize_rows(walk_by_hand(rows, ledger, carry_over=True))


def test_carry_over_skips_yard_starting_at_last_saved_date(spark):
    rows = [
        (1, 0, "Wagga", 0, "10/04/2025"),
        (1, 0, "Wagga", 1, "03/04/2025"),
        (1, 1, "Dubbo", 0, "03/04/2025"),  # starts where Wagga's walk ended: carried over
        (1, 1, "Dubbo", 1, "27/03/2025"),
        (1, 2, "Roma", 0, "03/04/2025"),  # state is still Wagga's last date
        (1, 3, "Casino", 0, "(Blank)"),
        (1, 3, "Casino", 1, "02/04/2025"),
        (1, 4, "Carcoar", 0, "01/04/2025"),
        (1, 4, "Carcoar", 1, "01/01/2024"),  # the cutoff ends the walk
        (1, 4, "Carcoar", 2, "09/04/2025"),  # newer, but after the stop
    ]
    listing_df = spark.createDataFrame(rows, SITE_LISTING)
    ledger_df = spark.createDataFrame([], FETCH_LEDGER)
    got = listing.plan_fetches_carry_over(listing_df, ledger_df).select("saleyard", "raw_date").collect()
    assert sorted(map(tuple, got)) == [("Carcoar", "01/04/2025"), ("Wagga", "03/04/2025"), ("Wagga", "10/04/2025")]


def test_nothing_pending_after_recording_every_fetch(spark):
    rng = random.Random(99)
    rows, ledger = random_listing(rng)
    listing_df = spark.createDataFrame(rows, SITE_LISTING)
    ledger_df = spark.createDataFrame(ledger, FETCH_LEDGER)
    pending = listing.plan_fetches(listing_df, ledger_df)
    updated = landing.record_downloads(ledger_df, pending)
    as_labels = updated.select("saleyard", format_report_date("report_date").alias("report_date"))
    assert listing.plan_fetches(listing_df, as_labels).count() == 0
    # Recording the same fetches again changes nothing.
    again = landing.record_downloads(as_labels, pending)
    assert as_rows(again) == as_rows(updated)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_latest_landed_and_outcomes(spark):
    day = dt.date(2025, 4, 7)
    requests = spark.createDataFrame(
        [
            (1, "Wagga Wagga", day, ts("2025-04-07 10:00:00")),
            (2, "Dubbo", day, ts("2025-04-07 11:00:00")),
            (3, "Roma", day, ts("2025-04-07 12:00:00")),
            (4, "Casino", day, ts("2025-04-07 13:00:00")),
            (5, "Carcoar", day, ts("2025-04-07 14:00:00")),
        ],
        FETCH_REQUESTS,
    )
    landed = spark.createDataFrame(
        [
            # Request 1: the newest fresh file wins; a file from just under a second before
            # the start still counts as fresh; an older one is stale.
            (1, "old.csv", ts("2025-04-07 09:00:00")),
            (1, "export.csv", ts("2025-04-07 09:59:59.500000")),
            (1, "export (1).xlsx", ts("2025-04-07 10:00:30")),
            (1, "notes.txt", ts("2025-04-07 10:05:00")),
            # Request 2: a partial download blocks any pick.
            (2, "export.csv", ts("2025-04-07 11:00:10")),
            (2, "export.csv.crdownload", ts("2025-04-07 11:00:20")),
            # Request 3: only stale files.
            (3, "export.csv", ts("2025-04-07 11:59:58")),
            # Request 4: a time tie goes to the greater name.
            (4, "a.csv", ts("2025-04-07 13:00:05")),
            (4, "b.xlsx", ts("2025-04-07 13:00:05")),
        ],
        LANDED_FILES,
    )
    kept = {r["request_id"]: (r["file_name"], r["target_name"]) for r in landing.latest_landed(requests, landed).collect()}
    assert kept == {1: ("export (1).xlsx", "Wagga_Wagga_07-04-2025.xlsx"), 4: ("b.xlsx", "Casino_07-04-2025.xlsx")}
    outcomes = {r["request_id"]: (r["outcome"], r["files"]) for r in landing.fetch_outcomes(requests, landed).collect()}
    assert outcomes == {
        1: ("saved_xlsx", 4),
        2: ("partial", 2),
        3: ("stale", 1),
        4: ("saved_xlsx", 2),
        5: ("none", 0),
    }


def test_unloaded_downloads(spark):
    ledger = spark.createDataFrame(
        [("Dubbo ", "07/04/2025"), ("Dubbo", "7/4/2025"), ("Roma", "08/04/2025"), ("Roma", "bad")], FETCH_LEDGER
    )
    lines = spark.createDataFrame([("Dubbo", dt.date(2025, 4, 7))], "saleyard string, report_date date")
    got = landing.unloaded_downloads(ledger, lines).collect()
    assert [tuple(r) for r in got] == [("Roma", dt.date(2025, 4, 8))]


def test_listing_yard_order(spark):
    rows = [(7, 3, " Roma", 0, "x"), (7, 1, "Dubbo", 0, "x"), (7, 2, "Roma", 0, "x"), (7, 0, " ", 0, "x"), (8, 0, "Roma", 0, "x")]
    got = listing.listing_yard_order(spark.createDataFrame(rows, SITE_LISTING)).orderBy("run_id", "ordinal").collect()
    assert [(r["run_id"], r["saleyard"], r["ordinal"]) for r in got] == [(7, "Dubbo", 1), (7, "Roma", 2), (8, "Roma", 1)]


def test_plan_is_the_same_however_the_listing_is_split(spark):
    rows, ledger = random_listing(random.Random(5))
    listing_df = spark.createDataFrame(rows, SITE_LISTING)
    ledger_df = spark.createDataFrame(ledger, FETCH_LEDGER)
    one = as_rows(listing.plan_fetches_carry_over(listing_df.coalesce(1), ledger_df))
    many = as_rows(listing.plan_fetches_carry_over(listing_df.repartition(7, F.rand(3)), ledger_df.repartition(3)))
    assert one == many
