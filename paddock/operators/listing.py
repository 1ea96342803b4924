"""Fetch planning over the source site's listing of report dates.

The listing holds, per listing run, yards in order and each yard's date labels, meant to be
newest first. Planning walks each yard's labels: a yard whose first label is ``(Blank)`` is
skipped, the walk stops at the first date on or before the cutoff, and labels already in
the fetch ledger are dropped. The walk is order-dependent, so it is written with window
aggregates over each (run, yard); the optional carry-over guard, which depends on the
decisions taken for earlier yards, is a fold over one summary row per yard.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import parse_label_date
from paddock.functions.text import strip_text

BLANK_LABEL = "(Blank)"

# Labels on or before this date end a yard's walk.
FETCH_CUTOFF = dt.date(2024, 1, 1)

LISTING_COLUMNS = ("run_id", "yard_pos", "saleyard", "date_pos", "raw_date", "report_date")


def clean_listing(listing: DataFrame) -> DataFrame:
    """Trimmed names and labels; empty and repeated labels removed per yard; labels parsed.

    A yard name seen at several positions of one run keeps its lowest position; a label seen
    several times (copies of a row included) keeps its first position. Unparseable labels
    stay, with a NULL date, because the walk still sees them.
    """
    trimmed = listing.select(
        "run_id",
        "yard_pos",
        strip_text("saleyard").alias("saleyard"),
        "date_pos",
        strip_text("raw_date").alias("raw_date"),
    ).where(F.col("saleyard") != "")
    # The window and the aggregate both cluster on (run, yard name): the aggregate reuses
    # the window's shuffle and combines repeated labels map-side.
    by_name = Window.partitionBy("run_id", "saleyard")
    return (
        trimmed.withColumn("_first_pos", F.min("yard_pos").over(by_name))
        .where((F.col("yard_pos") == F.col("_first_pos")) & (F.col("raw_date") != ""))
        .groupBy("run_id", "saleyard", "yard_pos", "raw_date")
        .agg(F.min("date_pos").alias("date_pos"))
        .select(*LISTING_COLUMNS[:-1], parse_label_date("raw_date").alias("report_date"))
    )


def listing_yard_order(listing: DataFrame) -> DataFrame:
    """Per run, the distinct trimmed yard names in order of first appearance, from 1."""
    firsts = (
        listing.select("run_id", strip_text("saleyard").alias("saleyard"), "yard_pos")
        .where(F.col("saleyard") != "")
        .groupBy("run_id", "saleyard")
        .agg(F.min("yard_pos").alias("first_pos"))
    )
    order = Window.partitionBy("run_id").orderBy("first_pos", "saleyard")
    return firsts.withColumn("ordinal", F.row_number().over(order).cast("int"))


def walk_yards(cleaned: DataFrame, cutoff: dt.date = FETCH_CUTOFF) -> DataFrame:
    """Rows a yard walk visits before stopping, with the yard's first label.

    Drops yards whose first label is ``(Blank)``, drops every label from the first one dated
    on or before ``cutoff`` on, and drops labels without a date (they do not stop the walk).
    Adds ``first_label`` for the carry-over guard.
    """
    yard = Window.partitionBy("run_id", "yard_pos")
    stop = F.min(F.when(F.col("report_date") <= F.lit(cutoff), F.col("date_pos"))).over(yard)
    first_label = F.min_by("raw_date", "date_pos").over(yard)
    walked = cleaned.withColumn("first_label", first_label).withColumn("_stop", stop)
    return walked.where(
        (F.col("first_label") != BLANK_LABEL)
        & (F.col("_stop").isNull() | (F.col("date_pos") < F.col("_stop")))
        & F.col("report_date").isNotNull()
    ).drop("_stop")


def ledger_pairs(ledger: DataFrame) -> DataFrame:
    """Ledger rows as ``(saleyard, report_date)``: yards and labels trimmed, labels read day-first."""
    return ledger.select(strip_text("saleyard").alias("saleyard"), parse_label_date(strip_text("report_date")).alias("report_date"))


def pending_reports(walked: DataFrame, ledger: DataFrame) -> DataFrame:
    """Walked rows whose (yard, date) is not in the ledger.

    A left anti join: Spark broadcasts the ledger when its size is under the broadcast
    threshold and otherwise shuffles both sides by (yard, date).
    """
    pairs = ledger_pairs(ledger).where(F.col("report_date").isNotNull())
    return walked.join(pairs, ["saleyard", "report_date"], "left_anti")


def plan_fetches(listing: DataFrame, ledger: DataFrame, cutoff: dt.date = FETCH_CUTOFF) -> DataFrame:
    """Listed reports still to fetch, one row per remaining listing row."""
    return pending_reports(walk_yards(clean_listing(listing), cutoff), ledger).select(*LISTING_COLUMNS)


def skip_carried_over(pending: DataFrame) -> DataFrame:
    """Apply the carry-over guard to pending rows (which carry ``first_label``).

    Within a run, yards are visited in position order with a text state, initially empty. A
    yard whose first label equals the state is dropped whole; otherwise, if it has pending
    rows, the state becomes the label of its last pending row. Each yard is first reduced to
    one summary row; the fold then runs per run over those summaries (one per yard, not per
    label) with ``aggregate`` on the position-sorted array, and the kept yards are joined back.
    """
    summaries = pending.groupBy("run_id", "yard_pos").agg(
        F.first("first_label").alias("first_label"),
        F.max_by("raw_date", "date_pos").alias("last_label"),
    )
    folded = summaries.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("yard_pos", "first_label", "last_label"))).alias("yards")
    )
    init = F.struct(F.lit("").alias("state"), F.array().cast("array<int>").alias("kept"))

    def step(acc, y):
        carried = y["first_label"] == acc["state"]
        return F.when(carried, acc).otherwise(
            F.struct(
                y["last_label"].alias("state"),
                F.array_append(acc["kept"], y["yard_pos"]).alias("kept"),
            )
        )

    kept = folded.select("run_id", F.explode(F.aggregate("yards", init, step)["kept"]).alias("yard_pos"))
    return pending.join(kept, ["run_id", "yard_pos"], "left_semi")


def plan_fetches_carry_over(listing: DataFrame, ledger: DataFrame, cutoff: dt.date = FETCH_CUTOFF) -> DataFrame:
    """The fetch plan with the carry-over guard: also skip a yard whose first label equals
    the last date saved for an earlier yard of the run (every pending fetch counts as saved)."""
    pending = pending_reports(walk_yards(clean_listing(listing), cutoff), ledger)
    return skip_carried_over(pending).select(*LISTING_COLUMNS)


def fetch_backlog(pending: DataFrame) -> DataFrame:
    """Per listing run and yard: pending fetches and the oldest and newest pending report
    date, to size a fetch run. One partial aggregate over the pending rows."""
    return pending.groupBy("run_id", "yard_pos", "saleyard").agg(
        F.count("*").alias("pending"),
        F.min("report_date").alias("oldest_date"),
        F.max("report_date").alias("newest_date"),
    )
