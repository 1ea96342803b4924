"""The dashboard selection: normalized lines, the trailing day range and dimension filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import week_start
from paddock.functions.text import MISSING_TEXT, dimension_text
from paddock.schema import FAVOURITE_SLOTS, LINE_COLUMNS, MONTH, TRIMMED_YARD

# The day ranges the dashboard offers.
DAY_RANGES = (7, 30, 60, 90, 180)

# First week of the weekly series.
SERIES_FLOOR = dt.date(2024, 1, 1)

TEXT_DIMENSIONS = ("saleyard", "category", "weight_range", "sale_prefix")


@dataclass(frozen=True)
class DashboardView:
    """One set of dashboard filters.

    ``yards=None`` means "the user's favourites"; an empty list in any filter means no filter.
    """

    as_of: dt.datetime
    days: int = 7
    user: str | None = None
    yards: tuple[str, ...] | None = None
    categories: tuple[str, ...] = ()
    weights: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()
    floor: dt.date = SERIES_FLOOR
    favourite_yards: tuple[str, ...] = field(default=(), compare=False)

    def with_days(self, days: int) -> "DashboardView":
        return replace(self, days=days)

    @property
    def yard_filter(self) -> tuple[str, ...]:
        """The yards actually filtered on: the given list, else the user's favourites."""
        return self.yards if self.yards is not None else self.favourite_yards

    @property
    def first_date(self) -> dt.date:
        """The earliest report date in the day range.

        A report date counts as its midnight and must be at or after ``as_of - days``; a
        cutoff after midnight therefore excludes the report exactly ``days`` old.
        """
        cutoff = self.as_of - dt.timedelta(days=self.days)
        first = cutoff.date()
        return first if cutoff.time() == dt.time(0) else first + dt.timedelta(days=1)


def normalize_lines(lines: DataFrame, missing: str = MISSING_TEXT) -> DataFrame:
    """Lines as the analytics read them: the four text dimensions trimmed, NULL shown as ``nan``.

    Where the stored table keeps the trimmed yard, that column is the yard, so that yard filters reach its files.
    """
    stored = {"saleyard": F.col(TRIMMED_YARD)} if TRIMMED_YARD in lines.columns and missing == MISSING_TEXT else {}
    return lines.select(
        *[
            stored.get(c, dimension_text(c, missing)).alias(c) if c in TEXT_DIMENSIONS else F.col(c)
            for c in [*LINE_COLUMNS, *(c for c in lines.columns if c == MONTH)]
        ]
    )


def month_bound(lines: DataFrame, first_date: dt.date) -> Column | None:
    """A partition-pruning predicate for tables stored with a ``report_month`` column."""
    if MONTH in lines.columns:
        return F.col(MONTH) >= F.lit(first_date.replace(day=1))
    return None


def trailing_days(lines: DataFrame, view: DashboardView) -> DataFrame:
    """Lines dated in the view's day range; NULL dates drop out and there is no upper bound."""
    cond = F.col("report_date") >= F.lit(view.first_date)
    bound = month_bound(lines, view.first_date)
    return lines.where(cond if bound is None else bound & cond).drop(MONTH)


def in_list(column: str, values: Sequence[str]) -> Column | None:
    """``column IN values``, or no condition at all when the list is empty."""
    return F.col(column).isin(list(values)) if values else None


def filter_dimensions(
    lines: DataFrame,
    yards: Sequence[str] = (),
    categories: Sequence[str] = (),
    weights: Sequence[str] = (),
    prefixes: Sequence[str] = (),
) -> DataFrame:
    """AND of four IN-lists on the normalized text; an empty list filters nothing."""
    conds = [
        c
        for c in (
            in_list("saleyard", yards),
            in_list("category", categories),
            in_list("weight_range", weights),
            in_list("sale_prefix", prefixes),
        )
        if c is not None
    ]
    for cond in conds:
        lines = lines.where(cond)
    return lines


def is_selected(view: DashboardView) -> Column:
    """Whether a normalized line is in the view's day range and passes its four filters."""
    filters = {"saleyard": view.yard_filter, "category": view.categories, "weight_range": view.weights, "sale_prefix": view.prefixes}
    selected = F.col("report_date") >= F.lit(view.first_date)
    for column, values in filters.items():
        selected &= F.col(column).isin(list(values)) if values else F.lit(True)
    return selected


def user_favourites(favourites: DataFrame) -> DataFrame:
    """Each user's favourite yards ``(user, pos, saleyard)`` from that user's first row.

    Slots keep their order, skip NULL and empty values, and are numbered from 1 without gaps.
    Users compare exactly. The first row is picked by a partial aggregate, so a user with
    many rows never gathers them in one place.
    """
    first = favourites.groupBy("user").agg(
        F.min_by(F.array(*[F.col(c) for c in FAVOURITE_SLOTS]), F.col("row_no")).alias("slots")
    )
    usable = F.filter("slots", lambda s: s.isNotNull() & (s != ""))
    return first.select("user", F.posexplode(usable).alias("pos", "saleyard")).select(
        "user", (F.col("pos") + 1).cast("int").alias("pos"), "saleyard"
    )


def favourite_yards_of(favourites: DataFrame, user: str | None) -> tuple[str, ...]:
    """One user's favourite yards, in slot order, as a Python tuple (five at most)."""
    if user is None:
        return ()
    rows = user_favourites(favourites.where(F.col("user") == user)).orderBy("pos").collect()
    return tuple(r["saleyard"] for r in rows)


def resolve_view(view: DashboardView, favourites: DataFrame) -> DashboardView:
    """Fill in the user's favourite yards, which are the default yard filter."""
    return replace(view, favourite_yards=favourite_yards_of(favourites, view.user))


def selection_lines(normalized: DataFrame, view: DashboardView) -> DataFrame:
    """Normalized lines in the day range that pass the view's four filters; repeats stay."""
    return filter_dimensions(
        trailing_days(normalized, view), view.yard_filter, view.categories, view.weights, view.prefixes
    )


def history_scope(normalized: DataFrame, view: DashboardView) -> DataFrame:
    """The view's four filters over all dates on or after the series floor, ignoring the day range."""
    cond = F.col("report_date") >= F.lit(view.floor)
    bound = month_bound(normalized, view.floor)
    scoped = normalized.where(cond if bound is None else bound & cond).drop(MONTH)
    return filter_dimensions(scoped, view.yard_filter, view.categories, view.weights, view.prefixes)


def drill_down(view: DashboardView, yard: str) -> DashboardView:
    """Narrow the view to one favourite yard; the yard list for the weekly series follows it."""
    return replace(view, yards=(yard,))


def with_week(lines: DataFrame) -> DataFrame:
    return lines.withColumn("week", week_start("report_date"))


def ordinal(order: Sequence[Column | str], partition: Sequence[str] = ()) -> Column:
    """1-based position in the given order, within each partition."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w).cast("int")
