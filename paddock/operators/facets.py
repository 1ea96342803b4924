"""Cascading filter options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.selection import DashboardView, ordinal, trailing_days

FACETS = ("saleyard", "category", "weight_range", "sale_prefix")


def _member(column: str, values: Sequence[str]):
    return F.col(column).isin(list(values)) if values else F.lit(True)


def facet_options(normalized: DataFrame, view: DashboardView, favourites: DataFrame | None = None) -> DataFrame:
    """``(facet, value, pos)``: the choices each filter offers given the choices above it.

    Yards are those dated in the day range plus the user's favourites; categories come from
    the yard-filtered lines, weight ranges from those narrowed by category, and prefixes from
    those narrowed by weight range. Each line emits one (facet, value) pair per facet it
    reaches, and a distinct (partial aggregate first) reduces them, so the lines are read
    once and only distinct values cross the shuffle.
    """
    window = trailing_days(normalized, view)
    in_yards = _member("saleyard", view.yard_filter)
    in_cats = in_yards & _member("category", view.categories)
    in_weights = in_cats & _member("weight_range", view.weights)
    pairs = F.array(
        F.struct(F.lit("saleyard").alias("facet"), F.col("saleyard").alias("value")),
        F.when(in_yards, F.struct(F.lit("category").alias("facet"), F.col("category").alias("value"))),
        F.when(in_cats, F.struct(F.lit("weight_range").alias("facet"), F.col("weight_range").alias("value"))),
        F.when(in_weights, F.struct(F.lit("sale_prefix").alias("facet"), F.col("sale_prefix").alias("value"))),
    )
    seen = window.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p")).select("p.facet", "p.value")
    if view.favourite_yards:
        favs = seen.sparkSession.createDataFrame(
            [("saleyard", y) for y in view.favourite_yards], "facet string, value string"
        )
        seen = seen.unionByName(favs)
    options = seen.where(F.col("value").isNotNull()).distinct()
    return options.select("facet", "value", ordinal([F.col("value")], ["facet"]).alias("pos"))
