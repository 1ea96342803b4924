"""Input columns under names that an operator's working columns can't meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The table with every column but ``doc_id`` and ``text`` renamed, and how each is selected under its own name."""
    names = {c: c if c in ("doc_id", "text") else f"input_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    return renamed, {c: F.col(name).alias(c) for c, name in names.items()}
