"""Shards of near-equal bytes, found by a histogram sort.

Documents are ordered by a 63-bit hash of id and text, a reproducible shuffle. Splitters
between shards are found by counting: each round counts the exact bytes below evenly spaced
probe keys, keeps for every splitter the one cell its target falls in, and probes that cell
more finely, until the count is within tolerance or the cell cannot be divided. Only
then do the documents move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_root

KEY_BITS = 63
PROBE_BITS = 10


@dataclass(frozen=True)
class Splitter:
    """A shard boundary: rows with a key below ``key`` lie before it, ``below`` bytes in all."""

    key: int
    below: int


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus 1; a missing text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def order_key(doc_id: Column, text: Column) -> Column:
    """Place of a document in the shuffled order, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 1)


def find_splitters(sized: DataFrame, n_shards: int, tolerance: float) -> list[Splitter]:
    """The ``n_shards - 1`` boundaries that cut ``sized`` (key, size) into near-equal bytes.

    A round collects at most ``2**PROBE_BITS`` sums for each splitter still open, whatever the
    number of rows. ``tolerance`` is a share of a shard's ideal size.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    found: dict[int, Splitter] = {}
    # Splitter number -> (first key of its cell, bytes below that key).
    cells = {i: (0, 0) for i in range(1, n_shards)}
    shift = KEY_BITS
    while cells:
        step = max(shift - PROBE_BITS, 0)
        starts = sorted({start for start, _ in cells.values()})
        inside = sized if shift == KEY_BITS else sized.where(F.shiftright("key", shift).isin([s >> shift for s in starts]))
        counted = inside.groupBy(F.shiftright("key", step).alias("probe")).agg(F.sum("size").alias("size")).collect()
        sizes = sorted((row["probe"] << step, row["size"]) for row in counted)
        still_open = {}
        for i, (start, below) in cells.items():
            target = total * i / n_shards
            best = Splitter(start, below)
            for probe, size in sizes:
                if probe < start or (shift < KEY_BITS and probe >= start + (1 << shift)):
                    continue
                after = Splitter(probe + (1 << step), below + size)
                if after.below >= target:
                    nearest = min(best, after, key=lambda s: abs(s.below - target))
                    if step and abs(nearest.below - target) > tolerance * total / n_shards:
                        still_open[i] = (probe, below)
                    best = nearest
                    break
                best, below = after, after.below
            found[i] = best
        cells, shift = still_open, step
    return [found[i] for i in range(1, n_shards)]


def shard_of(key: Column, splitters: list[Splitter]) -> Column:
    """Number of splitters at or below ``key``, by binary search in nested conditions."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < F.lit(splitters[middle].key), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(splitters))


def shard_documents(
    docs: DataFrame, n_shards: int = 16, tolerance: float = 0.0005, block_bytes: int = 8 << 20
) -> DataFrame:
    """``doc_id``, ``text``, ``size``, ``shard`` (from 0) and ``slot`` (from 0 without gaps per shard).

    Shards hold near-equal bytes: a boundary is off by ``tolerance`` of a shard at most, or by
    about half the document it falls in. Slots are numbered in blocks of about ``block_bytes`` of
    neighbouring keys, so no task holds a whole shard. A null text counts 1 byte; a null id is an
    id like any other. Whole-row copies share a key and stay together. An empty table gives
    an empty result. Other columns are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    keyed = docs.select(
        "doc_id", "text", order_key(F.col("doc_id"), F.col("text")).alias("key"), text_size(F.col("text")).alias("size")
    )
    sized = keyed.select("key", "size").checkpoint()
    splitters = find_splitters(sized, n_shards, tolerance)
    total = sized.agg(F.sum("size")).first()[0] or 0
    block_bits = max(6, (total // block_bytes).bit_length())
    shard = shard_of(F.col("key"), splitters)
    block = F.shiftright("key", KEY_BITS - block_bits)
    counts = sized.groupBy(shard.alias("shard"), block.alias("block")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    in_block = Window.partitionBy("shard", "block").orderBy("key", "doc_id")
    return (
        keyed.withColumns({"shard": shard, "block": block})
        .withColumn("place", F.row_number().over(in_block))
        .join(offsets, ["shard", "block"])
        .select("doc_id", "text", "size", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot"))
    )
