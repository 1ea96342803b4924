"""Corpus-wide line deduplication over levelled, sorted runs of line hashes.

A store holds, for every line seen, in how many documents it occurred. Each batch of documents
adds one sorted run; when a level holds ``fanout`` runs they are merged into one run of the next
level, so the store stays at a few runs however many batches came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.columns import set_aside
from paddock.session import fresh_work_dir

EDGE_SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH = ["h1", "h2"]
# A document's repeated lines are looked up in so many groups, which keeps documents with many lines fast.
HASH_GROUPS = 256
# Runs of one level before they are merged, and the most text that a batch should hold.
FANOUT, BATCH_BYTES = 4, 64 << 30


def line_key(line: Column) -> Column:
    """A line without white space at its ends, with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(EDGE_SPACE)), CAPITALS, CAPITALS.lower())


def key_hash(key: Column) -> Column:
    """128 bits of a line key as two longs, so that different lines do not meet."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key, F.length(key)).alias("h2"))


def _group(h1: Column) -> Column:
    return F.pmod(h1, F.lit(HASH_GROUPS)).cast("int")


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id`` and ``hashes``, one row per document: the distinct hashes of its lines' keys."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), line_key))
    hashes = F.transform(F.filter(keys, lambda k: F.length(k) >= min_chars), key_hash)
    return docs.where(F.col("text").isNotNull()).select("doc_id", hashes.alias("hashes"))


class LineRuns:
    """The runs of line hashes in ``folder``, a shared folder that this store fills.

    A line found in ``min_docs`` documents is settled: later batches drop it by an anti join with
    the runs before they are counted.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = FANOUT):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, counted: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/run-{self.written:06d}"
        counted.sortWithinPartitions(*HASH).write.parquet(path)
        return path

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("h1 long, h2 long, n_docs long").parquet(*paths)
        return runs.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"))

    def add(self, batch: DataFrame) -> None:
        """Adds the unsettled lines of a batch (``hashes`` per document) as a run, then compacts full levels."""
        lines = batch.select(F.explode("hashes").alias("h")).select("h.*")
        counted = lines.groupBy(*HASH).agg(F.count("*").alias("n_docs"))
        if self.written:
            counted = counted.join(self.repeated(), HASH, "left_anti")
        self.levels[0].append(self._write(counted))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merged(self.levels[level])))
                self.levels[level] = []

    def repeated(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents over all runs."""
        runs = [path for level in self.levels for path in level]
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs).select(*HASH)


def batches_for(n_bytes: int) -> int:
    """Batches for so much text: enough for one compaction at least."""
    return max(FANOUT + 1, -(-n_bytes // BATCH_BYTES))


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, n_batches: int | None = None, keep_first: bool = False
) -> DataFrame:
    """Every document without the lines whose key occurs in at least ``min_docs`` documents.

    Returns the columns of ``docs`` with ``text`` cleaned, and a struct ``line_counts``
    (``n_lines`` before, ``n_dropped``). Documents enter the runs in ``n_batches`` batches (default:
    by the bytes of text, see :func:`batches_for`), and the result does not depend on how many. A line counts once per row it occurs in. A null or
    empty text has one empty line and is returned as empty. Blank lines stay unless ``min_chars``
    is 0. With ``keep_first``, a repeated line stays in the document with the smallest id that has it, so
    that a text with many copies is not lost whole. Other columns stay as they are, whatever their names, but for
    one named ``line_counts``, which is replaced.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "line-runs")
    n_batches = n_batches or batches_for(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    line_hashes(docs, min_chars).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))).write.partitionBy(
        "batch"
    ).parquet(f"{folder}/hashes")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    stored = f"doc_id {id_type}, hashes array<struct<h1:bigint,h2:bigint>>, batch int"
    hashes = spark.read.schema(stored).parquet(f"{folder}/hashes")
    runs = LineRuns(spark, folder, min_docs)
    for batch in range(n_batches):
        runs.add(hashes.where(F.col("batch") == batch))
    lines = hashes.select("doc_id", F.explode("hashes").alias("h")).select("doc_id", "h.*")
    repeated = runs.repeated()
    if keep_first:
        repeated = repeated.join(lines.groupBy(*HASH).agg(F.min("doc_id").alias("first_id")), HASH)
    marks = lines.join(repeated, HASH)
    if keep_first:
        marks = marks.where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    # Both steps group within the partitions by document.
    found = (
        marks.repartition("doc_id")
        .groupBy("doc_id", _group(F.col("h1")).alias("part"))
        .agg(F.collect_set(F.struct(*HASH)).alias("hashes"))
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(F.map_from_entries(F.collect_list(F.struct("part", "hashes"))).alias("repeated"))
    )
    rows, columns = set_aside(docs)
    split = rows.withColumn("lines", F.split(F.coalesce(F.col("text"), F.lit("")), "\n"))
    marked = split.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    # Each line carries its own hash: a caller's filter on the text may copy this expression, which must not hash all lines for each line.
    hashed = F.transform("lines", lambda line: F.struct(line.alias("line"), key_hash(line_key(line)).alias("hash")))

    def stays(line: Column) -> Column:
        own = line["hash"]
        return ~F.coalesce(F.array_contains(F.element_at("repeated", _group(own["h1"])), own), F.lit(False))

    kept = F.when(F.col("repeated").isNotNull(), F.filter(hashed, stays)["line"]).otherwise(F.col("lines"))
    n_lines = F.size("lines").cast("long")
    done = marked.withColumn("kept", kept).select(
        *[c for c in rows.columns if c != "text"],
        F.array_join("kept", "\n").alias("text"),
        F.struct(n_lines.alias("n_lines"), (n_lines - F.size("kept")).alias("n_dropped")).alias("counts"),
    )
    return done.select(*[columns[c] for c in docs.columns if c != "line_counts"], F.col("counts").alias("line_counts"))
