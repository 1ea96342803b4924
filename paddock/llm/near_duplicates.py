"""Near duplicates from bottom-k sketches made with one hash function.

A document's sketch is the smallest hashes of its word shingles. Inverted lists of
retained hashes propose pairs, the sketch of each pair's union estimates their similarity, and the
full shingle sets of the pairs that pass decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import hashing
from paddock.llm.components import connected_components
from paddock.session import fresh_work_dir, write_step

# Hashes retained for every document, and for the ones that share enough of them with others.
COARSE, FINE = 64, 2048


def least_shared(size: int) -> int:
    """Retained hashes, of ``size``, that two sets with a similarity of 0.8 share but for one pair in a billion.

    They share ``0.8 * size`` on average; the bound lies six standard deviations below.
    """
    return int(0.8 * size - 6 * (0.16 * size) ** 0.5)


def shingle_sets(part: hashing.Slice, shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text with fewer words than a shingle has one, its whole sequence; without words it has none.
    """
    found = hashing.words(part, lower=True)
    hashes, at = hashing.windows(found.hashes, found.doc, shingle)
    edges = np.searchsorted(found.doc[at], np.arange(part.n + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    for i in np.flatnonzero((np.diff(found.first) > 0) & (np.diff(edges) == 0)):
        few = found.hashes[found.first[i] : found.first[i + 1]]
        sets[i] = hashing.windows(few, np.zeros(len(few), np.int64), len(few))[0]
    return sets


def sketches(docs: DataFrame, shingle: int, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_1`` and ``set_2`` (digest of the whole set), ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch.column(1)):
                sets = shingle_sets(part, shingle)
                digest = [[s.sum(dtype=np.uint64), hashing.mixed(s ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)] for s in sets]
                digest = np.array(digest, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.n),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digest[:, 0]),
                        pa.array(digest[:, 1]),
                        pa.array([s[:size].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_1", "set_2", "sketch"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, n_shingles long, set_1 long, set_2 long, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(sketch, fields)


def telling_hashes(sketched: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``rank``, ``hash``, ``common``: the rarest retained hashes, enough that near duplicates share one.

    Two sketches that share ``s`` hashes also share one among each one's ``length - s + 1`` rarest. So
    hashes from passages that many documents contain propose no pairs, unless most of a document is
    such. Up to ``0.8 * size`` shingles, both sketches are whole sets and the bound is exact. ``rank``
    counts a document's hashes from the rarest, from 1, with the ones no other document has. ``common``
    tells how many other documents have a document's hashes, on average.
    """
    hashes = sketched.select("doc_id", "n_shingles", F.explode("sketch").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    ranked = (
        hashes.join(shared, "hash")
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("n_docs", "hash"))).alias("by_rarity"), F.sum("n_docs").alias("total"))
    )
    n = F.col("n_shingles")
    length = F.least(n, F.lit(size))
    needed = F.when(n <= size * 4 // 5, F.ceil(n * F.lit(4) / F.lit(5))).otherwise(least_shared(size))
    alone = length - F.size("by_rarity")
    telling = F.slice("by_rarity", F.lit(1), F.greatest(length - needed + 1 - alone, F.lit(0)).cast("int"))
    common = (F.col("total") / length).alias("common")
    return ranked.select("doc_id", n, alone.alias("alone"), common, F.posexplode(telling).alias("place", "h")).select(
        "doc_id", n, (F.col("alone") + F.col("place") + 1).alias("rank"), "h.hash", "common"
    )


def similar_pairs(pairs: DataFrame, texts: DataFrame, fine: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose full sets have a similarity of ``percent`` or more.

    Sketches with fewer than ``FINE`` hashes are full sets and decide at once. For longer documents the
    smallest hashes of the pair's union estimate the similarity, and only pairs within six standard
    deviations of 0.8 or above meet with their texts.
    """
    lowest = least_shared(FINE) / FINE

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                [np.asarray(x.values, np.int64).view(np.uint64) for x in batch.column(name)] for name in ("sketch_a", "sketch_b")
            )
            passed, whole = [], []
            for x, y in zip(left, right):
                whole.append(len(x) < FINE and len(y) < FINE)
                union = np.union1d(x, y)[: None if whole[-1] else FINE]
                common = np.isin(union, x, assume_unique=True).sum() + np.isin(union, y, assume_unique=True).sum() - len(union)
                passed.append(common * 100 >= len(union) * percent if whole[-1] else common >= len(union) * lowest)
            found = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(whole, pa.bool_())], ["a", "b", "sure"])
            yield found.filter(pa.array(passed, pa.bool_()))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                some = batch.slice(start, 128)
                left, right = (
                    [s for part in hashing.slices(some.column(name)) for s in shingle_sets(part, shingle)] for name in ("text_a", "text_b")
                )
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
                total = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - common
                yield some.select(["a", "b"]).filter(pa.array(common * 100 >= total * percent))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    side = lambda table, name, value: table.select(F.col("doc_id").alias(name), F.col(value).alias(f"{value}_{name}"))
    sketch_pairs = pairs.join(side(fine, "a", "sketch"), "a").join(side(fine, "b", "sketch"), "b")
    compared = sketch_pairs.mapInArrow(compare, f"a {id_type}, b {id_type}, sure boolean")
    compared = write_step(compared, fresh_work_dir(texts.sparkSession, "compared-pairs"))
    text_pairs = compared.where("not sure").join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")
    verified = text_pairs.mapInArrow(verify, f"a {id_type}, b {id_type}")
    return compared.where("sure").select("a", "b").union(verified).distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if their shingle sets have a Jaccard similarity of ``percent`` or more, which
    must be at least 80; ``component_id`` is the smallest id reachable over links, and one document of
    each component is ``kept``. Equal sets are linked without a comparison. Documents without words
    are linked to nothing and kept, as are rows without an id.

    Only documents that share enough hashes with others are looked at closely. Pairs are tried in two
    steps, so that a large group of copies costs few comparisons: first each document with the smallest id on
    each of its lists and with the document most like all others there, then, where a list still
    holds several components, the members of different ones.
    """
    folder = fresh_work_dir(docs.sparkSession, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        return write_step(table, f"{folder}/{name}")

    sketched = stored(sketches(docs, shingle, COARSE), "sketches")
    same_set = ["n_shingles", "set_1", "set_2"]
    classes = stored(sketched.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    active = telling_hashes(sketched.join(firsts, "doc_id", "left_semi"), COARSE).select("doc_id").distinct()
    texts = stored(docs.select("doc_id", "text").join(active, "doc_id", "left_semi"), "texts")
    fine = stored(sketches(texts, shingle, FINE), "fine")
    telling = stored(telling_hashes(fine, FINE), "telling")

    ends = telling.groupBy("hash").agg(
        F.min("doc_id").alias("low"), F.max_by("doc_id", F.struct("common", "doc_id")).alias("hub"), F.max("doc_id").alias("high")
    )
    listed = telling.join(ends.where("low < high"), "hash").select("doc_id", F.explode(F.array("low", "hub")).alias("end"))
    tried = listed.where("doc_id != end").select(F.least("doc_id", "end").alias("a"), F.greatest("doc_id", "end").alias("b"))
    tried = stored(tried.distinct(), "tried")
    links = stored(similar_pairs(tried, texts, fine, shingle, percent), "links")
    found = connected_components(links)

    placed = telling.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    open_lists = placed.groupBy("hash").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("hash")
    members = stored(placed.join(open_lists, "hash"), "members")
    left = members.select("hash", F.col("doc_id").alias("a"), F.col("component").alias("x"), F.col("n_shingles").alias("n"), F.col("rank").alias("i"))
    right = members.select("hash", F.col("doc_id").alias("b"), F.col("component").alias("y"), F.col("n_shingles").alias("m"), F.col("rank").alias("j"))
    near_size = (F.col("n") * 100 >= F.col("m") * percent) & (F.col("m") * 100 >= F.col("n") * percent)
    # The first hash two whole sets share leaves room for at most this many shared ones.
    room = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) + 1
    enough = (F.greatest("n", "m") > FINE) | (room * (100 + percent) >= (F.col("n") + F.col("m")) * percent)
    apart = (F.col("a") < F.col("b")) & (F.col("x") != F.col("y"))
    rest = left.join(right, (left["hash"] == right["hash"]) & apart & near_size & enough)
    rest = stored(rest.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), "rest")
    more = stored(similar_pairs(rest, texts, fine, shingle, percent), "more")
    if not more.isEmpty():
        found = connected_components(links.union(more))

    grouped = classes.join(found.withColumnRenamed("id", "first_id"), "first_id", "left")
    grouped = grouped.select(*same_set, F.coalesce("component", "first_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketched.drop("sketch").join(grouped, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
