"""Removal of passages that an earlier document already has, by sharded phrase automata.

Every window of words is assigned to an anchor, the five-word phrase in it with the smallest hash,
so equal windows have equal anchors. Anchors that only one document has are dropped. The
stretches around the others are dealt to shards by anchor; each shard confirms which windows
occur in several documents, compiles them into Aho-Corasick automata and runs all its
stretches through them. Stretches that many documents share travel once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import hashing
from paddock.session import fresh_work_dir, write_step

ANCHOR_WORDS = 5
# Stretches compiled into one automaton (small ones stay in the processor's cache), and documents per
# anchor above which its windows are dealt one by one, so that no anchor fills a shard.
AUTOMATON_STRETCHES, SPLIT_ABOVE = 200, 20_000
# Characters that stand for one word in an automaton.
CODE_LENGTH = 3


def _anchors(found: hashing.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hash and first word of every window of ``size`` words."""
    phrases, at = hashing.windows(found.hashes, found.doc, ANCHOR_WORDS)
    _, windows_at = hashing.windows(found.hashes, found.doc, size)
    if not len(windows_at):
        return np.zeros(0, np.uint64), windows_at
    by_word = np.full(len(found.hashes) + size, np.iinfo(np.uint64).max, np.uint64)
    by_word[at] = phrases
    lowest = by_word[windows_at].copy()
    for i in range(1, size - ANCHOR_WORDS + 1):
        np.minimum(lowest, by_word[windows_at + i], out=lowest)
    return lowest, windows_at


def shared_anchors(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``shared``, its anchors that other documents have too, with their document counts."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch.column(1)):
                found = hashing.words(part)
                anchors, at = _anchors(found, size)
                order = np.lexsort((anchors, found.doc[at]))
                anchors, doc = anchors[order], found.doc[at][order]
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
                ids = batch.column(0).take(pa.array(part.first + doc[new]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(anchors[new].view(np.int64))], ["doc_id", "anchor"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    marks = docs.select("doc_id", "text").mapInArrow(mark, f"doc_id {id_type}, anchor long")
    # The count needs both columns, and the join's own filter comes first here: so both read one and the same shuffle.
    marks = marks.where("doc_id is not null and anchor is not null").repartition("anchor")
    counts = marks.groupBy("anchor").agg(F.count("doc_id").alias("n_docs")).where("n_docs > 1")
    return marks.join(counts, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "n_docs")).alias("shared"))


def _single_spaced(part: hashing.Slice, found: hashing.Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a slice with one space between them, and where each starts and ends."""
    lengths = found.ends - found.starts
    ends = np.cumsum(lengths + 1) - 1
    inside = ~hashing.IS_SPACE[part.data]
    spaced = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    kept = np.ones(len(spaced), bool)
    kept[ends] = False
    spaced[kept] = part.data[inside]
    return spaced.tobytes(), ends - lengths, ends


def stretches(docs: DataFrame, shared: DataFrame, size: int) -> DataFrame:
    """``shard``, ``stretch`` (words), ``doc_id``, ``place`` (first word) around the shared anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.column(2).offsets.to_numpy()
            entries = batch.column(2).values
            known = np.asarray(entries.field("anchor"), np.int64).view(np.uint64)
            counts = np.asarray(entries.field("n_docs"), np.int64)
            for part in hashing.slices(batch.column(1)):
                found = hashing.words(part)
                anchors, at = _anchors(found, size)
                doc = found.doc[at]
                # A document's number takes part in the hash, so that one search serves the whole slice.
                low, high = bounds[part.first], bounds[part.first + part.n]
                owner = np.repeat(np.arange(part.n), np.diff(bounds[part.first : part.first + part.n + 1]))
                wanted = hashing.mixed(known[low:high] + hashing.mixed(owner.astype(np.uint64)))
                order = np.argsort(wanted)
                wanted, n_docs = wanted[order], counts[low:high][order]
                keys = hashing.mixed(anchors + hashing.mixed(doc.astype(np.uint64)))
                slot = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                hit = wanted[slot] == keys
                # Neighbouring windows with one anchor make one stretch, unless the anchor is split.
                split = n_docs[slot] > SPLIT_ABOVE
                new = np.ones(len(at) + 1, bool)
                new[1:-1] = (keys[1:] != keys[:-1]) | split[1:] | split[:-1]
                first, last = np.flatnonzero(hit & new[:-1]), np.flatnonzero(hit & new[1:])
                whole, _ = hashing.windows(found.hashes, found.doc, size)
                shard = np.where(split[first], hashing.mixed(whole[first]), anchors[first]).view(np.int64)
                text, starts, ends = _single_spaced(part, found)
                spans = zip(starts[at[first]].tolist(), ends[at[last] + size - 1].tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard),
                        pa.array([text[a:b] for a, b in spans], pa.binary()).cast(pa.string()),
                        batch.column(0).take(pa.array(part.first + doc[first])),
                        pa.array(at[first] - found.first[doc[first]]),
                    ],
                    ["shard", "stretch", "doc_id", "place"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"shard long, stretch string, doc_id {id_type}, place long"
    return docs.select("doc_id", "text").join(shared, "doc_id").mapInArrow(cut, fields)


def _word_code(n: int) -> str:
    """``CODE_LENGTH`` characters for the n-th word; each position has its own range, so matches start at words."""
    return chr(0x100 + (n & 127)) + chr(0x200 + (n >> 7 & 127)) + chr(0x300 + (n >> 14))


def _locate(rows: list[tuple[int, str, int, int]], size: int) -> Iterator[tuple[int, str, list[int], list[int]]]:
    """For stretches (shard, words, first and last document with them): where windows lie that several documents have.

    Yields shard, stretch, the windows' places in it and the first document that has each.
    """
    codes: dict[str, str] = {}
    first_doc: dict[str, int] = {}
    several = set()
    texts = []
    for _, stretch, low, high in rows:
        words = stretch.split(" ")
        for word in words:
            if word not in codes:
                codes[word] = _word_code(len(codes))
        text = "".join([codes[word] for word in words])
        texts.append(text)
        for start in range(0, len(text) - size * CODE_LENGTH + 1, CODE_LENGTH):
            window = text[start : start + size * CODE_LENGTH]
            known = first_doc.setdefault(window, low)
            if known != low or low != high:
                several.add(window)
                if low < known:
                    first_doc[window] = low
    if not several:
        return
    automaton = ahocorasick.Automaton()
    for window in several:
        automaton.add_word(window, first_doc[window])
    automaton.make_automaton()
    for (shard, stretch, _, high), text in zip(rows, texts):
        found = [((end + 1) // CODE_LENGTH - size, first) for end, first in automaton.iter(text) if first < high]
        if found:
            yield shard, stretch, [place for place, _ in found], [first for _, first in found]


def locate_repeats(dealt: DataFrame, size: int) -> DataFrame:
    """``shard``, ``stretch_hash``, ``places``, ``firsts`` of the stretches that hold windows of several documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def located(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*_locate(rows, size))) or [[], [], [], []]
            types = [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "stretch", "places", "firsts"])

        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if len(rows) >= AUTOMATON_STRETCHES and row[0] != rows[-1][0]:
                    yield located(rows)
                    rows = []
                rows.append(row)
        yield located(rows)

    distinct = dealt.groupBy("shard", "stretch").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    n_parts = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = distinct.repartition(n_parts, "shard").sortWithinPartitions("shard")
    found = ordered.mapInArrow(run, "shard long, stretch string, places array<long>, firsts array<long>")
    return found.select("shard", F.xxhash64("stretch").alias("stretch_hash"), "places", "firsts")


def drop_repeated_phrases(docs: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for every row.

    A word goes if a window of ``size`` words around it also starts in a document with a smaller id.
    Windows are judged on the input, so a passage stays in the first document that has it. Words
    keep their case and are joined by one space. A null or empty text gives no words and an empty
    text. ``doc_id`` must be a whole number; rows without one keep all their words.
    """
    dealt = stretches(docs, shared_anchors(docs, size), size)
    folder = fresh_work_dir(docs.sparkSession, "phrases")
    dealt = write_step(dealt, f"{folder}/stretches")
    repeats = write_step(locate_repeats(dealt, size), f"{folder}/repeats")
    marks = dealt.select("doc_id", "place", "shard", F.xxhash64("stretch").alias("stretch_hash")).join(repeats, ["shard", "stretch_hash"])
    earlier = F.filter(F.arrays_zip("places", "firsts"), lambda w: w["firsts"] < F.col("doc_id"))
    starts = F.transform(earlier, lambda w: w["places"] + F.col("place"))
    removed = (
        marks.select("doc_id", starts.alias("starts"))
        .where(F.size("starts") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
        .withColumnRenamed("doc_id", "id")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, texts = [], [], []
            for text, starts in zip(batch.column(1).fill_null("").cast(pa.binary()).to_pylist(), batch.column(2)):
                words = text.split()
                counts.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(np.asarray(starts.values, np.int64))
                    change[at] += 1
                    change[at + size] -= 1
                    words = list(compress(words, (np.cumsum(change)[:-1] == 0).tolist()))
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = docs.select("doc_id", "text").join(removed, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(remove, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
