"""Benchmark decontamination by template: finds questions even when their values were changed.

Numbers, names and units become typed placeholders. Windows of the resulting templates are
hash-joined between documents and benchmark; then the values in the placeholders must map
one to one from question to document, as they do when a question was only given new values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import hashing

NUMBER_WORDS = (
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
    "nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
UNITS = (
    "mm cm km kg mg ml kwh mph kmh inch inches feet foot yard yards mile miles metre metres meter meters kilometre "
    "kilometres kilometer kilometers gram grams kilogram kilograms pound pounds ounce ounces litre litres liter liters "
    "second seconds minute minutes hour hours day days week weeks month months year years dollar dollars euro euros "
    "cent cents percent degrees celsius fahrenheit volts watts"
).split()
# Words that a number goes on after, with "and" or without: one hundred and five.
SCALES = "hundred thousand million billion".split()
# Words that are no names though they open sentences.
COMMON_WORDS = (
    "a an the this that these those here there some any each every all both no not one only another other many much more most few several "
    "i you he she it we they my your his her its our their who whom whose which what when where why how if then so because although though "
    "while since until unless whether as and or but nor yet also however therefore thus hence in on at by for from to of with without into "
    "onto over under after before during between among through about against along around near is are was were be been being am do does "
    "did has have had can could should would shall must might let calculate compute find determine solve write give given suppose assume "
    "consider choose select explain describe answer question show prove name list state use using read complete identify imagine once "
    "today yesterday tomorrow now later first second next last finally"
).split()

NUMBER, UNIT, NAME = 1, 2, 3
# Window hashes are first looked up in a table of this many bits, whatever the benchmark's size.
FILTER_BITS = 24


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.sort(np.concatenate([hashing.words(part, lower=True).hashes for part in hashing.slices(pa.array(words))]))


_NUMBER_HASHES, _UNIT_HASHES = _word_hashes(NUMBER_WORDS), _word_hashes(UNITS)
_SCALE_HASHES, _COMMON_HASHES = _word_hashes(SCALES), _word_hashes(COMMON_WORDS)
_AND_HASH, _ONE_HASH = (_word_hashes([word])[0] for word in ("and", "one"))
_PLACEHOLDERS = hashing.mixed(np.arange(1, 5, dtype=np.uint64))

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_WORD = _DIGIT | _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_PARTS = ~(hashing.IS_SPACE | (_BYTES == ord("-")))


# Signs that tell one calculation from another, with a random value each.
_SIGNS = np.where(np.isin(_BYTES, [ord(c) for c in "+-*/=<>^%"]), hashing.mixed(np.arange(256, 512, dtype=np.uint64)), np.uint64(0))


def _tokens(part: hashing.Slice) -> hashing.Words:
    """Runs of letters and digits; a point or comma between digits belongs to the number."""
    data = part.data
    digit = np.zeros(len(data) + 2, bool)
    digit[1:-1] = _DIGIT[data]
    inner = digit[:-2] & digit[2:] & ((data == 46) | (data == 44))
    blanked = np.where(_WORD[data] | inner, data, 32).astype(np.uint8)
    return hashing.words(hashing.Slice(part.first, blanked, part.bounds), lower=True)


class Sequences:
    """Hashes of token sequences of any length as written: words without regard to case, and signs between them."""

    def __init__(self, part: hashing.Slice) -> None:
        self.found = _tokens(part)
        n = len(self.found.starts)
        signs = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SIGNS[part.data], dtype=np.uint64)])
        before = signs[self.found.starts] - signs[np.concatenate([[0], self.found.ends[:-1]])[:n]]
        sums = lambda x: np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * hashing._power("up", n), dtype=np.uint64)])
        self.words, self.signs, self.down = sums(self.found.hashes), sums(before), hashing._power("down", n)

    def hashes(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """One for each sequence of ``length`` tokens from token ``at``."""
        total = self.words[at + length] - self.words[at] + self.signs[at + length] - self.signs[at + 1]
        return hashing.mixed(total * self.down[at] + np.asarray(length).astype(np.uint64))

    def all_of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first token of every sequence of ``length`` tokens within one text."""
        doc = self.found.doc
        at = np.flatnonzero(doc[: max(len(doc) - length + 1, 0)] == doc[length - 1 :])
        return self.hashes(at, length), at


def template(part: hashing.Slice) -> tuple[hashing.Words, np.ndarray]:
    """Tokens of a slice with placeholders hashed by type, and each token's type (0: as written).

    A name starts with one capital and is no common word, wherever it stands. Neighbours of one type
    with only white space or a hyphen between them are one token: "Mary Ann", "twenty-five".
    """
    data, found = part.data, _tokens(part)
    starts, ends = found.starts, found.ends
    kind = np.zeros(len(starts), np.int8)
    if not len(starts):
        return found, kind
    kind[np.isin(found.hashes, _UNIT_HASHES)] = UNIT
    kind[_DIGIT[data[starts]] | np.isin(found.hashes, _NUMBER_HASHES)] = NUMBER
    capitals = np.concatenate([[0], np.cumsum(_UPPER[data])])
    named = _UPPER[data[starts]] & (capitals[ends] - capitals[starts] == 1) & (ends - starts > 1)
    kind[named & (kind == 0) & ~np.isin(found.hashes, _COMMON_HASHES)] = NAME
    # Whether white space or a hyphen is all that parts a token from the one before it.
    parted = np.concatenate([[0], np.cumsum(_PARTS[data])])
    joined = np.zeros(len(starts) + 1, bool)
    joined[1:-1] = (found.doc[1:] == found.doc[:-1]) & (parted[starts[1:]] == parted[ends[:-1]])
    scale = np.isin(found.hashes, _SCALE_HASHES)
    one = (found.hashes == _ONE_HASH) & joined[1:]
    one[:-1] &= scale[1:]
    ones = (found.hashes == _ONE_HASH) & joined[:-1] & np.concatenate([[False], kind[:-1] == NUMBER])
    kind[one | ones] = NUMBER
    # "and" within a number: one hundred and five.
    linked = (found.hashes == _AND_HASH) & joined[:-1] & joined[1:]
    linked[1:] &= scale[:-1]
    linked[:-1] &= (kind[1:] == NUMBER) | (found.hashes[1:] == _ONE_HASH)
    after = np.flatnonzero(linked[:-1]) + 1
    kind[after - 1] = kind[after] = NUMBER
    heads = np.flatnonzero(~(joined[:-1] & (kind > 0) & (kind == np.concatenate([[0], kind[:-1]]))))
    kind = kind[heads]
    hashes = np.where(kind > 0, _PLACEHOLDERS[kind], found.hashes[heads])
    last = np.append(heads[1:], len(starts)) - 1
    return hashing.Words(starts[heads], ends[last], found.doc[heads], hashes, np.searchsorted(heads, found.first)), kind


def _windows(part: hashing.Slice, size: int, min_literal: int):
    """Tokens, types, and hash and first token of every window with enough words as written."""
    found, kind = template(part)
    hashes, at = hashing.windows(found.hashes, found.doc, size)
    literal = np.concatenate([[0], np.cumsum(kind == 0)])
    enough = literal[at + size] - literal[at] >= min_literal
    return found, kind, hashes[enough], at[enough]


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def template_windows(
    texts: DataFrame, id_column: str, size: int, min_literal: int, only: np.ndarray | None, lengths: Sequence[int] = ()
) -> DataFrame:
    """``id``, ``window`` (hash), ``place`` and ``slots`` (typed values in order) of template windows.

    ``length`` is 0 for them. A benchmark item without any has one window of all its tokens as written, with
    their number as ``length``; in other texts such windows are cut in the given ``lengths``, each once a text.

    ``only`` is a table of ``2**FILTER_BITS`` flags; windows whose flag is not set are left out. Without
    it the texts are benchmark items. A value at either end of an item is null in ``slots``, as words around
    the item may join it in a document.
    """
    flags = None if only is None else texts.sparkSession.sparkContext.broadcast(np.packbits(only))

    def rows(batch, texts, hashes, place, slots, length) -> pa.RecordBatch:
        columns = [pa.array(hashes.view(np.int64)), pa.array(place), pa.array(slots, pa.list_(pa.string()))]
        length = pa.array(np.broadcast_to(np.asarray(length, np.int64), len(place)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(texts)), *columns, length], ["id", "window", "place", "slots", "length"]
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if flags is None else np.unpackbits(flags.value).view(bool)
        for batch in batches:
            for part in hashing.slices(batch.column(1)):
                found, kind, hashes, at = _windows(part, size, min_literal)
                if wanted is not None:
                    hit = wanted[_filter_slots(hashes)]
                    hashes, at = hashes[hit], at[hit]
                doc = found.doc[at]
                ends = set() if wanted is not None else {*found.first[:-1].tolist(), *(found.first[1:] - 1).tolist()}
                value = lambda j: " ".join(part.data[found.starts[j] : found.ends[j]].tobytes().decode().lower().replace("-", " ").split())
                slots = [
                    [None if j in ends else f"{kind[j]}{value(j)}" for j in (i + np.flatnonzero(kind[i : i + size])).tolist()]
                    for i in at
                ]
                yield rows(batch, part.first + doc, hashes, at - found.first[doc], slots, 0)
                if wanted is None:
                    whole = Sequences(part)
                    n_tokens = np.diff(whole.found.first)
                    bare = np.flatnonzero((n_tokens > 0) & (np.bincount(doc, minlength=part.n) == 0))
                    hashes = whole.hashes(whole.found.first[bare], n_tokens[bare])
                    yield rows(batch, part.first + bare, hashes, np.zeros(len(bare), np.int64), [[]] * len(bare), n_tokens[bare])
                elif lengths:
                    whole = Sequences(part)
                    for length in lengths:
                        hashes, at = whole.all_of(length)
                        hit = wanted[_filter_slots(hashes)]
                        once = np.unique(np.stack([whole.found.doc[at[hit]], hashes[hit].view(np.int64)], 1), axis=0)
                        yield rows(batch, part.first + once[:, 0], once[:, 1], np.zeros(len(once), np.int64), [[]] * len(once), length)

    id_type = texts.schema[id_column].dataType.simpleString()
    return texts.select(id_column, "text").mapInArrow(cut, f"id {id_type}, window long, place long, slots array<string>, length long")


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, size: int = 8, min_literal: int = 5, min_share: float = 0.5
) -> DataFrame:
    """``doc_id``, ``item_id``, ``matched`` for documents that hold a benchmark item, values changed or not.

    One stretch of a document must match at least ``min_share`` of the item's windows of ``size``
    tokens, and its numbers, names and units must map one to one to the item's. Windows with fewer
    than ``min_literal`` words as written are not compared; an item without any other, such as a short
    question, is found where all of it stands as written, even if it is a single word. Null and empty texts match nothing; repeated rows with one id count as one document.
    """
    spark = docs.sparkSession
    items = template_windows(benchmark, "item_id", size, min_literal, None).checkpoint()
    n_slots = 1 << FILTER_BITS
    # At most 2**FILTER_BITS distinct flags, however large the benchmark is.
    slot = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    only = np.zeros(n_slots, bool)
    only[items.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    lengths = [row["length"] for row in items.where("length > 0").select("length").distinct().collect()]
    windows = template_windows(docs, "doc_id", size, min_literal, only, lengths).drop("length")
    items = items.select(
        F.col("id").alias("item_id"), "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots")
    )
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_place").alias("n_windows"))
    matches = windows.withColumnRenamed("id", "doc_id").join(items, "window")
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours")), lambda p: p["theirs"].isNotNull())
    stretches = matches.groupBy("doc_id", "item_id", shift).agg(
        F.countDistinct("item_place").alias("matched"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
    )
    sides = stretches.schema["pairs"].dataType.elementType.names
    one_to_one = [F.size("pairs") == F.size(F.array_distinct(F.col("pairs")[side])) for side in sides]
    return (
        stretches.where(one_to_one[0] & one_to_one[1])
        .join(sizes, "item_id")
        .where(F.col("matched") >= F.col("n_windows") * min_share)
        .groupBy("doc_id", "item_id")
        .agg(F.max("matched").alias("matched"))
    )
