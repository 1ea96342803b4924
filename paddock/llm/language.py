"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are learned with follow-the-regularised-leader and an elastic-net penalty, which leaves
most n-grams at exactly zero; a temperature fitted on documents not trained on makes the scores honest
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm import hashing

ORDERS = (1, 2, 3)
N_BUCKETS = 1 << 15
UNKNOWN = "und"
# Texts taken at once. Their n-grams need over a hundred times as much memory.
SLICE_BYTES = 1 << 16

# Learning rate, its offset, and the elastic net: first the part that makes zeros, then the part that shrinks.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.0001
EPOCHS, TRAINERS = 3, 4


def _character_table() -> np.ndarray:
    """Lower case of every letter; 32 (a space) for all other characters."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in map(chr, range(0x110000))], np.uint32)


_LETTER = _character_table()


@dataclass
class Grams:
    """Buckets of all n-grams of a slice, the text each is in, and letters per text."""

    bucket: np.ndarray
    doc: np.ndarray
    letters: np.ndarray


def ngrams(part: hashing.Slice) -> Grams:
    """Character n-grams within words, and with one space at their edges, without regard to case."""
    starts = (part.data & 0xC0) != 0x80
    points = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), "<u4")
    doc = np.repeat(np.arange(part.n), np.diff(np.concatenate([[0], np.cumsum(starts)])[part.bounds]))
    letters = _LETTER[points]
    is_letter = letters != 32
    counts = np.bincount(doc[is_letter], minlength=part.n)
    # Runs of other characters count as one space.
    keep = is_letter | np.concatenate([[True], is_letter[:-1]])
    letters, doc = letters[keep].astype(np.uint64), doc[keep]
    buckets, docs = [], []
    code = np.zeros(len(letters), np.uint64)
    for k in range(1, max(ORDERS) + 1):
        n = len(letters) - k + 1
        if n <= 0:
            break
        code = code[:n] * np.uint64(0x100000001B3) + letters[k - 1 :] + np.uint64(k)
        if k in ORDERS:
            whole = doc[:n] == doc[k - 1 :]
            slot = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
            buckets.append(slot[whole].astype(np.int32))
            docs.append(doc[:n][whole])
    if not buckets:
        return Grams(np.zeros(0, np.int32), np.zeros(0, np.int64), counts)
    return Grams(np.concatenate(buckets), np.concatenate(docs), counts)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency per bucket over all rows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(N_BUCKETS, np.int64), 0
        for batch in batches:
            for part in hashing.slices(batch.column(0), SLICE_BYTES):
                grams = ngrams(part)
                for first in range(0, part.n, 512):
                    inside = (grams.doc >= first) & (grams.doc < first + 512) if part.n > 512 else slice(None)
                    present = np.zeros((min(512, part.n - first), N_BUCKETS), bool)
                    present[grams.doc[inside] - first, grams.bucket[inside]] = True
                    found += present.sum(axis=0)
                n += part.n
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(N_BUCKETS), -1)), pa.array(np.append(found, n))], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = counted.toPandas().set_index("bucket")["n"]
    documents = np.zeros(N_BUCKETS)
    documents[rows.index[rows.index >= 0]] = rows[rows.index >= 0]
    return np.log((1 + rows.get(-1, 0)) / (1 + documents)) + 1


def _vectors(part: hashing.Slice, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and TF-IDF values of each text, scaled to length 1."""
    grams = ngrams(part)
    order = np.argsort(grams.doc, kind="stable")
    edges = np.searchsorted(grams.doc[order], np.arange(part.n + 1))
    for a, b in zip(edges[:-1], edges[1:]):
        bucket, n = np.unique(grams.bucket[order[a:b]], return_counts=True)
        value = n * idf[bucket]
        yield bucket, value / max(np.sqrt((value**2).sum()), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(vectors: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Weights (buckets by classes) after ``EPOCHS`` passes over the rows, one step a row."""
    z, n = np.zeros((N_BUCKETS, n_classes)), np.zeros((N_BUCKETS, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for (bucket, value), label in zip(vectors, classes):
            zs, ns = z[bucket], n[bucket]
            w = weights(zs, ns)
            error = _softmax(value @ w)
            error[label] -= 1
            gradient = value[:, None] * error
            grown = ns + gradient**2
            z[bucket] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / ALPHA * w
            n[bucket] = grown
    return weights(z, n)


@dataclass
class LanguageModel:
    """What a prediction needs: a few hundred kilobytes, whatever the corpus."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def scores(self, part: hashing.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language per text, and letters per text."""
        grams = ngrams(part)
        order = np.argsort(grams.doc, kind="stable")
        doc, bucket = grams.doc[order], grams.bucket[order]
        pair, n = np.unique(doc * N_BUCKETS + bucket, return_counts=True)
        doc, bucket = pair // N_BUCKETS, pair % N_BUCKETS
        value = n * self.idf[bucket]
        size = np.sqrt(np.bincount(doc, value**2, minlength=part.n))
        sums = [np.bincount(doc, value * self.weights[bucket, k], minlength=part.n) for k in range(len(self.languages))]
        return _softmax(np.stack(sums, 1) / np.maximum(size, 1e-9)[:, None] / self.temperature), grams.letters


def _best_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The temperature with the smallest log loss, from a grid."""
    grid = np.geomspace(0.02, 5, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _equal_share(counts: list[int], total: int) -> int:
    """The most rows each language may give so that all together give at most ``total``; at least 1."""
    left = total
    for i, n in enumerate(sorted(counts)):
        share = left // (len(counts) - i)
        if n > share:
            return max(share, 1)
        left -= n
    return max(counts)


def fit_languages(docs: DataFrame, sample_rows: int = 6000) -> LanguageModel | None:
    """A model learned from the rows of ``docs`` with a ``lang``; None if there are none.

    Document frequencies cover every row. The weights are learned from about ``sample_rows`` distinct
    texts, drawn by hash with an equal share for each language, so that a rare one gives all it has:
    ``TRAINERS`` parts are trained side by side and their weights averaged, and a fifth part sets the
    temperature.
    """
    drawn = F.xxhash64(F.coalesce("text", F.lit("")), F.lit("sample"))
    labelled = docs.where("lang is not null").select("text", "lang", drawn.alias("drawn"))
    counts = labelled.select("lang", "drawn").distinct().groupBy("lang").agg(F.count("*").alias("n_texts")).checkpoint()
    n_texts = {row["lang"]: row["n_texts"] for row in counts.orderBy("lang").collect()}
    languages = list(n_texts)
    if not languages:
        return None
    idf = inverse_frequencies(docs)
    # Hashes are spread evenly, so the lowest part of them is that part of a language's texts.
    place = F.shiftrightunsigned("drawn", 1) / F.lit(2.0**63)
    share = F.lit(_equal_share(list(n_texts.values()), sample_rows)) / F.col("n_texts")
    sample = labelled.join(F.broadcast(counts), "lang").where(place <= share)
    sample = sample.groupBy("lang", "drawn").agg(F.min("text").alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("drawn"))
    sample = sample.select("text", "lang", "drawn", ((rank - 1) % (TRAINERS + 1)).alias("trainer")).checkpoint()

    def vectors(table: pa.Table) -> tuple[list, np.ndarray]:
        table = table.sort_by("drawn")
        texts = table.column("text").combine_chunks()
        found = [v for part in hashing.slices(texts, SLICE_BYTES) for v in _vectors(part, idf)]
        return found, np.array([languages.index(lang) for lang in table.column("lang").to_pylist()])

    def train(table: pa.Table) -> pa.Table:
        weights = follow_the_leader(*vectors(table), len(languages))
        bucket, language = np.nonzero(weights)
        return pa.table({"bucket": bucket, "language": language, "weight": weights[bucket, language]})

    trained = sample.where(F.col("trainer") < TRAINERS)
    learned = trained.groupBy("trainer").applyInArrow(train, "bucket long, language long, weight double")
    n_trainers = max(trained.select("trainer").distinct().count(), 1)
    summed = learned.groupBy("bucket", "language").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros((N_BUCKETS, len(languages)))
    weights[summed["bucket"], summed["language"]] = summed["weight"] / n_trainers

    def score(table: pa.Table) -> pa.Table:
        found, classes = vectors(table)
        return pa.table({"scores": pa.array([(v @ weights[b]).tolist() for b, v in found], pa.list_(pa.float64())), "language": classes})

    held = sample.where(F.col("trainer") == TRAINERS).groupBy("trainer")
    checked = held.applyInArrow(score, "scores array<double>, language long").toPandas()
    temperature = _best_temperature(np.stack(checked["scores"]), checked["language"].to_numpy()) if len(checked) else 1.0
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The columns of ``docs`` with ``lang_pred`` and ``score``, its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a model.
    Ties go to the language first in the alphabet. Columns already named so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in hashing.slices(batch.column(place), SLICE_BYTES):
                languages = np.full(part.n, UNKNOWN, object)
                scores = np.zeros(part.n)
                if model:
                    found, letters = model.scores(part)
                    known = letters > 0
                    languages[known] = np.array(model.languages, object)[found.argmax(1)[known]]
                    scores[known] = found.max(1)[known]
                rows = batch.slice(part.first, part.n)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(languages, pa.string()), pa.array(scores)], [*rows.schema.names, "lang_pred", "score"]
                )

    schema = docs.limit(0).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(predict, schema)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
