"""Importance resampling: keep the documents that look most like a target corpus.

Target and raw text each get a generative model of hashed n-grams. A document's log weight is
the log ratio of its likelihoods under the two; Gumbel noise is added and the highest keys stay,
which samples documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import hashing


def _buckets(part: hashing.Slice, n_buckets: int, orders: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every n-gram of a slice, A-Z taken as a-z. Each order has its own ``n_buckets``."""
    found = hashing.words(part, lower=True)
    buckets, docs = [], []
    for i, k in enumerate(orders):
        hashes, at = hashing.windows(found.hashes, found.doc, k)
        buckets.append((hashes % np.uint64(n_buckets)).astype(np.int64) + i * n_buckets)
        docs.append(found.doc[at])
    return np.concatenate(buckets), np.concatenate(docs)


def ngram_counts(docs: DataFrame, n_buckets: int, orders: tuple[int, ...]) -> DataFrame:
    """``bucket``, ``raw``, ``target``: n-grams of all texts, and of those where ``is_target`` holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(orders) * n_buckets
        raw, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            chosen = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
            for part in hashing.slices(batch.column(0)):
                bucket, doc = _buckets(part, n_buckets, orders)
                raw += np.bincount(bucket, minlength=size)
                target += np.bincount(bucket[chosen[part.first + doc]], minlength=size)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"]
        )

    counted = docs.select("text", "is_target").mapInArrow(count, "bucket long, raw long, target long")
    return counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame, n_buckets: int, smoothing: tuple[float, ...]) -> np.ndarray:
    """Log ratio of target to raw probability per bucket; ``n_buckets`` numbers for each order at most reach the driver.

    Each order's ``smoothing`` is added to the counts of both sides, so that rare n-grams say little.
    """
    found = counts.toPandas()
    raw, target = np.zeros((2, len(smoothing), n_buckets))
    for counted, name in ((raw, "raw"), (target, "target")):
        np.put(counted, found["bucket"].to_numpy(np.int64), found[name].to_numpy(np.int64))
    share = target.sum(axis=1, keepdims=True) / np.maximum(raw.sum(axis=1, keepdims=True), 1)
    added = np.array(smoothing)[:, None]
    return np.log((target + added) / (raw * share + added)).ravel()


def resample_documents(
    docs: DataFrame,
    target_ids: DataFrame,
    keep_share: float = 0.8,
    n_buckets: int = 1 << 18,
    orders: tuple[int, ...] = (1, 2),
    smoothing: tuple[float, ...] = (3.0, 30.0),
    target_rows: int = 100_000,
    seed: int = 1,
) -> DataFrame:
    """``doc_id``, ``log_weight``, ``sample_key`` and ``selected`` for every document.

    ``target_ids`` (``doc_id``) names the documents that stand for the target corpus; beyond ``target_rows`` of them
    those with the lowest hashes do, so that their list can go to every task and no text is shuffled. About
    ``keep_share`` of all rows is selected: the ones with the highest keys, cut at a percentile
    that is exact to one row in 100,000. A null or empty text has weight 0. Without target documents
    every weight is 0 and the sample is uniform. Rows with the same id draw the same noise. Other columns are left out.
    """
    targets = target_ids.select(F.col("doc_id").alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(target_rows)
    marked = docs.select("doc_id", "text").join(F.broadcast(targets), F.col("doc_id") == F.col("_id"), "left")
    counts = ngram_counts(marked.select("text", F.col("_id").isNotNull().alias("is_target")), n_buckets, orders)
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(counts, n_buckets, smoothing).astype(np.float32))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            for part in hashing.slices(batch.column(1)):
                bucket, doc = _buckets(part, n_buckets, orders)
                weights[part.first : part.first + part.n] = np.bincount(doc, ratios.value[bucket], minlength=part.n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)], ["doc_id", "log_weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, log_weight double")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = weighed.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    cut = keyed.agg(F.percentile_approx("sample_key", F.lit(1 - keep_share), F.lit(100_000))).first()[0]
    return keyed.withColumn("selected", F.col("sample_key") >= F.lit(cut))
