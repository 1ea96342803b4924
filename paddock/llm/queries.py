"""The corpus operators applied to the ``documents`` table of a data folder.

Each function takes a session and a folder of Parquet tables and returns one small row per
document (or piece), with checksums where the operator's own output is text.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    alignment,
    language,
    line_rules,
    line_runs,
    near_duplicates,
    packing,
    repeated_phrases,
    resampling,
    sharding,
    surrogates,
    templates,
)
from paddock.session import checkpoint_root

WORD_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, with each one's slot in its shard."""
    placed = sharding.shard_documents(_documents(spark, data_dir))
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def private_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with e-mail addresses, numbers, tokens and names replaced by surrogates.

    The key comes from ``SURROGATE_KEY``; without it each run draws its own, so that nobody can repeat the surrogates.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
    return surrogates.replace_personal_data(_documents(spark, data_dir), key).select("doc_id", "text", "n_replaced")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates: documents linked by a Jaccard similarity of 4-word shingles of 0.8 or more."""
    return near_duplicates.group_near_duplicates(_documents(spark, data_dir), shingle=4, percent=80)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled by likeness to the ones labelled good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return resampling.resample_documents(_documents(spark, data_dir), labels.where("quality = 1 and toxic = 0"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per document and whether it passes the line rules."""
    return line_rules.clean_lines(_documents(spark, data_dir)).drop("clean_text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from three quarters of them."""
    docs = _documents(spark, data_dir)
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    cleaned = line_runs.drop_repeated_lines(_documents(spark, data_dir))
    return cleaned.select("doc_id", "line_counts.*", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_phrases_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document has."""
    cleaned = repeated_phrases.drop_repeated_phrases(_documents(spark, data_dir), size=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items found in it, also with changed numbers, names and units."""
    docs = _documents(spark, data_dir)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = templates.find_benchmark_items(docs, benchmark).groupBy(F.col("doc_id").alias("id"))
    items = found.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return docs.join(items, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.col("id").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 4096 tokens; one row per piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.pack_documents(_documents(spark, data_dir), path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their pairs are in the corpus."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS)
    return alignment.align_documents(_documents(spark, data_dir), *paths)
