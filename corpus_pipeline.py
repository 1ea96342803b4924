"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data folder) and returns the documents it
keeps, with the columns of ``documents``; the last returns the packed pieces. ``run`` applies them
to a folder's documents and writes every step's result to the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import language, line_runs, near_duplicates, packing, templates
from paddock.llm.queries import WORD_TOKENIZER
from paddock.session import checkpoint_root, fresh_work_dir, write_step

# Documents whose language is less certain than this are left out.
LEAST_LANGUAGE_SCORE = 0.5
# Benchmark items with fewer words, such as "Yes", are no evidence that a document was copied from one.
LEAST_ITEM_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters or in no language the model is sure of.

    The model learns from the ``lang`` column. If that is null throughout, every document with a letter stays.
    """
    checkpoint_root(spark)
    model = language.fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language.identify_languages(docs, model)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return named.where(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the lines that ten or more documents share from all but the first; documents left without text go."""
    cleaned = line_runs.drop_repeated_lines(docs, keep_first=True)
    cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.where(F.btrim("text", F.lit(line_runs.EDGE_SPACE)) != "").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates.group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item of ``LEAST_ITEM_WORDS`` or more, as written or with other values."""
    checkpoint_root(spark)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet").where(F.regexp_count("text", F.lit(r"\S+")) >= LEAST_ITEM_WORDS)
    leaks = templates.find_benchmark_items(docs, benchmark)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096, one row per piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of a folder's documents."""
    folder = fresh_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_step(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
