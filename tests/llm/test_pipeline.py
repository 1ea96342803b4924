"""The corpus pipeline's stages on small tables; every text is made up."""

from __future__ import annotations

import time

import corpus_pipeline
import pytest
from paddock.llm.line_runs import drop_repeated_lines

from tests.llm.rows import documents, odd_texts, prose


def test_one_copy_of_a_repeated_text_stays(spark):
    copies, footer = prose(5, 60), "Shared footer line"
    docs = documents(spark, [f"{prose(20 + i, 30)}\n{footer}" for i in range(12)] + [copies] * 15)
    left = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs, keep_first=True).collect()}
    assert left[12] == copies and not any(left[i] for i in range(13, 27))
    assert [i for i in range(12) if footer in left[i]] == [0]


def test_repeated_lines_of_long_documents_take_time_in_proportion(spark):
    text = "\n".join(f"line {i}" for i in range(4_000))
    docs = documents(spark, [f"{text}\nonly {i}" for i in range(12)])
    began = time.monotonic()
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {0: f"{text}\nonly 0"} | {i: f"only {i}" for i in range(1, 12)}
    # A few seconds; hashing every line anew for each line takes minutes.
    assert time.monotonic() - began < 30


def test_documents_without_any_language_label_stay(spark):
    docs = documents(spark, [prose(1, 30), "Привет", "12 34", "!?", "", None])
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    spark.createDataFrame([(1, "Yes"), (2, "What is the capital of France?")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [f"{prose(1, 20)} yes", f"{prose(2, 20)} What is the capital of France? Paris."])
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [0]


@pytest.mark.parametrize("rows", ["none", "odd"])
def test_stages_take_odd_rows(spark, tmp_path, rows):
    texts = odd_texts() + [prose(70 + i, 80) for i in range(6)] + [prose(9, 60)] * 12 if rows == "odd" else []
    benchmark = spark.createDataFrame([(1, prose(70, 80)), (2, None)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, texts, ["en"] * len(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    if rows == "none":
        assert not packed
        return
    n_odd = len(odd_texts())
    # The benchmark's text goes, the others stay, and of the copies the first.
    assert packed & set(range(n_odd, len(texts))) == set(range(n_odd + 1, n_odd + 7))
    assert 0 not in packed
