"""Surrogates, sampling, languages, benchmark leaks and packing on small made-up rows."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import language, packing, resampling
from paddock.llm.hashing import slices
from paddock.llm.language import fit_languages, identify_languages, is_held_out
from paddock.llm.packing import best_cuts, pack_documents
from paddock.llm.resampling import resample_documents
from paddock.llm.surrogates import replace_personal_data
from paddock.llm.templates import find_benchmark_items
from tests.llm.rows import SCHEMA, documents, odd_texts, prose


def test_surrogates_keep_form_and_identity(spark):
    # Addresses, numbers, names and the token are made up for the test.
    texts = [
        "Ask ann.lee@mail.example or +1 (555) 010-2233, host 10.20.30.40.",
        "ANN.LEE@MAIL.EXAMPLE again; call 555-010-2233. Card 4000 1234 5678 9010.",
        "Mrs Lena Brook met Mr Omar Field. token = \"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567\"",
        "Nothing private here, only 12 apples.", None, "",
    ]
    rows = replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert [r["n_replaced"] for r in rows] == [3, 3, 3, 0, 0, 0] and new[3:] == texts[3:]
    for secret in ("ann.lee", "010-2233", "10.20.30.40", "9010", "Lena Brook", "Omar Field", "0a1b2c"):
        assert all(secret.lower() not in (t or "").lower() for t in new)
    mail, phone = new[0].split()[1], new[0].split(" or ")[1].split(",")[0]
    assert new[1].split()[0] == mail.upper() and phone.startswith("+1 (")
    assert "".join(filter(str.isdigit, phone))[-10:] == "".join(filter(str.isdigit, new[1].split("call ")[1].split(".")[0]))
    assert new[2].split()[1].endswith("na") and not new[2].split()[5].endswith("na")
    assert new == [r["text"] for r in replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()]


def test_dates_and_years_stay(spark):
    # The account number is made up for the test.
    texts = ["At 2025-04-16 12:30 sharp", "Years 1990 1991 1992 and 2001-2002-2003.", "Account 4417 1234 5678 9113.", "x" * 1_000_000]
    rows = replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()
    assert [r["n_replaced"] for r in rows] == [0, 0, 1, 0] and [r["text"] for r in rows[:2]] == texts[:2]


def test_every_mention_of_a_name_gets_its_surrogate(spark):
    # The people are made up for the test.
    texts = [
        "Mrs Lena Brook met us. Lena Brook said that Brook's plan holds. LENA BROOK left.",
        "Dr Omar Field came. Then Mr Field and Omar Field spoke to Prof. Dr. J. van der Berg-Stone.",
        "Omar walks over the Field.",
    ]
    rows = replace_personal_data(documents(spark, texts), "key").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    for name in ("lena", "brook", "omar", "field", "berg", "stone"):
        assert name not in (new[0] + new[1]).lower()
    lena, brook = new[0].split()[1], new[0].split()[2]
    assert new[0] == f"Mrs {lena} {brook} met us. {lena} {brook} said that {brook}'s plan holds. {lena.upper()} {brook.upper()} left."
    omar, field = new[1].split()[1:3]
    assert new[1].startswith(f"Dr {omar} {field} came. Then Mr {field} and {omar} {field} spoke to Prof. Dr. J. van der ")
    assert len({lena, brook, omar, field}) == 4 and new[2] == texts[2]
    assert [r["n_replaced"] for r in rows] == [4, 4, 0]


def test_sample_prefers_the_target(spark):
    texts = [prose(i, 80) for i in range(60)] + [" ".join(f"spam{j % 7}" for j in range(80)) for _ in range(20)] + odd_texts()[:3]
    docs = documents(spark, texts)
    rows = resample_documents(docs, docs.where("doc_id < 30").select("doc_id"), keep_share=0.7).collect()
    assert len(rows) == len(texts)
    kept = {r["doc_id"] for r in rows if r["selected"]}
    assert abs(len(kept) - 0.7 * len(texts)) <= 2 and not kept & set(range(60, 80))


def test_sampling_never_shuffles_texts(spark, tmp_path):
    # More labels than Spark would send to every task by itself.
    spark.range(1_500_000).withColumnRenamed("id", "doc_id").write.parquet(f"{tmp_path}/labels")
    docs = documents(spark, [prose(i, 20) for i in range(9)]).selectExpr("*", "1 AS _id", "2 AS log_weight", "'x' AS selected")
    plans = []
    counted = resampling.ngram_counts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(resampling, "ngram_counts", lambda marked, *a: plans.append(marked._jdf.queryExecution().executedPlan().toString()) or counted(marked, *a))
        found = resample_documents(docs, spark.read.parquet(f"{tmp_path}/labels"))
    assert found.count() == 9 and "BroadcastHashJoin" in plans[0]
    assert not any("Exchange hash" in line and "text" in line for line in plans[0].splitlines()) and "SortMergeJoin" not in plans[0]
    assert resample_documents(spark.createDataFrame([], SCHEMA), docs).collect() == []


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held", is_held_out(F.col("doc_id")))
    found = identify_languages(docs, fit_languages(docs.where("not held"), sample_rows=400)).where("held")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.97
    odd = identify_languages(documents(spark, [*odd_texts(), "😀 12", "𝔘𝔫𝔦"]), fit_languages(docs.limit(200)))
    by_text = {r["text"]: (r["lang_pred"], r["score"]) for r in odd.collect()}
    assert all(by_text[t] == ("und", 0.0) for t in (None, "", " ", "!!! ???", "12 34", "😀 12"))
    assert by_text["𝔘𝔫𝔦"][0] != "und"
    assert fit_languages(documents(spark, ["no label"])) is None


def test_a_rare_language_is_learned(spark):
    to_greek = str.maketrans("abcdefghijklmnopqrstuvwxyz", "αβψδεφγηιξκλμνοπχρστθωςχυζ")
    texts = [prose(i, 12) for i in range(1500)] + [prose(i, 12).lower().translate(to_greek) for i in range(8)]
    docs = documents(spark, texts, ["en"] * 1500 + ["el"] * 8)
    new = documents(spark, [prose(5000, 12), prose(5001, 12).lower().translate(to_greek)])
    found = identify_languages(new, fit_languages(docs, sample_rows=60)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "el"]


def test_leaks_with_changed_values(spark):
    item = "A baker in Bremen sells 12 loaves for 30 euros each morning and keeps 12 more for the poor of the old town"
    changed = item.replace("Bremen", "Lisbon").replace("12", "45").replace("30", "81")
    mixed_up = item.replace("Bremen", "Lisbon").replace("12 loaves", "45 loaves").replace("30", "81").replace("12 more", "99 more")
    texts = [prose(1, 30) + " " + item, "Intro. " + changed + " " + prose(2, 30), mixed_up, prose(3, 90), " ".join(item.split()[:9]), None, ""]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 7), (1, 7)}
    assert find_benchmark_items(spark.createDataFrame([], SCHEMA), benchmark).collect() == []


def test_leaks_whose_new_values_have_other_lengths(spark):
    item = "At the mill a farmer grinds 25 sacks of wheat. Ann buys half of them and sells the rest at the old market"
    texts = [
        item.replace("25", new).replace("Ann", name)
        for new, name in [("twenty-five", "Ann"), ("25", "Mary Ann"), ("one hundred and five", "Tom"), ("forty one", "Mary Ann")]
    ]
    # A name before the item, other line breaks.
    second = "Ann buys a loaf of bread at the old market and then Ann sells half of it to the miller"
    texts += ["Greetings " + second.replace("a loaf", "a\nloaf")]
    benchmark = spark.createDataFrame([(1, item), (2, second)], "item_id long, text string")
    found = find_benchmark_items(documents(spark, [*texts, prose(4, 60)]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 2)}


def test_leaks_of_short_items(spark):
    items = ["What is the capital of France?", "12 + 30 * 4 = ?", "Berlin", "?!", "Is 7 + 8 more than 9 + 5 or 6 + 8 or 3?"]
    texts = [
        f"{prose(1, 30)} what is the capital\nof France? {prose(2, 9)}", "So 12 + 30 * 4 = 132", "So 12 * 30 + 4 = 364",
        "What is the capital of Spain?", "Berlin, Berlin", f"Q: {items[4]} A: yes", "What is the capital of", "France?", None, "",
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts).coalesce(1), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (4, 2), (5, 4)}


def test_packing_is_an_exact_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts() + [prose(i, 40 * (i % 9 + 1)) for i in range(60)] + ["Don't İstanbul's ΣΑΣ <|endoftext|>. é ﬁn 12,5"]
    rows = pack_documents(documents(spark, texts).coalesce(1), path, length=512).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == expected
        assert {r["doc_tokens"] for r in pieces} == {len(expected)}
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + len(r["ids"]) // 4
    assert max(filled.values()) <= 512 and sum(filled.values()) > 0.9 * 512 * len(filled)


def test_cuts_are_the_best_ones():
    rng = np.random.default_rng(1)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 8, 12))])
        penalties = rng.integers(0, 6, 13)
        best = [0] + [10**9] * 12
        for j in range(1, 13):
            for i in range(j):
                if places[j] - places[i] <= 10:
                    best[j] = min(best[j], best[i] + 10 - places[j] + places[i] + penalties[j])
        cuts = best_cuts(places, penalties, 10)
        cost = sum(10 - (b - a) + penalties[list(places).index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cost == best[-1] and max(np.diff(cuts)) <= 10


def test_language_scores_need_little_memory():
    model = language.LanguageModel(["a", "b"], np.ones(language.N_BUCKETS), np.ones((language.N_BUCKETS, 2)), 1.0)
    texts = pa.array(["made up words for this test " * 100] * 400)
    tracemalloc.start()
    n = sum(len(model.scores(part)[0]) for part in slices(texts, language.SLICE_BYTES))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 400 and peak < 64e6


def test_words_get_the_ids_of_the_tokenizer_file():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Banana bananas, unbelievably ÉCLAIR éclairs!! don't x1y2 a_b", "straße ΣΟΦΟΣ слова 漢字かな ﬁn e\u0301t\u00e9", "zzzzzz" * 50, ""]
    tokenizer = packing.WordTokenizer(path)
    assert tokenizer.plain.name == "words"
    ids = [np.frombuffer(found, "<u4").tolist() for found in tokenizer.encode(texts)]
    assert ids == [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids for text in texts]
