"""Line and phrase removal, line rules and shards against plain versions of the same rules."""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from paddock.llm.line_rules import BOILERPLATE, NAVIGATION, clean_lines
from paddock.llm.line_runs import LineRuns, batches_for, drop_repeated_lines, line_hashes
from paddock.llm.repeated_phrases import drop_repeated_phrases, shared_anchors
from paddock.llm.sharding import shard_documents
from paddock.llm.surrogates import replace_personal_data
from paddock.session import fresh_work_dir
from tests.llm.rows import SCHEMA, documents, family, odd_texts, prose

SPACES = " \t\n\x0b\f\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module", params=["odd", "generated"])
def docs(request, spark, data_root):
    if request.param == "generated":
        return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    shared = [f"{prose(i, 30)}\n  SHARED line {i % 2}\t\n{prose(50 + i % 4, 24)}" for i in range(30)]
    return documents(spark, odd_texts() + shared + family(2, 120, [0, 4, 8, 1]))


def texts_of(docs) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_repeated_lines(docs):
    texts = texts_of(docs)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))
    seen = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")})
    found = {r["doc_id"]: r for r in drop_repeated_lines(docs, n_batches=5).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        left = [x for x in lines if not key(x) or seen[key(x)] < 10]
        assert (found[i]["text"], *found[i]["line_counts"]) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_runs_are_compacted(spark):
    runs = LineRuns(spark, fresh_work_dir(spark, "runs-test"), min_docs=3, fanout=2)
    batch = line_hashes(documents(spark, ["a\nb", "b\nc", None]), 1)
    for _ in range(5):
        runs.add(batch)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert runs.repeated().count() == 3


def test_default_batches_are_compacted(spark, monkeypatch):
    merged = []
    write = LineRuns._write
    monkeypatch.setattr(LineRuns, "_write", lambda self, counted: merged.append(len(self.levels[0])) or write(self, counted))
    drop_repeated_lines(documents(spark, [prose(i, 30) for i in range(20)])).collect()
    assert merged == [0, 1, 2, 3, 4, 0]
    assert batches_for(0) == 5 and batches_for(10 << 40) == 160


def test_repeated_phrases(docs):
    texts = texts_of(docs)
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        w = words(texts[i])
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    found = {r["doc_id"]: tuple(r)[1:] for r in drop_repeated_phrases(docs).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        w = words(text)
        gone = {j + k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(13)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert found[i] == (len(w), len(gone), left)


def test_anchors_are_hashed_and_shuffled_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    shared = shared_anchors(docs, 13)
    shared.collect()
    plan = shared._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan or plan.count("MapInArrow") == 1


def test_common_phrases_are_split_over_shards(docs, monkeypatch):
    whole = {tuple(r) for r in drop_repeated_phrases(docs).collect()}
    monkeypatch.setattr("paddock.llm.repeated_phrases.SPLIT_ABOVE", 1)
    assert {tuple(r) for r in drop_repeated_phrases(docs).collect()} == whole


def is_label(line: str) -> bool:
    w = words(line)
    return 1 <= len(w) <= 3 and unicodedata.category(w[-1][-1]) not in ("Po", "Pe", "Pf")


def left_by_line_rules(text: str) -> str:
    """The line rules, one line at a time."""
    left = []
    for labels, run in groupby(text.split("\n"), is_label):
        run = list(run)
        for line in run:
            w, low = words(line), line.lower()
            marks = sum(x[-1] in "#*$%&|<>" for x in w) + line.count("!!") + line.count("://")
            separators = len(re.findall(r" [|>»•·] ", line))
            phrases = sum(low.count(p) for p in BOILERPLATE)
            bad = [
                labels and len(run) >= 4,
                marks * 5 >= 2 * max(len(w), 1),
                separators >= 3 and separators * 5 >= len(w),
                low.strip(SPACES) in NAVIGATION,
                phrases * 15 >= max(len(w), 1),
            ]
            if not any(bad):
                left.append(line)
    return "\n".join(left)


def test_line_rule_verdicts(docs):
    texts = texts_of(docs)
    for r in clean_lines(docs).collect():
        text = texts[r["doc_id"]] or ""
        left = left_by_line_rules(text)
        assert r["clean_text"] == left
        chars = lambda t: sum(map(len, words(t)))
        assert r["kept"] == (not r["base_failed"] and 100 * chars(left) >= 50 * chars(text))


def test_one_phrase_does_not_condemn_a_long_line_but_menus_go(spark):
    paragraph = prose(7, 200).replace("\n", " ") + " Their privacy policy was read aloud."
    menu = "\n".join(["Startseite", "Über uns", "Новости", "Les produits", "お問い合わせ"])
    heading = "Two words\n" + prose(8, 80)
    links = "https://example.org/a https://example.org/b see"
    rows = clean_lines(documents(spark, [paragraph, f"{menu}\n{paragraph}\n{links}", heading])).orderBy("doc_id").collect()
    assert [r["clean_text"] for r in rows] == [paragraph, paragraph, heading]
    assert all(r["kept"] for r in rows)


def test_line_rule_counts(docs):
    texts = texts_of(docs)
    found = {r["doc_id"]: r for r in clean_lines(docs).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        w, r = words(text), found[i]
        triples = Counter(tuple(w[j : j + 3]) for j in range(len(w) - 2))
        repeated = {j + k for j in range(len(w) - 2) if triples[tuple(w[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r)[1:6] == expected
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r["kept"] and r["base_failed"])


def test_line_rules_drop_page_furniture(spark):
    good = prose(4, 120)
    bad = ["Home", "a | b | c | d | e", "WOW!! BUY!! NOW!!", "We use cookies. See our Cookie Policy.", "go*** on### and$$$"]
    mostly_bad = prose(5, 24) + "\n" + "\n".join(f"item{i} | price{i} | stock{i} | more{i}" for i in range(40))
    rows = clean_lines(documents(spark, [good, good + "\n" + "\n".join(bad), mostly_bad])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True, True, False]
    assert rows[0]["clean_text"] == good and rows[1]["clean_text"] == good


def test_shards(docs):
    texts = texts_of(docs)
    rows = shard_documents(docs, n_shards=4).collect()
    sizes = {i: len((t or "").encode()) + 1 for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and len(rows) == len(sizes)
    by_shard = {s: [r for r in rows if r["shard"] == s] for s in range(4)}
    for found in by_shard.values():
        assert sorted(r["slot"] for r in found) == list(range(len(found)))
    assert all(abs(sum(r["size"] for r in found) - sum(sizes.values()) / 4) <= max(sizes.values()) for found in by_shard.values())


def test_operators_on_an_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (drop_repeated_lines, drop_repeated_phrases, clean_lines, shard_documents):
        assert operator(empty).collect() == []
    clash = documents(spark, odd_texts()).select(
        "*", *[F.lit(1).alias(c) for c in ("size", "shard", "slot", "key", "id", "line_counts", "n_words", "kept", "stretch")]
    )
    for operator in (drop_repeated_lines, drop_repeated_phrases, clean_lines, shard_documents):
        assert operator(clash).count() == len(odd_texts())


def test_other_columns_come_back_unchanged(spark):
    working = """_id _new _named _found _between _put _lines _repeated lines kept hashes repeated found_id part first_id
        h1 h2 input_0 entity kind value surrogate a.b""".split()
    texts = ["Mrs Lena Brook wrote from lena@example.org\nshared"] + [f"shared\n{i}" for i in range(12)]  # made up for the test
    docs = documents(spark, texts).select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in working])
    for operator in (drop_repeated_lines, lambda d: replace_personal_data(d, "key")):
        rows = operator(docs).collect()
        assert len(rows) == len(texts)
        assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in working)
        assert rows[0]["source"] in ("web", None)


def test_many_repeated_lines_in_long_documents(spark):
    text = "\n".join(f"line {i}" for i in range(80_000))
    rows = drop_repeated_lines(documents(spark, [f"{text}\nonly {i}" for i in range(10)])).collect()
    assert {r["text"] for r in rows} == {f"only {i}" for i in range(10)}


def test_checksums_of_sharded_texts(spark):
    rows = shard_documents(documents(spark, ["é", None]), n_shards=2).withColumn("crc", F.crc32(F.col("text").cast("binary"))).collect()
    assert {r["crc"] for r in rows} == {zlib.crc32("é".encode()), None}
