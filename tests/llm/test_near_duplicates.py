"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

from paddock.llm.components import connected_components
from paddock.llm.near_duplicates import group_near_duplicates
from tests.llm.rows import SCHEMA, documents, family, odd_texts, prose


def expected_groups(texts: dict[int, str | None], k: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id per document."""
    sets = {}
    for i, text in texts.items():
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[i] = {tuple(words[j : j + k]) for j in range(max(len(words) - k + 1, 1))} if words else set()
    label = {i: i for i in texts}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def compare(docs, k: int) -> dict[int, tuple[int, int]]:
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = group_near_duplicates(docs, shingle=k).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert len(rows) == len(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    expected = expected_groups(texts, k)
    assert found == expected
    return found


def test_groups_equal_all_pairs(spark):
    near = family(3, 300, [0, 3, 6, 9, 12, 15, 2, 4]) + family(5, 60, [0, 1, 2, 3, 1]) + family(7, 20, [0, 1, 1, 0])
    shared = prose(9, 50)
    texts = odd_texts() + near + [shared + "\n" + prose(100 + i, 60) for i in range(20)]
    found = compare(documents(spark, texts), 4)
    assert len({c for _, c in found.values()}) < len(texts)


def test_groups_of_documents_longer_than_a_sketch(spark, monkeypatch):
    monkeypatch.setattr("paddock.llm.near_duplicates.FINE", 200)
    near = family(3, 900, [0, 9, 18, 27, 36, 45, 60]) + family(4, 500, [0, 5, 40, 10])
    compare(documents(spark, near + [prose(100 + i, 400) for i in range(5)]), 4)


def test_chain_of_copies_is_one_group(spark):
    words = prose(11, 400).replace("\n", " ").split()
    chain = []
    for _ in range(12):
        chain.append(" ".join(words))
        words = words[8:] + [f"new{len(chain)}x{i}" for i in range(8)]
    found = compare(documents(spark, chain), 4)
    assert {c for _, c in found.values()} == {0}


def test_groups_on_generated_documents(spark, data_root):
    compare(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), 4)


def test_empty_table_and_rows_without_id(spark):
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, None), (4, "x y z")], "doc_id long, text string")
    assert [r["kept"] for r in group_near_duplicates(docs).collect()] == [True] * 3


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)] + [(100, 100)]
    links = spark.createDataFrame(path + star, "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}
