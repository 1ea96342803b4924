"""Token alignment against a plain version that compares every pair of tokens; every text is made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import alignment
from tests.llm.rows import SCHEMA, documents, odd_texts, prose

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
LETTERS = {b: chr(b) for b in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]}
LETTERS |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in LETTERS)}
BYTES = {letter: b for b, letter in LETTERS.items()}


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def plain(texts: list[str | None]) -> list[tuple]:
    """Expected rows without document ids, in the texts' order."""
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    links, sizes, groups = [], [], []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        in_a = [bytes(BYTES[c] for c in first.id_to_token(i)) for i in a]
        pieces = [(i, second.id_to_piece(i)) for i in b]
        in_b = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if not text or not b"".join(in_a) == b"".join(in_b) == f" {text}".encode():
            a, b, in_a, in_b = [], [], [], []
        over_a, over_b = spans(in_a), spans(in_b)
        links.append([(a[i], b[j]) for i, (s, e) in enumerate(over_a) for j, (t, f) in enumerate(over_b) if s < f and t < e])
        sizes.append((len(a), len(b)))
        cuts = sorted({e for _, e in over_a} & {e for _, e in over_b})
        written = []
        for start, end in zip([0, *cuts], cuts):
            sides = [[str(i) for i, (s, e) in zip(ids, over) if start <= s and e <= end] for ids, over in ((a, over_a), (b, over_b))]
            written.append("|".join(map(",".join, sides)))
        groups.append(written)
    documents_of = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in documents_of.items():
        best[a] = max(best[a], n)
    return [
        (
            *size, len(written), len(own), sum(documents_of[p] == best[p[0]] for p in own), sum(documents_of[p] for p in own),
            hashlib.sha256(";".join(written).encode()).hexdigest() if written else "",
        )
        for size, own, written in zip(sizes, links, groups)
    ]


TEXTS = [t for t in odd_texts() if len(t or "") < 10_000] + [prose(i % 7, 20 + i) for i in range(40)] + [
    "a▁b", "﻿x　y", "<|endoftext|></s><unk>", "don't  stop\t\tnow  ", "\x00", "naïve façade 𝔘𝔫𝔦 😀😀", "the the the the the", " ",
]


@pytest.mark.parametrize("block", [1 << 16, 7])
def test_alignment_equals_the_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_ENTRIES", 4_000_000 if block > 7 else 1)
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 500_000 if block > 7 else 900)
    rows = alignment.align_documents(documents(spark, TEXTS).repartition(3), *PATHS).collect()
    assert sorted(map(tuple, rows)) == [(i, *row) for i, row in enumerate(plain(TEXTS))]


def test_pair_totals(spark):
    texts = ["the the the", "the", "the the", "then", None]
    index = alignment.index_pairs(documents(spark, texts).repartition(2), *PATHS)
    found = {(r["n_docs"], r["n_links"], r["is_best"]) for r in alignment.pair_totals(index).collect()}
    assert found == {(3, 6, True), (1, 1, True)}


def test_postings_hold_every_document_once_a_plane():
    rng = np.random.default_rng(4)
    keys = np.unique(rng.integers(0, 5, 400) << (alignment.PLACE_BITS + 1) | rng.integers(0, 90, 400))
    counts = rng.integers(1, 9, len(keys))
    rows = [dict(zip(p, values)) for p in alignment.postings(keys, counts, 90) for values in zip(*(c.to_pylist() for c in p.values()))]
    held = Counter()
    for r in rows:
        packed = r["docs"]
        places = np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8))) if len(packed) % 2 else np.frombuffer(packed, "<u2")
        held.update({(r["b"] << alignment.PLACE_BITS) | int(p): 1 << r["plane"] for p in places})
    assert held == dict(zip(keys.tolist(), counts.tolist()))
    assert sum(r["n_docs"] for r in rows) == len(keys) and sum(r["n_pair_links"] for r in rows) == counts.sum()


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    assert alignment.align_documents(spark.createDataFrame([], SCHEMA), *PATHS).collect() == []
    docs = documents(spark, ["one two", None]).selectExpr("*", "1 AS block", "2 AS place", "3 AS a", "4 AS n_docs")
    rows = alignment.align_documents(docs.unionAll(docs), *PATHS).collect()
    assert sorted(r["doc_id"] for r in rows) == [0, 0, 1, 1]
    assert {r["count_sum"] for r in rows if r["doc_id"] == 0} == {2 * r["n_links"] for r in rows if r["doc_id"] == 0}
    nothing = documents(spark, [None, None]).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "text")
    assert {tuple(r) for r in alignment.align_documents(nothing, *PATHS).collect()} == {(None, 0, 0, 0, 0, 0, 0, "")}
