"""Alignment of two tokenizers over a corpus, with an inverted index of linked token pairs.

Both tokenizers cut the same bytes. A token of one and a token of the other are linked where their byte
ranges overlap. The index holds, for each pair of token ids and each block of documents, compressed
bitmaps of the documents that link the pair: plane k has those whose number of links has bit k set. The
planes' union counts a pair's documents, their weighted sizes count its links, and the pairs' scores go
back to the documents along the same bitmaps.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import fresh_work_dir

# How the byte-level tokenizer file splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bits of a document's place in its block and of a token id, in one 64-bit key.
PLACE_BITS, ID_BITS = 16, 23
# A block ends at so many documents or (pair, document) entries; texts are encoded so many characters at once.
BLOCK_DOCS, BLOCK_ENTRIES, CHUNK_CHARS = 1 << PLACE_BITS, 4_000_000, 500_000

MEASURES = "n_a long, n_b long, n_groups long, n_links long"


def byte_of_letter() -> dict[str, int]:
    """The letters by which byte-level vocabulary files write bytes: printable ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE file; strings of special tokens inside a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"] for token in model["added_tokens"]}
        letters = byte_of_letter()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A sentence-piece file; it puts a space before the text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Links the tokens of two tokenizers over the same texts."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.sides = (ByteLevelTokenizer(byte_level_path), PieceTokenizer(piece_path))
        self.lengths = [np.array([len(token) for token in side.bytes]) for side in self.sides]
        self.n_ids = max(map(len, self.lengths))
        self.written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(self.n_ids)]

    def _encode(self, texts: list[str]) -> tuple[list[int], list[list[int]], list[list[int]]]:
        """Places and ids of the texts whose tokens both spell out a space and the text."""
        kept, first, second = [], [], []
        for place, text, a, b in zip(range(len(texts)), texts, *(side.encode(texts) for side in self.sides)):
            spelled = (" " + text).encode()
            if text and all(b"".join(map(side.bytes.__getitem__, ids)) == spelled for side, ids in zip(self.sides, (a, b))):
                kept.append(place)
                first.append(a)
                second.append(b)
        return kept, first, second

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Measures (one row per text: tokens of each side, groups, links) and the groups' checksums; then
        every link as three arrays: place of its text, first and second id.

        Every stretch between neighbouring token ends, of either side, is one link: it lies in one token of each.
        """
        measures, checksums = np.zeros((len(texts), 4), np.int64), [""] * len(texts)
        kept, *encoded = self._encode(texts)
        if not kept:
            none = np.zeros(0, np.int64)
            return measures, checksums, none, none, none
        sizes = [np.array([len(ids) for ids in side]) for side in encoded]
        ids = [np.concatenate([np.array(x, np.int64) for x in side]) for side in encoded]
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids)]
        text_ends = ends[0][np.cumsum(sizes[0]) - 1]
        is_end = np.zeros((2, text_ends[-1] + 1), bool)
        is_end[0, ends[0]] = is_end[1, ends[1]] = True
        ended = np.cumsum(is_end, axis=1)
        cuts = np.flatnonzero(is_end[0] | is_end[1])
        linked = [own[ended[side, cuts] - is_end[side, cuts]] for side, own in enumerate(ids)]
        common = is_end[0] & is_end[1]
        group_ends = np.flatnonzero(common)
        n_groups = np.diff(np.searchsorted(group_ends, text_ends, "right"), prepend=0)
        measures[kept] = np.stack([*sizes, n_groups, sizes[0] + sizes[1] - n_groups], axis=1)

        # Tokens in written order: a group's first side, then its second, each with the mark that follows it.
        group_starts = np.concatenate([[0], group_ends[:-1]])
        group_of = [np.cumsum(common)[own] - common[own] for own in ends]
        written = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        written[np.arange(len(ids[0])) + ended[1, group_starts[group_of[0]]]] = ids[0] + self.n_ids * common[ends[0]]
        written[np.arange(len(ids[1])) + ended[0, group_ends[group_of[1]]]] = ids[1] + 2 * self.n_ids * common[ends[1]]
        start = 0
        for place, end in zip(kept, np.cumsum(sizes[0] + sizes[1]).tolist()):
            groups = b"".join(map(self.written.__getitem__, written[start:end].tolist()))
            checksums[place] = hashlib.sha256(groups[:-1]).hexdigest()
            start = end
        return measures, checksums, np.array(kept)[np.searchsorted(text_ends, cuts)], *linked


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(*paths: str) -> Aligner:
    """The tokenizers of two files, loaded once in each Python worker."""
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def pack_places(places: np.ndarray, n_docs: int) -> bytes:
    """A common pair's documents as one bit each; an odd length tells it from a list of 16-bit places."""
    bits = np.zeros(n_docs, bool)
    bits[places] = True
    packed = np.packbits(bits).tobytes()
    return packed if len(packed) % 2 else packed + b"\0"


def postings(keys: np.ndarray, counts: np.ndarray, n_docs: int) -> Iterator[dict[str, pa.Array]]:
    """Bitmaps of a block from its sorted (pair, document) keys and their numbers of links.

    ``n_docs`` of a row counts the documents that no lower plane of its pair has, so that a pair's rows add up
    to the size of the planes' union.
    """
    pairs, places = keys >> PLACE_BITS, (keys & (BLOCK_DOCS - 1)).astype("<u2")
    seen = np.zeros(len(keys), bool)
    for plane in range(int(counts.max(initial=0)).bit_length()):
        held = np.flatnonzero(counts >> plane & 1)
        if not len(held):
            continue
        starts = np.flatnonzero(np.diff(pairs[held], prepend=-1))
        sizes = np.diff(starts, append=len(held))
        new = np.add.reduceat(~seen[held], starts, dtype=np.int64)
        seen[held] = True
        own, docs = pairs[held][starts], places[held]
        many = 16 * sizes > n_docs
        listed = docs[np.repeat(~many, sizes)].tobytes()
        offsets = np.concatenate([[0], np.cumsum(2 * sizes[~many])]).astype(np.int32)
        lists = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(listed)])
        bits = [pack_places(docs[s : s + n], n_docs) for s, n in zip(starts[many].tolist(), sizes[many].tolist())]
        for some, packed in ((~many, lists), (many, pa.array(bits, pa.binary()))):
            if len(packed):
                yield {
                    "a": pa.array((own[some] >> ID_BITS).astype(np.int32)),
                    "b": pa.array((own[some] & ((1 << ID_BITS) - 1)).astype(np.int32)),
                    "plane": pa.array(np.full(len(packed), plane, np.int32)),
                    "docs": packed,
                    "n_docs": pa.array(new[some]),
                    "n_pair_links": pa.array(sizes[some] << plane),
                }


def index_pairs(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """The index: a row per document (``a`` null) with its place and measures, and a row per block, pair and plane."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = (
        f"block long, doc_id {id_type}, place int, {MEASURES}, groups_sha256 string, "
        "a int, b int, plane int, docs binary, n_docs long, n_pair_links long"
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level_path, piece_path)
        block = TaskContext.get().partitionId() << 32
        schema = None
        keys, counts, n_docs = [], [], 0

        def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            columns["block"] = pa.array(np.full(n, block))
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

        def finished() -> Iterator[pa.RecordBatch]:
            if keys:
                own, links = np.concatenate(keys), np.concatenate(counts)
                order = np.argsort(own)
                yield from map(rows, postings(own[order], links[order], n_docs))

        for batch in batches:
            schema = schema or pa.schema(
                [("block", pa.int64()), ("doc_id", batch.schema.field(0).type), ("place", pa.int32())]
                + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
                + [("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32())]
                + [("docs", pa.binary()), ("n_docs", pa.int64()), ("n_pair_links", pa.int64())]
            )
            read = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                if n_docs == BLOCK_DOCS or sum(map(len, keys)) >= BLOCK_ENTRIES:
                    yield from finished()
                    block, keys, counts, n_docs = block + 1, [], [], 0
                so_far = read[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(read, so_far + CHUNK_CHARS)))
                some = batch.slice(start, min(stop - start, BLOCK_DOCS - n_docs))
                measures, checksums, place, a, b = both.align([text or "" for text in some.column(1).to_pylist()])
                key, count = np.unique((a << ID_BITS | b) << PLACE_BITS | place + n_docs, return_counts=True)
                keys.append(key)
                counts.append(count)
                named = dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, measures.T.copy())))
                places = np.arange(n_docs, n_docs + some.num_rows, dtype=np.int32)
                yield rows({"doc_id": some.column(0), "place": pa.array(places), "groups_sha256": pa.array(checksums), **named})
                start += some.num_rows
                n_docs += some.num_rows
        yield from finished()

    return docs.select("doc_id", "text").mapInArrow(index, fields)


def pair_totals(index: DataFrame) -> DataFrame:
    """Each linked pair of ids over the whole corpus: ``a``, ``b``, ``n_docs``, ``n_links`` and whether no
    other second id shares more documents with the first (``is_best``, ties included)."""
    totals = index.where("a is not null").groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_pair_links").alias("n_links"))
    # A window holds at most one row per id of the second tokenizer.
    return totals.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def _return_scores(index: pa.Table, scores: pa.Table) -> pa.Table:
    """A block's documents with the scores of their links, sent back along the bitmaps."""
    is_doc = pc.is_null(index["a"])
    docs, held = index.filter(is_doc), index.filter(pc.invert(is_doc))
    sums = np.zeros((2, docs.num_rows), np.int64)
    if held.num_rows:
        pair_of = lambda rows: rows["a"].to_numpy().astype(np.int64) << ID_BITS | rows["b"].to_numpy()
        known = pair_of(scores)
        order = np.argsort(known)
        at = order[np.searchsorted(known, pair_of(held), sorter=order)]
        plane = held["plane"].to_numpy()
        weights = [scores[name].to_numpy()[at].astype(np.int64) << plane for name in ("is_best", "n_docs")]
        sizes = pc.binary_length(held["docs"]).to_numpy()
        listed = sizes % 2 == 0
        places = np.frombuffer(b"".join(held["docs"].filter(pa.array(listed)).to_pylist()), "<u2")
        for total, weight in zip(sums, weights):
            np.add.at(total, places, np.repeat(weight[listed], sizes[listed] // 2))
        for row, packed in zip(np.flatnonzero(~listed).tolist(), held["docs"].filter(pa.array(~listed)).to_pylist()):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))[: docs.num_rows].astype(bool)
            for total, weight in zip(sums, weights):
                total[bits] += weight[row]
    place = docs["place"].to_numpy()
    columns = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    for name, total in zip(("n_best", "count_sum"), sums):
        columns = columns.append_column(name, pa.array(total[place]))
    return columns.append_column("groups_sha256", docs["groups_sha256"])


def align_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """One row per document: how its tokens of two tokenizers line up, and how usual its links are.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` the stretches between places where tokens of both end,
    ``n_links`` the overlapping pairs of tokens. A pair of ids scores the number of documents that link it:
    ``count_sum`` adds up the scores of the document's links, ``n_best`` counts the links that no other
    partner of their first id beats. ``groups_sha256`` is the checksum of the groups, written as ``a1,a2|b1;a3|b2``.

    A text that is null, empty or not spelled out by both tokenizers has no tokens: its counts are 0 and its
    checksum is empty. Repeated rows count each for itself; other columns are left out. A text is encoded whole,
    so memory grows with the longest one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    folder = fresh_work_dir(docs.sparkSession, "token-pairs")
    index_pairs(docs, byte_level_path, piece_path).write.parquet(folder)
    index, linked = (docs.sparkSession.read.parquet(folder) for _ in range(2))
    # Only ids travel to the totals and back, so a pair that every block has costs a few bytes a block.
    totals = pair_totals(linked).drop("n_links").hint("merge")
    scores = linked.where("a is not null").select("block", "a", "b").join(totals, ["a", "b"])
    fields = f"doc_id {id_type}, {MEASURES}, n_best long, count_sum long, groups_sha256 string"
    return index.groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(_return_scores, fields)
