"""Packing tokenized documents into fixed-length sequences in their given order.

Each stretch of the token stream is cut where padding plus the penalty for split texts is
smallest: between documents for free, after a sentence at a small price, elsewhere at a higher one.
The best cuts come from dynamic programming whose transitions use a monotone queue, so the work
is linear in the number of possible cuts.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from paddock.llm.alignment import byte_of_letter

END_ID = 2
# Cost of a cut in tokens of padding: after a sentence, and inside one.
SENTENCE_PENALTY, INNER_PENALTY = 16, 256
# Without a sentence end for this many tokens, a cut inside the sentence is allowed.
INNER_STEP = 256
# Sequences planned at once, and words whose ids a Python worker remembers.
BLOCK_SEQUENCES, REMEMBERED_WORDS = 256, 600_000
# Marks that may follow a word; none of them starts a contraction.
MARKS = ".,;:!?*$%&|#<>()[]\""


class WordTokenizer:
    """Token ids of whole texts, with the ids of words seen before taken from memory.

    Right for tokenizers whose pieces never cross white space and that ignore case, like the
    word-end BPE files. Plain words in lower case skip the normalizer and go through a faster
    encoder with the same vocabulary; the marks after a word are pieces of their own.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        # Ids of the words in use, and of those in use before; words that stay in use move on.
        self.ids: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        vocabulary = self.full.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word = np.zeros(len(self.ends_sentence), bool)
        for token, i in vocabulary.items():
            self.ends_sentence[i] = token.removesuffix("</w>").endswith((".", "!", "?"))
            self.ends_word[i] = token.endswith("</w>")
        # Ids follow the order of the merges. A line break, which no word holds, stands for the word's end.
        letters = byte_of_letter()
        ranks = {
            bytes(map(letters.__getitem__, token.removesuffix("</w>"))) + b"\n" * token.endswith("</w>"): i
            for token, i in self.full.get_vocab(with_added_tokens=False).items()
        }
        self.plain = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def _learn(self, words: set[bytes]) -> None:
        """Adds the ids of new words, and of their stems, so that ``the`` and ``the.`` are encoded once."""
        whole, parts, plain = [], {}, set()
        for word in words:
            text = word.decode()
            stem = text.rstrip(MARKS)
            if not stem.isalpha():
                whole.append(text)
                continue
            tail = text[len(stem) :]
            lower = stem if stem.isascii() else stem[:1].lower() + stem[1:]
            if lower is stem or len(lower) == len(stem) and lower == lower.lower() and is_normalized("NFC", lower):
                parts[word] = lower.encode(), tail.encode()
                if parts[word][0] not in self.ids:
                    plain.add(lower)
                if tail and parts[word][1] not in self.ids:
                    whole.append(tail)
            else:
                whole.append(text)
        whole = list(set(whole))
        for start in range(0, len(whole), 10_000):
            some = whole[start : start + 10_000]
            encoded = self.full.encode_batch_fast(some, add_special_tokens=False)
            self.ids.update((text.encode(), array("I", e.ids).tobytes()) for text, e in zip(some, encoded))
        if plain:
            self._learn_plain(list(plain))
        self.ids.update((word, self.ids[stem] + (self.ids[tail] if tail else b"")) for word, (stem, tail) in parts.items())

    def _learn_plain(self, words: list[str]) -> None:
        ids = np.array(self.plain.encode_ordinary("\n".join(words) + "\n"), "<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        data = ids.tobytes()
        self.ids.update((word.encode(), data[a:b]) for word, a, b in zip(words, [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        # A-Z become a-z in any surroundings; the case of other letters is the tokenizer's affair.
        split = [text.encode().lower().split() for text in texts]
        if len(self.ids) > REMEMBERED_WORDS // 2:
            self.ids, self.older = {}, self.ids
        new = set().union(*split) - self.ids.keys()
        again = new & self.older.keys()
        self.ids.update((word, self.older[word]) for word in again)
        if new := new - again:
            self._learn(new)
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, from 0 to its length, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[1:][ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    penalty[0] = 0
    known = np.flatnonzero(penalty >= 0)
    gaps = np.diff(np.append(known, len(ids)))
    inner = [np.arange(a + INNER_STEP, a + gap, INNER_STEP) for a, gap in zip(known[gaps > INNER_STEP], gaps[gaps > INNER_STEP])]
    if inner:
        penalty[np.concatenate(inner)] = INNER_PENALTY
    penalty[-1] = max(penalty[-1], 0)
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cuts with the least padding plus penalties so that no two are over ``length`` apart.

    ``cost[j] = min(cost[i] + places[i]) + length - places[j] + penalty[j]`` over the i within reach;
    the queue holds the candidates for that minimum in increasing order.
    """
    places, penalties = places.tolist(), penalties.tolist()
    reach = [places[0]]
    back = [0] * len(places)
    queue = deque([0])
    for j in range(1, len(places)):
        at = places[j]
        while places[queue[0]] < at - length:
            queue.popleft()
        back[j] = queue[0]
        value = reach[queue[0]] + length + penalties[j]
        reach.append(value)
        while queue and reach[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = back[j]
        cuts.append(places[j])
    return cuts[::-1]


class _Stream:
    """Tokens of a partition's documents that are not in a finished sequence yet."""

    def __init__(self, length: int, tokenizer: WordTokenizer, first_sequence: int):
        self.length, self.tokenizer, self.sequence = length, tokenizer, first_sequence
        # Each entry: document id, its token count, place of the first waiting token in it, ids.
        self.waiting: list[tuple[object, int, int, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, len(ids), 0, ids))
        self.n_waiting += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of the finished sequences; all but the ``last`` call leave the final one waiting."""
        if not self.waiting:
            return []
        ids = np.concatenate([w[3] for w in self.waiting])
        ends = np.cumsum([len(w[3]) for w in self.waiting])
        cuts = best_cuts(*possible_cuts(ids, ends, self.tokenizer.ends_sentence), self.length)
        if not last and len(cuts) > 2:
            cuts.pop()
        edges = np.unique(np.concatenate([[0], ends[ends < cuts[-1]], cuts]))
        sequence = np.searchsorted(cuts, edges[:-1], "right") - 1
        owner = np.searchsorted(ends, edges[:-1], "right")
        starts = ends - [len(w[3]) for w in self.waiting]
        pieces = []
        for a, b, s, o in zip(edges[:-1].tolist(), edges[1:].tolist(), sequence.tolist(), owner.tolist()):
            doc_id, n_tokens, before, _ = self.waiting[o]
            pieces.append((doc_id, before + a - int(starts[o]), ids[a:b].tobytes(), n_tokens, self.sequence + s, a - cuts[s]))
        self.sequence += len(cuts) - 1
        rest = []
        for (doc_id, n_tokens, before, own), start, end in zip(self.waiting, starts.tolist(), ends.tolist()):
            if end > cuts[-1]:
                skip = max(0, cuts[-1] - start)
                rest.append((doc_id, n_tokens, before + skip, own[skip:]))
        self.waiting, self.n_waiting = rest, len(ids) - cuts[-1]
        return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``ids`` (binary), ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds little-endian 32-bit token ids. A document is its text's ids followed by an end
    id; a null or empty text is the end id alone. Documents keep the table's order, and each partition fills its own
    sequences, so only its last one is cut short. Sequence ids are unique but have gaps between
    partitions. Repeated rows are packed each for itself; other columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        stream = _Stream(length, tokenizer, TaskContext.get().partitionId() << 33)
        end = np.array([END_ID], "<u4").tobytes()
        id_field = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            types = [id_field, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            id_field = batch.column(0).type
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                texts = [text or "" for text in some.column(1).to_pylist()]
                for doc_id, ids in zip(some.column(0).to_pylist(), tokenizer.encode(texts)):
                    stream.add(doc_id, np.frombuffer(ids + end, "<u4"))
                if stream.n_waiting >= BLOCK_SEQUENCES * length and (pieces := stream.pack(last=False)):
                    yield rows(pieces)
        if pieces := stream.pack(last=True):
            yield rows(pieces)

    return docs.select("doc_id", "text").mapInArrow(pack, fields)
