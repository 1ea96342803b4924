"""Hashes of all words of a batch of texts at once, from the bytes that Arrow hands to Python."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken in slices of about this many bytes, so that memory follows the longest text.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base or of its inverse, modulo 2**64."""
    if len(_powers[which]) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), _BASE if which == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Slice:
    """Some neighbouring texts of a batch: their bytes back to back, and where each one starts."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of a slice: byte spans, the text each is in, a hash each; ``first[i]`` is text i's first word."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts in slices of about ``size`` bytes; nulls count as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, int(offsets[i]) + size, "right")) - 1)
        j = min(j, len(texts))
        yield Slice(i, data[offsets[i] : offsets[j]], (offsets[i : j + 1] - offsets[i]).astype(np.int64))
        i = j


def prefix_sums(data: np.ndarray, lower: bool) -> np.ndarray:
    """``s`` with ``(s[b] - s[a]) * inverse**a`` the hash of bytes a to b."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * _power("up", len(data)), out=sums[1:])
    return sums


def words(part: Slice, lower: bool = False) -> Words:
    """Runs of bytes other than ASCII white space within each text; ``lower`` ignores the case of A-Z."""
    data = part.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[part.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = prefix_sums(data, lower)
    hashes = mixed((sums[ends] - sums[starts]) * _power("down", n + 1)[starts])
    first = np.searchsorted(starts, part.bounds)
    return Words(starts, ends, np.repeat(np.arange(part.n), np.diff(first)), hashes, first)


def windows(hashes: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``k`` consecutive words of one text, and the index of its first word."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(hashes) - k + 1
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * _BASE + hashes[i : i + n]
    at = np.flatnonzero(doc[:n] == doc[k - 1 :])
    return mixed(total[at]), at
