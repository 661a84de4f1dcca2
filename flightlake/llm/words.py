"""Word splitting and hashing over whole Arrow batches of texts.

Words are the runs ``[^\\x20\\x09-\\x0D]+`` of a text.  Each gets a 64-bit
hash of its bytes, computed for all words of a batch at once: with an odd
multiplier ``r`` the hash of a word is a difference of running sums of
``byte * r**position``, shifted back by the inverse power.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_R = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Bytes of letters and digits; all characters beyond ASCII count as letters.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
FOLDED = _EXACT.copy()
FOLDED[65:91] = _EXACT[97:123]


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_R)
_DOWN = _powers(pow(_R, -1, 1 << 64))


class Words(NamedTuple):
    """Words of a batch: ``hashes[offsets[i]:offsets[i + 1]]`` are text i's.

    ``starts`` and ``ends`` are byte positions in ``data``, the texts' joined
    UTF-8 bytes; text i begins at byte ``texts[i]``.
    """

    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    texts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string array and each text's first byte."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray = _EXACT) -> np.ndarray:
    """Hash the bytes of sorted, disjoint spans, each byte first mapped by ``values``."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = int(starts[i])
        j = int(np.searchsorted(ends, first + _BLOCK, side="right"))
        if j <= i:  # one span longer than a block: add up its blocks
            total, scale = 0, 1
            for at in range(first, int(ends[i]), _BLOCK):
                part = values[data[at:min(at + _BLOCK, int(ends[i]))]]
                total += int((part * _UP[:len(part)]).sum(dtype=np.uint64)) * scale
                scale = scale * pow(_R, _BLOCK, 1 << 64) % (1 << 64)
            out[i] = total % (1 << 64)
            i += 1
            continue
        part = values[data[first:int(ends[j - 1])]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _UP[:len(part)], out=sums[1:])
        begin = starts[i:j] - first
        out[i:j] = (sums[ends[i:j] - first] - sums[begin]) * _DOWN[begin]
        i = j
    return mix(out)


def split_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Split every text into words; ``fold_case`` lower-cases A-Z in the hashes."""
    data, at = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    solid = ~_SPACE[data]
    before = np.concatenate(([False], solid))
    begins = solid & (~before[:-1] | edge[:-1])
    stops = solid.copy()
    stops[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = hash_spans(data, starts, ends, FOLDED if fold_case else _EXACT)
    return Words(np.searchsorted(starts, at), hashes, starts, ends, data, at)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with offsets per text.

    A text of fewer words gives one hash of its whole sequence; a text
    without words gives none.
    """
    h, at = words.hashes, words.offsets
    counts = np.diff(at)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    offsets = np.concatenate(([0], np.cumsum(n)))
    whole = np.zeros(len(h), np.uint64)
    for k in range(min(size, len(h))):
        whole[:len(h) - k] = whole[:len(h) - k] * np.uint64(_R) + h[k:]
    whole = mix(whole)
    place = np.repeat(at[:-1] - offsets[:-1], n) + np.arange(offsets[-1])
    out = whole[place]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = len(h[at[i]:at[i + 1]])
        for x in h[at[i]:at[i + 1]].tolist():
            value = (value * _R + x) % (1 << 64)
        out[offsets[i]] = mix(np.array([value], np.uint64))[0]
    return out, offsets


class HashTable:
    """Sorted distinct hashes, in which many others are looked up at once."""

    def __init__(self, keys: np.ndarray):
        bits = min(24, len(keys).bit_length() + 3)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        self.depth = int(np.diff(self.first).max(initial=0))
        self.keys = np.concatenate((keys, np.zeros(self.depth, np.uint64)))
        self.size = len(keys)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the keys, or -1."""
        out = np.full(len(hashes), -1)
        at = self.first[hashes >> self.shift]
        for _ in range(self.depth):
            hit = self.keys[at] == hashes
            out[hit] = at[hit]
            at = at + 1
        return np.where(out < self.size, out, -1)


def gathered(df: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a small table as arrays on the driver."""
    table = df.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``rows`` rows, to bound memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def byte_slices(batches: Iterator[pa.RecordBatch], text: str = "text", rows: int = 1000,
                size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``rows`` rows and, unless a single
    text is longer, ``size`` bytes of text."""
    for batch in batches:
        ends = text_bytes(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            fits = int(np.searchsorted(ends, ends[at] + size, side="right")) - 1
            upto = min(max(fits, at + 1), at + rows, batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto
