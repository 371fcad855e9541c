"""Vectorised work on the UTF-8 bytes of many texts at once.

A column of texts is handled as one byte array plus the offset of each text,
in pieces of bounded size. Substring hashes come from prefix sums: with
``S[i] = sum(R[b[j]] * P**j for j < i)`` modulo 2**64, the bytes from ``i`` to
``k`` hash to ``(S[k] - S[i]) * P**-i``, so any substring costs one
subtraction and one multiplication whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_PRIME = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_PRIME, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * PIECE_BYTES:
            _powers[base] = table
    return table[:n]


class SubstringHashes:
    """Hashes of substrings of one byte array; equal substrings hash alike anywhere."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_PRIME, len(data)), out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of ``data[start:end]`` for arrays of starts and ends."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def of_length(self, length: int) -> np.ndarray:
        """The hashes of all substrings of one length, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:length + n] - self.sums[:n]) * self.inverse[:n])


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into ``(first row, end row, bytes, offsets)`` of about ``limit`` bytes.

    Texts are never cut: a longer one is a piece of its own. Nulls are empty texts.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    if n == 0:
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, everything[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more at the end).

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return; a word never reaches over the end of a text.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~IS_SPACE[data]
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    joined = edges[inside[edges] & inside[edges + 1]]
    starts_here[joined] = True
    ends_here[joined] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its shingles of ``words`` lower-cased words.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    spread = [np.uint64(pow(0xD6E8FEB86659FD93, j + 1, 1 << 64)) for j in range(words)]
    for _, _, data, offsets in pieces(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        hashes = SubstringHashes(data).of(starts, ends)
        n = max(0, len(hashes) - words + 1)
        runs = np.zeros(n, dtype=np.uint64)
        for j in range(words):
            runs += hashes[j:j + n] * spread[j]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            elif b > a:
                short = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for j in range(a, b):
                        short = short * spread[0] + hashes[j]
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
