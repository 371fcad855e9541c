"""Hashed character n-grams of many texts at once, as fixed-size feature ids."""

from __future__ import annotations

import numpy as np

from tillroll.llm.textbytes import IS_SPACE, LOWER

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], dtype=np.uint32)


def ngram_ids(data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...], bits: int,
              replace: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, ``(ids, valid)`` by starting byte; ids have ``bits`` bits.

    Letters A-Z are lower-cased, and white space counts as one kind of byte.
    An n-gram may begin or end with white space, which marks the edge of a
    word, but not hold it inside, and it never reaches into the next text.
    ``replace`` maps bytes first, for example digits to white space.
    """
    data = LOWER[data] if replace is None else replace[data]
    space = IS_SPACE[data]
    data = np.where(space, np.uint8(32), data).astype(np.uint32) + np.uint32(1)
    blanks = np.concatenate(([0], np.cumsum(space, dtype=np.int32)))
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    out = []
    for n in lengths:
        m = max(0, len(data) - n + 1)
        h = np.full(m, n, dtype=np.uint32)
        for j in range(n):
            h = (h ^ (h >> np.uint32(15))) * _FACTORS[j % len(_FACTORS)] + data[j:j + m]
        h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
        valid = room[:m] >= n
        if n > 2:
            valid &= blanks[n - 1:n - 1 + m] == blanks[1:m + 1]
        out.append(((h >> np.uint32(32 - bits)).astype(np.int32), valid))
    return out
