"""Repeated substrings of a collection of strings, by merging Burrows-Wheeler transforms of its shards.

A shard's transform lists, for its suffixes in sorted order, the symbol before
each suffix. To merge shards it is enough to know from which shard each place
of the common order comes. That interleaving starts as one shard after the
other and is refined: reading the transforms in the current order and sorting
stably by the symbols read gives the order by one more symbol. Suffixes that
agree in all symbols so far form an interval; after as many rounds as a window
has symbols, an interval of two or more is a repeated window. No suffix of one
shard is ever compared with one of another.

Symbols are hashes of ``SYMBOL_BYTES`` bytes at once, and a suffix continues
that many bytes later, so a window needs few rounds. Only equality matters
here, not the alphabetical order of symbols.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.textbytes import SubstringHashes

SYMBOL_BYTES = 50
_PLACE = np.uint64((1 << 32) - 1)


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    """Places in stable order of their symbols (numbers below 2**32)."""
    keys = symbols.astype(np.uint64) << np.uint64(32) | np.arange(len(symbols), dtype=np.uint64)
    keys.sort()
    return (keys & _PLACE).astype(np.int64)


class Shard:
    """The sorted suffixes of some strings and the symbol before each.

    ``symbols`` holds a number above 0 for each byte from which a whole symbol
    can be read, else 0. Each string is followed by one unused byte.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, longest: int):
        self.ends = np.flatnonzero(symbols == 0)
        before = np.zeros(len(symbols), dtype=np.int64)
        before[SYMBOL_BYTES:] = symbols[:-SYMBOL_BYTES]
        first = starts[:, None] + np.arange(SYMBOL_BYTES)
        before[first[first < len(symbols)]] = 0
        self.suffixes = np.arange(len(symbols))
        for _ in range(longest // SYMBOL_BYTES + 1):
            read = before[self.suffixes]
            going = self.suffixes[read > 0]
            order = _stable_order(read[read > 0])
            self.suffixes = np.concatenate((self.ends, going[order] - SYMBOL_BYTES))
        self.transform = before[self.suffixes]


def merge_shards(shards: list[Shard], rounds: int) -> list[np.ndarray]:
    """For each shard, the positions whose first ``rounds`` symbols occur at another position of any shard."""
    sizes = [len(s.suffixes) for s in shards]
    bases = np.concatenate(([0], np.cumsum(sizes)))
    transform = np.concatenate([s.transform for s in shards])
    origin = np.repeat(np.arange(len(shards), dtype=np.int16), sizes)
    ends = np.repeat(np.arange(len(shards), dtype=np.int16), [len(s.ends) for s in shards])
    interval = np.zeros(len(origin), dtype=np.int64)

    def places() -> np.ndarray:
        at = np.empty(len(origin), dtype=np.int64)
        for k in range(len(shards)):
            mine = origin == k
            at[mine] = np.arange(bases[k], bases[k + 1])
        return at

    for _ in range(rounds):
        read = transform[places()]
        going = np.flatnonzero(read)
        going = going[_stable_order(read[going])]
        symbol, old = read[going], interval[going]
        fresh = np.ones(len(going), dtype=bool)
        fresh[1:] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        # Suffixes that have ended agree with nothing, so each is an interval of its own.
        interval = np.concatenate((np.arange(len(ends)), len(ends) + np.cumsum(fresh)))
        origin = np.concatenate((ends, origin[going]))
    same = interval[1:] == interval[:-1]
    repeated = np.concatenate((same, [False])) | np.concatenate(([False], same))
    at = places()[repeated]
    return [shard.suffixes[at[(at >= bases[k]) & (at < bases[k + 1])] - bases[k]] for k, shard in enumerate(shards)]


def repeated_windows(strings: list[bytes], window: int, shards: int = 2) -> list[np.ndarray]:
    """For each string, where substrings of ``window`` bytes start that occur more than once in all strings.

    ``window`` is a multiple of ``SYMBOL_BYTES``.
    """
    lengths = np.array([len(s) + 1 for s in strings])
    starts = np.concatenate(([0], np.cumsum(lengths)))
    data = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8)
    room = np.repeat(starts[1:] - 1, lengths) - np.arange(len(data))
    hashes = np.zeros(len(data), dtype=np.uint64)
    whole = SubstringHashes(data).of_length(SYMBOL_BYTES)
    hashes[:len(whole)] = whole
    readable = room >= SYMBOL_BYTES
    symbols = np.zeros(len(data), dtype=np.int64)
    symbols[readable] = np.unique(hashes[readable], return_inverse=True)[1] + 1

    cuts = [len(strings) * k // shards for k in range(shards + 1)]
    spans = [(starts[a], starts[b], starts[a:b] - starts[a]) for a, b in zip(cuts, cuts[1:]) if b > a]
    merged = merge_shards([Shard(symbols[a:b], own, int(lengths.max())) for a, b, own in spans], window // SYMBOL_BYTES)
    found = np.sort(np.concatenate([m + span[0] for m, span in zip(merged, spans)]))
    return [f - at for f, at in zip(np.split(found, np.searchsorted(found, starts[1:-1])), starts)]
