"""Counts of greedy longest-match word pieces, without building the pieces.

A tokenizer of this kind repeatedly cuts the longest vocabulary entry off the
front of a word. Here the vocabulary is a trie with failure links: when no
longer match exists, the link leads to the state reached after cutting off the
entries that are certain by then, and says how many those are. Every byte of a
word is thus read once, however often the match starts anew.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.textbytes import SubstringHashes, pieces, word_spans

VOCABULARY_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 500_000
_NONE = -1


class PieceCounter:
    """The matching automaton of a vocabulary of byte strings."""

    def __init__(self, vocabulary: Iterable[bytes]):
        step: dict[int, int] = {}
        entry, parent = [False], [(0, 0)]
        for word in vocabulary:
            node = 0
            for byte in word:
                key = node << 8 | byte
                if key not in step:
                    step[key] = len(entry)
                    entry.append(False)
                    parent.append((node, byte))
                node = step[key]
            entry[node] = node != 0
        self.step, self.link, self.popped = step, [_NONE] * len(entry), [0] * len(entry)
        level = [0]
        below: dict[int, list[int]] = {}
        for node, (above, _) in enumerate(parent[1:], 1):
            below.setdefault(above, []).append(node)
        while level:
            level = [child for node in level for child in below.get(node, ())]
            for node in level:
                self._link(node, *parent[node], entry[node])

    def _link(self, node: int, above: int, byte: int, is_entry: bool) -> None:
        if is_entry:
            self.link[node], self.popped[node] = 0, 1
            return
        at, popped = self.link[above], self.popped[above]
        while at != _NONE and (at << 8 | byte) not in self.step:
            popped += self.popped[at]
            at = self.link[at]
        if at != _NONE:
            self.link[node], self.popped[node] = self.step[at << 8 | byte], popped

    def count(self, word: bytes) -> int:
        """Number of pieces of ``word``, or 0 if it can't be cut into vocabulary entries."""
        step, link, popped = self.step, self.link, self.popped
        node = pieces_ = 0
        for byte in word:
            while (following := step.get(node << 8 | byte)) is None:
                pieces_ += popped[node]
                node = link[node]
                if node == _NONE:
                    return 0
            node = following
        while node:
            pieces_ += popped[node]
            node = link[node]
            if node == _NONE:
                return 0
        return pieces_


def read_vocabulary(path: str) -> list[bytes]:
    """The entries of a byte-level tokenizer file; an entry that starts a word begins with a space."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # Byte-level files write a byte without a printable character as the next unused code point from 256 on.
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    with open(path, encoding="utf-8") as file:
        entries = json.load(file)["model"]["vocab"]
    return [bytes(byte_of[c] for c in e) for e in entries if all(c in byte_of for c in e)]


def _counts(counter: PieceCounter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        for batch in batches:
            totals = []
            for _, _, data, offsets in pieces(batch.column(1), 4 << 20):
                starts, ends, first = word_spans(data, offsets)
                hashes, where, back = np.unique(SubstringHashes(data).of(starts, ends),
                                                return_index=True, return_inverse=True)
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                raw, lows, highs = data.tobytes(), starts[where].tolist(), ends[where].tolist()
                found = np.empty(len(hashes), dtype=np.int64)
                for i, h in enumerate(hashes.tolist()):
                    n = known.get(h)
                    if n is None:
                        n = known[h] = counter.count(b" " + raw[lows[i]:highs[i]])
                    found[i] = n
                each = found[back]
                sums = np.stack([np.concatenate(([0], np.cumsum(x))) for x in (
                    np.ones(len(each), dtype=np.int64), np.maximum(each, 1), each == 0)])
                totals.append(sums[:, first[1:]] - sums[:, first[:-1]])
            words, tokens, unknown = np.concatenate(totals, axis=1) if totals else np.zeros((3, 0), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(tokens), pa.array(unknown)],
                ["doc_id", "n_words", "n_tokens", "n_unknown"])
    return run


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row of ``docs``.

    Words are separated by ASCII white space and matched with one space in
    front. A word that the vocabulary can't spell is one unknown token. Null
    texts and texts without words have no tokens.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_counts(PieceCounter(vocabulary)),
                            "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table.

    ``tokenizers`` is the folder of tokenizer files, by default the one named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary(path))
