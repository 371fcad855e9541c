"""Packing documents into training sequences of fixed length: best fit under conflicts.

Documents go into the fullest sequence that still has room for them, longest
first. A sequence takes at most one document of each duplicate cluster and a
few of each source, so that a model never sees copies side by side and no
source fills a sequence alone. Each open sequence carries a bitmap of the
sources and clusters it holds.

Open sequences are ordered by the room they have left, under a tree whose nodes
hold the bits common to all sequences below. Where those bits already rule a
document out, the search steps over the whole branch; it goes on until it meets
the tightest compatible sequence.

Documents are dealt by hash to shards of bounded size, which are packed apart.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.textbytes import LOWER, SubstringHashes, mix, pieces, word_spans

SEQUENCE_WORDS = 2048
PER_SOURCE = 3
SHARD_CHARS = 12_000_000

_SCHEMA = ("sequence_id bigint, position int, doc_id bigint, source string, piece int, "
           "start_word int, n_words int, text string")


class OpenSequences:
    """Sequences by remaining room, searched for the tightest one without a conflict."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.common = [-1] * (2 * self.leaves)
        self.held: list[dict[int, int]] = [{} for _ in range(capacity + 1)]

    def _refresh(self, room: int) -> None:
        bits = -1
        for held in self.held[room].values():
            bits &= held
        node = room + self.leaves
        self.common[node] = bits
        while node > 1:
            node //= 2
            self.common[node] = self.common[2 * node] & self.common[2 * node + 1]

    def put(self, sequence: int, room: int, bits: int) -> None:
        """Add a sequence with ``room`` words left that holds ``bits``."""
        self.held[room][sequence] = bits
        self._refresh(room)

    def take(self, size: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return ``(sequence, room, its bits)`` for the tightest fit without any of ``bits``."""
        node = size + self.leaves
        while True:
            if not self.common[node] & bits:
                if node >= self.leaves:
                    room = node - self.leaves
                    for sequence, held in self.held[room].items():
                        if not held & bits:
                            del self.held[room][sequence]
                            self._refresh(room)
                            return sequence, room, held
                else:
                    node *= 2
                    continue
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[tuple[int, int]]:
    """``(sequence, first word within it)`` for each item of at most ``capacity`` words."""
    repeated = {c for c, n in Counter(clusters).items() if n > 1}
    bit_of: dict = {}
    used = 0
    spaces = OpenSequences(capacity)
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    made = 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        # A source has ``per_source`` neighbouring bits, set from the lowest up: the highest one tells that it is full.
        if ("source", sources[i]) not in bit_of:
            bit_of["source", sources[i]] = used
            used += per_source
        lowest = bit_of["source", sources[i]]
        own = 0
        if clusters[i] in repeated:
            if ("cluster", clusters[i]) not in bit_of:
                bit_of["cluster", clusters[i]] = used
                used += 1
            own = 1 << bit_of["cluster", clusters[i]]
        full = 1 << lowest + per_source - 1
        sequence, room, held = spaces.take(sizes[i], own | full) or (made, capacity, 0)
        taken = held >> lowest & (1 << per_source) - 1
        made += sequence == made
        placed[i] = (sequence, capacity - room)
        spaces.put(sequence, room - sizes[i], held | own | (taken + 1) << lowest)
    return placed


def _cut(texts: pa.Array, capacity: int) -> tuple[list, list, list, list, list]:
    """Pieces of at most ``capacity`` words: row, piece number, words, bytes of the text, and a hash of the row's words."""
    rows, numbers, words, parts, clusters = [], [], [], [], []
    for first_row, _, data, offsets in pieces(texts):
        starts, ends, first = word_spans(data, offsets)
        hashes = SubstringHashes(LOWER[data]).of(starts, ends)
        for i in range(len(offsets) - 1):
            a, b = int(first[i]), int(first[i + 1])
            cluster = int(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)).sum(dtype=np.uint64)) if b > a \
                else ("empty", first_row + i)
            for number, at in enumerate(range(a, max(b, a + 1), capacity)):
                low = int(starts[at]) if number else int(offsets[i])
                high = int(starts[at + capacity]) if at + capacity < b else int(offsets[i + 1])
                rows.append(first_row + i), numbers.append(number), words.append(min(b, at + capacity) - at)
                parts.append(data[low:high].tobytes()), clusters.append(cluster)
    return rows, numbers, words, parts, clusters


def _joined_clusters(given: list, by_words: list) -> list:
    """The given cluster of each piece; one without any is in that of a piece with the same words, if there is one."""
    known = {words: ("given", cluster) for cluster, words in zip(given, by_words) if cluster is not None}
    return [known.get(words, words) if cluster is None else ("given", cluster) for cluster, words in zip(given, by_words)]


def _pack(capacity: int, per_source: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = table["text"].chunk(0) if table["text"].num_chunks else pa.array([], pa.string())
        rows, numbers, words, parts, clusters = _cut(texts, capacity)
        sources, given = table["source"].to_pylist(), table["cluster"].to_pylist()
        clusters = _joined_clusters([given[r] for r in rows], clusters)
        placed = best_fit(words, [sources[r] for r in rows], clusters, capacity, per_source)
        order = sorted(range(len(rows)), key=lambda i: (*placed[i], rows[i], numbers[i]))
        position, last = [], (None, 0)
        for i in order:
            last = (placed[i][0], last[1] + 1 if last[0] == placed[i][0] else 0)
            position.append(last[1])
        ids = table["doc_id"].to_pylist()
        base = key[0].as_py() << 32
        return pa.table({
            "sequence_id": pa.array([base + placed[i][0] for i in order], pa.int64()),
            "position": pa.array(position, pa.int32()),
            "doc_id": pa.array([ids[rows[i]] for i in order], pa.int64()),
            "source": pa.array([sources[rows[i]] for i in order], pa.string()),
            "piece": pa.array([numbers[i] for i in order], pa.int32()),
            "start_word": pa.array([placed[i][1] for i in order], pa.int32()),
            "n_words": pa.array([words[i] for i in order], pa.int32()),
            "text": pa.array([parts[i] for i in order], pa.binary()).cast(pa.string()),
        })
    return run


def pack_documents(docs: DataFrame, sequence_words: int = SEQUENCE_WORDS, per_source: int = PER_SOURCE,
                   shard_chars: int = SHARD_CHARS, cluster: str | None = None) -> DataFrame:
    """Pack whole documents into sequences of ``sequence_words`` words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per
    piece: ``sequence_id``, ``position`` in it, ``doc_id``, ``source``,
    ``piece`` (from 0), ``start_word`` within the sequence, ``n_words`` and
    ``text``. Only documents longer than a sequence are cut; the pieces of a
    document, joined in order, are its text. Documents of a duplicate cluster
    never share a sequence. The column named by ``cluster`` tells the clusters,
    as :func:`~tillroll.llm.near_dedup.near_duplicates` finds them. Without it,
    or where it is null, documents with the same words after lower-casing are one.
    Texts that are null or without words take no room, but are placed like
    others. A null source counts as a source.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-chars // shard_chars))
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"),
        (F.col(cluster) if cluster else F.lit(None)).cast("bigint").alias("cluster"))
    return dealt.groupBy("shard").applyInArrow(_pack(sequence_words, per_source), _SCHEMA)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the ``documents`` table goes when packed into sequences, near duplicates apart."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    # Rows that share an id are one document to the search for near duplicates.
    clusters = near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    return pack_documents(docs.join(clusters, "doc_id", "left"), cluster="cluster").drop("text")
