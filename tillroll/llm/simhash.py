"""Near-duplicate documents by SimHash, with candidates from a ring of fingerprint segments.

A fingerprint's 64 bits are 8 segments on a ring. If two fingerprints differ in
``n`` bits at most, there is a segment from which every chain of ``k``
consecutive segments differs in ``k * n / 8`` bits at most. For 3 bits, the
first two segments of such a chain are equal and the next three differ in one
bit at most, so two of these are equal as well. Fingerprints therefore meet
only if they agree in four such segments, which is 32 bits, and most of those
that meet by chance exceed the budget of a longer chain before all bits count.

Large groups stay cheap. Equal fingerprints count as one. Tasks return no more
links than it takes to join their rows. Fingerprints that share a crowded key
are dealt to several tasks; what these leave apart is then compared in blocks,
but only between rows that no chain of links joins yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.operators.graph import connected_components

SEED = 42
SEGMENTS = 8
MOST_BITS = 3
SHORT_RUN = 32
CROWDED = 4096
TASK_ROWS = 400_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The bits set in more than half of the hashes of all shingles, as a signed number; 0 without words.

    Words are lower-cased in A-Z only. Shingles count as often as they occur; a
    shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), 1 << 14):
        part = slice(at, at + (1 << 14))
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())]
        octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big", signed=True)


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])
    return run


def _ring_keys(bits: Column) -> Column:
    """The 24 keys of a fingerprint: for each start, two equal segments and two of the next three."""
    keys = []
    for start in range(SEGMENTS):
        turned = bits if start == 0 else F.shiftleft(bits, 8 * start).bitwiseOR(F.shiftrightunsigned(bits, 64 - 8 * start))
        for skipped in range(2, 5):
            key = F.lit(start * SEGMENTS + skipped)
            for segment in (s for s in range(5) if s != skipped):
                key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned(turned, 56 - 8 * segment).bitwiseAND(F.lit(255)))
            keys.append(key)
    return F.array(*[k.cast("bigint") for k in keys])


def _within_budget(differing: np.ndarray, most: int) -> np.ndarray:
    """Indices of bit patterns in which every chain from the first segment keeps to its share of ``most``."""
    left = np.arange(len(differing))
    for k in range(1, SEGMENTS + 1):
        budget = k * most // SEGMENTS
        if k == SEGMENTS or (k + 1) * most // SEGMENTS > budget:
            left = left[np.bitwise_count(differing[left] >> np.uint64(64 - 8 * k)) <= budget]
    return left


def _joining_links(most: int):
    """Links that join the rows of one task which share a ``key``; rows with ``left`` unset don't meet each other."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        key, node, left = (table[c].to_numpy() for c in ("key", "node", "left"))
        label = table["label"].to_numpy().copy()
        # The first segment of the chain comes first.
        start = (key >> 35 & 7).astype(np.uint64) * np.uint64(8)
        bits = table["print"].to_numpy().view(np.uint64)
        bits = bits << start | bits >> (-start & np.uint64(63))
        edges = np.flatnonzero(np.diff(key, prepend=key[0] - 1, append=key[-1] + 1))
        sizes = np.diff(edges)
        src, dst = [], []
        rest = np.flatnonzero(np.repeat(sizes <= SHORT_RUN, sizes))
        for step in range(1, SHORT_RUN):
            rest = rest[rest + step < len(key)]
            rest = rest[key[rest] == key[rest + step]]
            near = rest[_within_budget(bits[rest] ^ bits[rest + step], most)]
            src.append(node[near]), dst.append(node[near + step])
        for a, b in zip(edges[:-1][sizes > SHORT_RUN], edges[1:][sizes > SHORT_RUN]):
            names, own, ids = label[a:b], bits[a:b], node[a:b]
            for i in np.flatnonzero(left[a:b]):
                apart = np.flatnonzero(names != names[i])
                if not len(apart):
                    break
                near = apart[_within_budget(own[apart] ^ own[i], most)]
                if len(near):
                    others, at = np.unique(names[near], return_index=True)
                    src.append(np.full(len(others), ids[i])), dst.append(ids[near[at]])
                    names[np.isin(names, others)] = names[i]
        return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst)})
    return run


def close_fingerprints(nodes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``(node, component)`` of all ``nodes`` that have another within ``most_bits`` differing bits, 3 at most.

    ``nodes`` has ``node`` and ``print``, each print once. A component is named by its smallest node.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    compare, links = _joining_links(most_bits), "src bigint, dst bigint"
    entries = nodes.select("node", "print", F.explode(_ring_keys(F.col("print"))).alias("key"))
    crowded = stored(entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED), "crowded")
    hashed = F.xxhash64("print", "key")
    part = F.coalesce(F.pmod(hashed, F.ceil(F.col("n") / CROWDED)), F.lit(0))
    tasks = max(1, nodes.count() * 3 * SEGMENTS // TASK_ROWS)
    found = stored(entries.join(crowded, "key", "left")
                   .select("node", "print", "key", F.col("node").alias("label"), F.lit(True).alias("left"),
                           F.pmod(F.xxhash64("key", part), F.lit(tasks)).alias("task"))
                   .groupBy("task").applyInArrow(compare, links), "links")
    components = connected_components(found)
    if crowded.isEmpty():
        return components

    rows = stored(entries.join(crowded.select("key"), "key").join(components, "node", "left")
                  .select("key", "node", "print", F.coalesce("component", "node").alias("label")), "apart")
    counts = rows.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("most")) \
        .where(F.col("n") > F.col("most.n")).select(
            "key", F.col("most.label").alias("largest"), F.ceil(F.col("n") / CROWDED).alias("all"),
            F.ceil((F.col("n") - F.col("most.n")) / CROWDED).alias("others"))
    met = rows.join(shares, "key").withColumn("hashed", hashed)
    every = met.withColumn("left", F.lit(False)).withColumn("b", F.pmod("hashed", "all")) \
        .withColumn("a", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    others = met.where("label != largest").withColumn("left", F.lit(True)).withColumn("a", F.pmod("hashed", "others")) \
        .withColumn("b", F.explode(F.sequence(F.lit(0), F.col("all") - 1)))
    more = every.unionByName(others).select("key", "node", "print", "label", "left", "a", "b") \
        .groupBy("key", "a", "b").applyInArrow(compare, links)
    return connected_components(found.union(stored(more, "more-links")))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most_bits`` bits, transitively.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id`` (the smallest ``doc_id`` reachable). Texts that are null or
    have no words have the fingerprint zero and are linked like any other. Rows
    with a null ``doc_id`` are linked with nothing and have a null component.
    Rows that share a ``doc_id`` count as one document when linked.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints(shingle_words), "id bigint, print bigint"), "simhash")
    nodes = stored(prints.where("id IS NOT NULL").groupBy("print").agg(F.min("id").alias("node")), "prints")
    groups = nodes.join(close_fingerprints(nodes, most_bits), "node", "left") \
        .select("print", F.coalesce("component", "node").alias("component"))
    return prints.join(groups, "print", "left").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with close fingerprints in the ``documents`` table."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
