"""Document fingerprints from Lempel-Ziv phrases.

A compressor of the Lempel-Ziv family reads a text as phrases, each the longest
one known so far plus one byte. Texts that compress well together share many
phrases. A fingerprint is a minimum-hash signature of the set of phrases, so
the share of equal places in two fingerprints estimates how alike the texts
are to a compressor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.textbytes import SubstringHashes, mix

PLACES = 128
_PLACE_BITS = 7
# For every empty place, the order in which other places are asked for their value.
_DONORS = np.stack([np.random.default_rng(i).permutation(PLACES) for i in range(PLACES)])


def parse_phrases(text: bytes, known: set[bytes], start: int, stop: int) -> tuple[list[int], int]:
    """Read phrases from ``text[start:stop]`` and add them to ``known``.

    Returns where each complete phrase ends, and where the unfinished last one starts.
    """
    ends = []
    for end in range(start + 1, stop + 1):
        phrase = text[start:end]
        if phrase not in known:
            known.add(phrase)
            ends.append(end)
            start = end
    return ends, start


def phrase_ends(text: bytes) -> list[int]:
    """Where each Lempel-Ziv phrase of ``text`` ends; the last one may repeat a known phrase."""
    ends, rest = parse_phrases(text, set(), 0, len(text))
    return ends + [len(text)] * (rest < len(text))


def phrase_ends_of_both(text: bytes, edited: bytes, common: int) -> tuple[list[int], list[int]]:
    """``phrase_ends`` of two texts that begin with the same ``common`` bytes, which are read once."""
    known: set[bytes] = set()
    ends, rest = parse_phrases(text, known, 0, common)
    both = []
    for whole, phrases in ((edited, set(known)), (text, known)):
        more, last = parse_phrases(whole, phrases, rest, len(whole))
        both.append(ends + more + [len(whole)] * (last < len(whole)))
    return both[1], both[0]


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in each of ``PLACES`` parts of the hash space, 16 bits each.

    A place without any hash takes the value of the first place in its own
    fixed order that has one. All places of an empty set are 0.
    """
    if len(hashes) == 0:
        return np.zeros(PLACES, dtype=np.uint16)
    hashes = np.sort(hashes)
    place = (hashes >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)
    first = np.concatenate(([True], place[1:] != place[:-1]))
    values = np.zeros(PLACES, dtype=np.uint64)
    filled = np.zeros(PLACES, dtype=bool)
    values[place[first]] = hashes[first]
    filled[place[first]] = True
    if not filled.all():
        empty = np.flatnonzero(~filled)
        values[empty] = values[_DONORS[empty, filled[_DONORS[empty]].argmax(axis=1)]]
    return (mix(values) >> np.uint64(48)).astype(np.uint16)


def signatures(texts: list[bytes], ends: list[list[int]]) -> list[np.ndarray]:
    """The signatures of several texts, given where their phrases end."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).tolist()
    highs = [np.array(e, dtype=np.int64) + at for e, at in zip(ends, offsets)]
    lows = [np.concatenate(([at], h[:-1])) if len(h) else h for h, at in zip(highs, offsets)]
    counts = np.cumsum([len(h) for h in highs])[:-1]
    hashes = SubstringHashes(data).of(np.concatenate(lows).astype(np.int64), np.concatenate(highs).astype(np.int64))
    return [signature(h) for h in np.split(hashes, counts)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal places of two signatures."""
    return float((a == b).mean())


def edited_text(text: str, following: str) -> tuple[str, int]:
    """``text`` with its last half replaced by as much of ``following``, and the characters that stay."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half], len(text) - half


def _describe(rows: list[tuple[int | None, str]], following: str) -> list[tuple]:
    """Result rows for consecutive documents, of which the last is followed by ``following``."""
    texts, plain, edited, plain_ends, edited_ends = [t for _, t in rows], [], [], [], []
    for text, after in zip(texts, [*texts[1:], following]):
        new, stays = edited_text(text, after)
        plain.append(text.encode()), edited.append(new.encode())
        first, second = phrase_ends_of_both(plain[-1], edited[-1], len(text[:stays].encode()))
        plain_ends.append(first), edited_ends.append(second)
    last = following.encode()
    own = signatures([*plain, last], [*plain_ends, phrase_ends(last)])
    other = signatures(edited, edited_ends)
    return [(id_, len(text), hashlib.sha256(edited[i]).hexdigest(), own[i].tobytes().hex(), other[i].tobytes().hex(),
             likeness(own[i], other[i]), likeness(own[i], own[i + 1])) for i, (id_, text) in enumerate(rows)]


_SPARK_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``(block, borrowed, doc_id, text)`` in order; a borrowed row only shows what follows its block."""
    waiting: list[tuple[int | None, str]] = []
    chars, open_block = 0, None
    for batch in batches:
        found = []
        for block, borrowed, id_, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            text = text or ""
            if waiting and block == open_block and (borrowed or chars > 1_000_000):
                found += _describe(waiting, text)
                waiting, chars = [], 0
            if not borrowed:
                open_block = block
                waiting.append((id_, text))
                chars += len(text)
        if found:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_SCHEMA.names, row)) for row in found], schema=_SCHEMA)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited copy and with the next document.

    ``docs`` needs ``doc_id`` and ``text``. Documents follow each other by
    descending ``doc_id``, nulls last; after the last comes the first. The
    edited copy has its last half replaced by the beginning of the next
    document. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (hexadecimal), and ``near_edited``
    and ``near_next``, the likeness of the text's fingerprint to the two others.
    A null text is an empty one; empty texts are alike and unlike all others.
    Rows with the same ``doc_id`` follow each other by a hash of the text.

    Each block of neighbouring ids is processed alone. It borrows the first
    document of the next block, so texts move only once.
    """
    spark = docs.sparkSession
    blocks = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cuts = texts.where("doc_id IS NOT NULL").stat.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 1e-4)
    cuts = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<bigint>")
    above = F.size(F.filter(cuts, lambda c: c >= F.col("doc_id")))
    rows = texts.withColumn("block", F.when(F.col("doc_id").isNull(), F.size(cuts) + 1).otherwise(above))

    heads = rows.groupBy("block").agg(F.max("doc_id").alias("head"))
    following = heads.withColumn("block", F.coalesce(
        F.lag("block").over(Window.orderBy("block")), F.max("block").over(Window.partitionBy())))
    # One row per block, so this side is as small as the number of blocks.
    borrowed = texts.join(F.broadcast(following), F.col("doc_id").eqNullSafe(F.col("head"))) \
        .select("doc_id", "text", "block")
    everything = rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed.withColumn("borrowed", F.lit(True)))
    return everything.withColumn("tie", F.xxhash64("text")).repartition("block") \
        .sortWithinPartitions("block", "borrowed", F.col("doc_id").desc_nulls_last(), "tie") \
        .select("block", "borrowed", "doc_id", "text").mapInArrow(_fingerprints, _SPARK_SCHEMA)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table."""
    return fingerprint_documents(spark.read.parquet(f"{folder}/documents.parquet"))
