"""Removal of passages that occur more than once anywhere in a corpus.

A byte is removed if it lies in a window of ``WINDOW`` bytes that also starts
elsewhere, in the same text or another. Comparing all windows with each other
is out of reach, so windows are first dealt to groups in which equal ones must
meet. Each window belongs to its smallest hash of ``SEED_BYTES`` bytes, and
neighbouring windows with the same one form a segment. Segments are then judged
by what they share:

- A hash that occurs once belongs to text that repeats nothing.
- Segments that are equal as a whole repeat with all their windows. Copied
  documents and common passages are settled here, by counting.
- Different segments with the same hash, mostly around the ends of a copied
  passage, may have windows in common. Only their bytes are read, and the
  Burrows-Wheeler transforms of shards of them are merged to find those windows.
- Where more than ``CROWDED_SEGMENTS`` different segments share a hash, a merge
  would outgrow its task. Their windows are settled one by one instead, by
  counting hashes of all their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shard_merge import repeated_windows
from tillroll.llm.storage import stored
from tillroll.llm.textbytes import SubstringHashes, pieces

WINDOW = 200
SEED_BYTES = 40
MERGE_BYTES = 500_000
CROWDED_SEGMENTS = 20_000

_PLACE_BITS = 28
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut the windows of several texts into segments: text, start, number of windows, smallest hash, hash of all bytes.

    Of equal smallest hashes the first counts, so equal windows have theirs at the same place.
    """
    seeds_per_window = WINDOW - SEED_BYTES + 1
    if len(data) < WINDOW:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = SubstringHashes(data)
    seeds = hashes.of_length(SEED_BYTES)
    least = seeds & ~_PLACE | np.arange(len(seeds), dtype=np.uint64) & _PLACE
    width = 1
    while 2 * width <= seeds_per_window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (seeds_per_window - width)], least[seeds_per_window - width:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = offsets[text + 1] - np.arange(len(least)) >= WINDOW
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    after = np.append(first[1:], len(least))
    first, after = first[inside[first]], after[inside[first]]
    at = (least[first] & _PLACE).astype(np.int64)
    # Places wrap around in very long texts; a seed lies within its window.
    at = first + ((at - first) & int(_PLACE))
    return (text[first], first - offsets[text[first]], after - first, seeds[at],
            hashes.of(first, after + WINDOW - 1))


_SEGMENT = "seed bigint, content bigint, row bigint, start int, windows int"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for first_row, _, data, offsets in pieces(batch.column(1)):
            text, start, windows, seed, content = segments(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed.view(np.int64)), pa.array(content.view(np.int64)), pa.array(rows[first_row + text]),
                 pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                ["seed", "content", "row", "start", "windows"])


_CUT = "seed bigint, row bigint, start int, windows int, bytes binary"


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        doc = batch.column(1)
        columns = batch.column(0), doc.field(doc.type.get_field_index("text")), batch.column(2)
        out: list[list] = [[], [], [], [], []]
        for row, text, wanted in zip(columns[0].to_pylist(), columns[1].cast(pa.binary()), columns[2]):
            text = text.as_py() or b""
            for part in wanted.as_py():
                seed, start, windows = part["seed"], part["start"], part["windows"]
                for column, v in zip(out, (seed, row, start, windows, text[start:start + windows + WINDOW - 1])):
                    column.append(v)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int32()),
             pa.array(out[3], pa.int32()), pa.array(out[4], pa.binary())], ["seed", "row", "start", "windows", "bytes"])


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of some segments with a hash of all its bytes."""
    for batch in _cut_segments(batches):
        for first_row, end_row, data, offsets in pieces(batch.column(4)):
            count = batch.column(3).to_numpy()[first_row:end_row]
            segment = np.repeat(np.arange(len(count)), count)
            within = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
            at = offsets[segment] + within
            seed, row, start = (batch.column(i).to_numpy()[first_row + segment] for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed), pa.array(SubstringHashes(data).of(at, at + WINDOW).view(np.int64)), pa.array(row),
                 pa.array((start + within).astype(np.int32))], ["seed", "window", "row", "start"])


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Runs of consecutive numbers as ``(first, length)``."""
    if len(values) == 0:
        return []
    breaks = np.flatnonzero(np.diff(values) != 1) + 1
    return [(int(r[0]), len(r)) for r in np.split(values, breaks)]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among segments that arrive ordered by ``seed``; a group is never divided."""
    def settle(held: list[tuple]) -> pa.RecordBatch:
        found = [(row, start + first, n) for (_, row, start, _), windows in zip(
            (h[:4] for h in held), repeated_windows([h[4] for h in held], WINDOW)) for first, n in _runs(windows)]
        rows, starts, counts = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), pa.array(starts, pa.int32()), pa.array(counts, pa.int32())],
            ["row", "start", "windows"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for one in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= MERGE_BYTES and one[0] != held[-1][0]:
                yield settle(held)
                held, size = [], 0
            held.append(one)
            size += len(one[4])
    if held:
        yield settle(held)


def removed_spans(n_bytes: int, covered: list[dict]) -> list[tuple[int, int]]:
    """The maximal runs of bytes, as ``(first, end)``, below runs of repeated windows."""
    spans: list[list[int]] = []
    for start, windows in sorted((c["start"], c["windows"]) for c in covered):
        end = min(n_bytes, start + windows + WINDOW - 1)
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [(a, b) for a, b in spans]


def mark_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the parts of its text that repeat.

    ``docs`` needs ``doc_id`` and ``text``, a string. Returns the row as ``doc``
    and ``covered``: runs of repeated windows as ``start`` (in bytes) and
    ``windows``, in no order, or null. A null text repeats nothing. Repeated rows
    repeat each other like any two documents. Matches end with the text.
    """
    # Equal documents share this key. They have equal parts removed, so either's findings serve both.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc"))
    every = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(_segments, _SEGMENT)
    shared = every.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b")) \
        .where("n > 1").select("seed", (F.col("a") != F.col("b")).alias("mixed"))
    alike = stored(every.join(shared, "seed").select(
        F.when(F.col("mixed"), F.col("seed")).alias("seed"), F.when(F.col("mixed"), F.col("content")).alias("content"),
        "row", "start", "windows"), "segments")

    mixed = alike.where("seed IS NOT NULL")
    contents = mixed.groupBy("seed", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start")).alias("shown"))
    groups = contents.groupBy("seed").agg((F.count(F.lit(1)) > CROWDED_SEGMENTS).alias("crowded"))
    judged = stored(mixed.join(contents.join(groups, "seed"), ["seed", "content"]), "mixed")
    # One of several equal segments stands for all of them when other segments are compared.
    shown = judged.where(F.struct("row", "start") == F.col("shown"))

    def wanted(segments_: DataFrame) -> DataFrame:
        return texts.join(segments_.groupBy("row").agg(
            F.collect_set(F.struct("seed", "start", "windows")).alias("wanted")), "row")

    found = wanted(shown.where("NOT crowded")).mapInArrow(_cut_segments, _CUT) \
        .repartition("seed").sortWithinPartitions("seed").mapInArrow(_merged, "row bigint, start int, windows int")
    crowded = shown.where("crowded")
    if not crowded.isEmpty():
        single = stored(wanted(crowded).mapInArrow(
            _window_hashes, "seed bigint, window bigint, row bigint, start int"), "windows")
        again = single.groupBy("seed", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        found = found.union(single.join(again, ["seed", "window"], "left_semi").select("row", "start", F.lit(1)))

    whole = alike.where("seed IS NULL").select("row", "start", "windows") \
        .union(judged.where("n > 1").select("row", "start", "windows"))
    covered = whole.union(found).groupBy("row").agg(F.collect_set(F.struct("start", "windows")).alias("covered"))
    return texts.join(covered, "row", "left").select("doc", "covered")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, digests = [], [], [], []
        ids, texts = batch.column(0).flatten()
        for text, covered in zip(texts.cast(pa.binary()), batch.column(1)):
            text = text.as_py() or b""
            spans = removed_spans(len(text), covered.as_py() or [])
            digest, at = hashlib.sha256(), 0
            for first, end in spans:
                digest.update(text[at:first])
                at = end
            digest.update(text[at:])
            sizes.append(len(text)), removed.append(sum(b - a for a, b in spans)), runs.append(len(spans))
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(digests, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _without(text: str | None, covered: list[dict] | None) -> str | None:
    """``text`` without its repeated spans; a character goes only if all of its bytes do."""
    if not text or not covered:
        return text
    data, kept, at = text.encode(), [], 0
    for first, end in removed_spans(len(data), covered):
        while first < end and data[first] & 0xC0 == 0x80:
            first += 1
        while first < end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        kept.append(data[at:first])
        at = end
    return b"".join([*kept, data[at:]]).decode()


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [field.name for field in batch.column(0).type]
        columns = dict(zip(names, batch.column(0).flatten()))
        texts = zip(columns["text"].to_pylist(), batch.column(1).to_pylist())
        columns["text"] = pa.array([_without(t, c) for t, c in texts], pa.string())
        yield pa.RecordBatch.from_arrays(list(columns.values()), names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all repeated passages cut out of ``text``; every row stays, if need be with an empty text."""
    return mark_repeats(docs).mapInArrow(_cleaned, docs.schema)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the remaining bytes."""
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return mark_repeats(plain).mapInArrow(
        _digests, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages does to each text of the ``documents`` table."""
    return repeat_digests(spark.read.parquet(f"{folder}/documents.parquet"))
