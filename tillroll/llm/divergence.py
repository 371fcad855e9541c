"""How far the sources of a language differ in their words, and by which words.

Counts move between tasks under fixed-width digests of the terms. A task writes
each text once for a language, beside the number under which its counts refer
to it. The smallest and largest text of a digest tell whether different terms
meet in it; only the counts of such terms are joined with texts, to be counted
apart. Other texts reach the result only for the terms that it lists.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
HELD_TERMS = 3_000_000
BATCH_ROWS = 100_000
CHUNK_TERMS = 4096
BLOCK_SOURCES = 512

# ASCII letters in lower case; all other ASCII characters separate terms, and bytes of other characters stay.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, lower-cased, and of characters outside ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ``keys`` in order, each with the sum of its ``values``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


COUNTS = "lang string, source string, digest bigint, place bigint, term string, uses bigint, documents bigint"


def _count_terms(digest_bits: int, most_held: int):
    """Counts of one task's terms: by source without their texts, and by language, with null as ``source``, with them.

    ``place`` numbers the terms across tasks. Each source has one row without a place as well.
    """
    def columns(names: list[tuple], group: np.ndarray, digest, place, term, uses, documents) -> Iterator[pa.RecordBatch]:
        langs, sources = (pa.array([n[i] for n in names], pa.string()) for i in (0, 1))
        batch = pa.RecordBatch.from_arrays(
            [langs.take(pa.array(group)), sources.take(pa.array(group)), digest, place, term, pa.array(uses), pa.array(documents)],
            ["lang", "source", "digest", "place", "term", "uses", "documents"])
        for at in range(0, len(group), BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)

    def counted(groups: dict, number: dict, held: list, start: int) -> Iterator[pa.RecordBatch]:
        names, langs = list(groups), sorted({lang for lang, _ in groups})
        none = np.zeros(len(names), dtype=np.int64)
        nulls = pa.nulls(len(names), pa.int64())
        yield from columns(names, np.arange(len(names)), nulls, nulls, pa.nulls(len(names), pa.string()), none, none)
        if not held:
            return
        digests = np.array([xxhash.xxh3_64_intdigest(t) >> (64 - digest_bits) for t in number], dtype=np.uint64).view(np.int64)
        keys, uses = (np.concatenate(part) for part in zip(*held))
        keys, uses, documents = _sums(keys, uses, np.ones(len(keys), dtype=np.int64))
        group, term = keys >> 32, keys & 0xFFFFFFFF
        yield from columns(names, group, pa.array(digests[term]), pa.array(start + term), pa.nulls(len(keys), pa.string()), uses, documents)
        lang = np.searchsorted(langs, [lang for lang, _ in names])[group]
        keys, uses, documents = _sums(lang << 32 | term, uses, documents)
        lang, term = keys >> 32, keys & 0xFFFFFFFF
        texts = pa.array([t.decode() for t in number]).take(pa.array(term))
        yield from columns([(lang, None) for lang in langs], lang, pa.array(digests[term]), pa.array(start + term), texts, uses, documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = TaskContext.get().partitionId() << 40

        def anew() -> tuple[defaultdict, defaultdict, list]:
            # A new key gets the next number.
            groups, number = defaultdict(), defaultdict()
            groups.default_factory, number.default_factory = groups.__len__, number.__len__
            return groups, number, []

        (groups, number, held), size = anew(), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                group, words = groups[lang or "", source or ""], terms(text)
                if words:
                    numbers = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
                    distinct, uses = np.unique(numbers, return_counts=True)
                    held.append((group << 32 | distinct, uses))
                    size += len(distinct)
                if size > most_held:
                    yield from counted(groups, number, held, start)
                    start += len(number)
                    (groups, number, held), size = anew(), 0
        yield from counted(groups, number, held, start)
    return run


def _colliding(named: DataFrame, kept: DataFrame) -> DataFrame | None:
    """``(lang, digest, place, part)`` of different terms that share a digest, numbered by ``part``; None without any.

    Only digests in ``kept`` matter, as terms that share a digest have at least the documents of each.
    """
    texts = named.join(kept, ["lang", "digest"], "left_semi")
    shared = stored(texts.groupBy("lang", "digest").agg(F.min("term").alias("least"), F.max("term").alias("most"))
                    .where("least != most").select("lang", "digest"), "shared")
    if shared.isEmpty():
        return None
    texts = texts.join(shared, ["lang", "digest"], "left_semi")
    parts = texts.select("lang", "digest", "term").distinct() \
        .withColumn("part", F.row_number().over(Window.partitionBy("lang", "digest").orderBy("term")))
    return stored(texts.join(parts, ["lang", "digest", "term"]).select("lang", "digest", "place", "part"), "parts")


def _share(count: Column, total: Column, kept: Column) -> Column:
    """``1 + floor(SCALE * (count + 5) / (total + 5 * kept))``, exact at any size."""
    wide = "decimal(19,0)"
    above, below = (count + 5).cast(wide) * F.lit(SCALE).cast("decimal(10,0)"), (total + 5 * kept).cast(wide)
    return F.lit(1) + F.call_function("div", above, below)


def _distances(table: pa.Table) -> pa.Table:
    """Summed differences of each two sources over the terms of one chunk; first sources have ``side`` 0, second ones 1."""
    table = table.combine_chunks()
    source, side, share = (table[c].to_numpy() for c in ("source_id", "side", "share"))
    own = table["digest"].is_null().to_numpy()
    names = table.select(["digest", "part"]).filter(pa.array(~own))
    pairs = np.stack([names["digest"].to_numpy(), names["part"].to_numpy().astype(np.int64)]) if len(names) else np.zeros((2, 0), np.int64)
    distinct, column = np.unique(pairs, axis=1, return_inverse=True)
    sides = []
    for k in (0, 1):
        ids = source[own & (side == k)]
        order = np.argsort(ids)
        # A source that lacks a term has the share of a term it never uses.
        matrix = np.repeat(share[own & (side == k)][order, None], distinct.shape[1], axis=1)
        here = side[~own] == k
        matrix[np.searchsorted(ids[order], source[~own][here]), column.reshape(-1)[here]] = share[~own][here]
        sides.append((ids[order], matrix))
    (first, a), (second, b) = sides
    out = [(first[i], second[later], np.abs(b[later] - a[i]).sum(axis=1))
           for i in range(len(first)) if len(later := np.flatnonzero(second > first[i]))]
    one, other, value = (np.concatenate(x) for x in zip(*((np.full(len(s), f), s, v) for f, s, v in out))) if out else [np.zeros(0, np.int64)] * 3
    return pa.table({"a": one, "b": other, "value": value, "terms": np.full(len(one), distinct.shape[1])})


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(a, b, value)`` for each two sources of a language, ``a`` before ``b``.

    Each task compares two blocks of sources over one chunk of terms. What
    none of a task's sources uses is added at the end.
    """
    def dealt(rows: DataFrame) -> DataFrame:
        blocks, own = F.ceil(F.col("sources") / BLOCK_SOURCES).cast("int"), F.floor(F.col("place") / BLOCK_SOURCES).cast("int")
        sides = F.concat(
            F.transform(F.sequence(own, blocks - 1), lambda b: F.struct(F.lit(0).alias("side"), own.alias("one"), b.alias("other"))),
            F.transform(F.sequence(F.lit(0), own), lambda a: F.struct(F.lit(1).alias("side"), a.alias("one"), own.alias("other"))))
        return rows.select("lang", "chunk", "source_id", "digest", "part", "share", F.inline(sides))

    chunks = F.ceil(F.col("kept") / CHUNK_TERMS)
    used = shares.withColumn("chunk", F.pmod(F.xxhash64("digest", "part"), F.greatest(chunks, F.lit(1))))
    unused = groups.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(chunks, F.lit(1)) - 1))) \
        .select("*", F.lit(None).cast("bigint").alias("digest"), F.lit(None).cast("int").alias("part"), F.col("unused").alias("share"))
    ends = groups.select("source_id", "unused", "kept")
    return dealt(used).unionByName(dealt(unused)).groupBy("lang", "chunk", "one", "other") \
        .applyInArrow(_distances, "a bigint, b bigint, value bigint, terms bigint") \
        .groupBy("a", "b").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms")) \
        .join(ends.toDF("a", "unused_a", "kept"), "a").join(ends.toDF("b", "unused_b", "_"), "b") \
        .select("a", "b", (F.col("value") + (F.col("kept") - F.col("terms")) * F.abs(F.col("unused_a") - F.col("unused_b"))).alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      digest_bits: int = 64) -> DataFrame:
    """Compare the word frequencies of all sources of each language.

    ``docs`` needs ``text``, ``lang`` and ``source``, in which null counts as
    empty; other columns are ignored. A language keeps the terms that at least
    ``least_documents`` of its documents have. A share is a term's part of all
    kept terms in a source or language, in billionths, with 5 added to each
    count. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - ``pair``: for each other source of the language, the summed differences of all shares, largest first;
    - ``term``: the ``top_terms`` terms whose share in the source exceeds that in the language most.

    Ties go to the smaller item. Repeated rows count each time. A source without
    kept terms has pairs but no terms. An empty table has no rows. Terms meet
    under digests of ``digest_bits`` bits; the result is the same for any number.
    """
    columns = [F.col(c).cast("string").alias(c) for c in ("lang", "source", "text")]
    counts = stored(docs.select(*columns).mapInArrow(_count_terms(digest_bits, HELD_TERMS), COUNTS), "terms")
    own = counts.where("source IS NOT NULL AND place IS NULL").select("lang", "source").distinct()
    found = counts.where("source IS NOT NULL AND place IS NOT NULL").select("lang", "source", "digest", "place", "uses")
    named = counts.where("source IS NULL").drop("source")

    def frequent(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy("lang", *key).agg(F.sum("documents").alias("documents"), F.sum("uses").alias("lang_uses")) \
            .where(F.col("documents") >= least_documents).drop("documents")

    vocabulary = stored(frequent(named, "digest"), "frequent")
    parts = _colliding(named, vocabulary)
    if parts is None:
        found, named, vocabulary = (rows.withColumn("part", F.lit(0)) for rows in (found, named, vocabulary))
    else:
        found, named = (rows.join(parts, ["lang", "digest", "place"], "left").withColumn("part", F.coalesce("part", F.lit(0)))
                        for rows in (found, named))
        vocabulary = stored(frequent(named, "digest", "part"), "vocabulary")
    uses = stored(found.groupBy("lang", "source", "digest", "part").agg(F.sum("uses").alias("uses"))
                  .join(vocabulary, ["lang", "digest", "part"]), "uses")

    langs = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_uses").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    zero = F.lit(0).cast("bigint")
    by_lang = Window.partitionBy("lang")
    groups = stored(own.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "kept", "lang_total")],
        (F.row_number().over(by_lang.orderBy("source")) - 1).alias("place"), F.count(F.lit(1)).over(by_lang).alias("sources"))
        .withColumn("source_id", F.monotonically_increasing_id())
        .withColumn("unused", F.when(F.col("kept") > 0, _share(zero, F.col("total"), F.col("kept"))).otherwise(zero)), "groups")
    shares = stored(uses.join(groups, ["lang", "source"])
                    .withColumn("share", _share(F.col("uses"), F.col("total"), F.col("kept")))
                    .withColumn("above", F.col("share") - _share(F.col("lang_uses"), F.col("lang_total"), F.col("kept"))), "shares")

    names = groups.select("source_id", "lang", "source")
    pairs = stored(_pairs(shares, groups), "pairs")
    both = pairs.union(pairs.select("b", "a", "value")).toDF("source_id", "other_id", "value") \
        .join(names, "source_id").join(names.select(F.col("source_id").alias("other_id"), F.col("source").alias("item")), "other_id") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    # Terms that tie with the last one are named as well, since the names decide between them.
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("above"))
    leading = stored(shares.where("above > 0").select("lang", "source", "digest", "part", "above")
                     .withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= top_terms), "leading")
    wanted = leading.select("lang", "digest", "part").distinct()
    texts = named.join(wanted, ["lang", "digest", "part"], "left_semi") \
        .groupBy("lang", "digest", "part").agg(F.min("term").alias("item"))
    listed = leading.join(texts, ["lang", "digest", "part"]) \
        .select("lang", "source", F.lit("term").alias("part"), "item", F.col("above").alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return both.unionByName(listed).withColumn("rank", F.row_number().over(order)) \
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources in the ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
