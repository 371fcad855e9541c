"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words from its weight. Its documents are
then expected ``target / size of the source`` copies each. Walking through the
source, those expectations are summed up from one random offset, and a document
is taken once for each whole number the sum crosses. The walk goes from short
to long documents, so every range of lengths is sampled at the same rate and
the words taken come close to the target even when a few documents are huge. In
a source of a few dozen documents a single one matters, so of some offsets, the
first of them random, that with the nearest number of words is used.

The running sum needs only a document's position within its source. Positions
are put together from counts per source, length class and hash bucket, so that
no task ever has to hold a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
ROWS_PER_BUCKET = 50_000
SEED = 20
OFFSETS = 64

_SOURCE = ["unnamed", "source"]
_BUCKET = [*_SOURCE, "length_class", "bucket"]
_TARGETS = ["source_size", "target", "whole", "part"]


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order, the null source last, weigh ``weights`` in
    turn and share the sum of all sizes. No target exceeds ``max_copies`` times
    the source's size; the excess goes to the others by weight. Targets are thus
    ``min(weight * level, limit)`` for one level. Taking sources as full in the
    order in which they reach their limits, what is left for the others gives a
    level each time; too few or too many full sources give a lower one.
    """
    place = F.row_number().over(Window.orderBy("unnamed", "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_copies))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "unnamed", "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return limited.withColumn("level", level).withColumn("level", F.max("level").over(everything)) \
        .withColumn("target", F.least(F.col("limit"), F.col("level") * F.col("weight"))) \
        .select(*_SOURCE, "source_size", "target")


def _offsets(classes: DataFrame) -> DataFrame:
    """Each source's targets with the ``offset`` at which the words taken come nearest to them.

    ``classes`` has a row per source and length class, with its documents
    (``n``), their ``words``, the number of ``shorter`` documents and the
    source's targets. Documents of one class are of nearly equal length, so the
    number taken from each tells the words. Whole numbers are compared, which
    makes reruns agree.
    """
    first = F.pmod(F.xxhash64(F.lit(SEED), *_SOURCE), F.lit(1 << 30)) / float(1 << 30)
    trials = classes.withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(OFFSETS - 1)))) \
        .withColumn("offset", F.pmod(first + F.col("trial") / float(OFFSETS), F.lit(1.0)))
    taken = F.floor(F.col("offset") + F.col("part") * (F.col("shorter") + F.col("n"))) \
        - F.floor(F.col("offset") + F.col("part") * F.col("shorter"))
    return trials.groupBy(*_SOURCE, *_TARGETS, "trial", "offset").agg(
        F.abs(F.sum(F.floor(taken * F.col("words") / F.col("n"))) - F.floor(F.col("part") * F.col("source_size"))).alias("miss")) \
        .groupBy(*_SOURCE, *_TARGETS).agg(F.min_by("offset", F.struct("miss", "trial")).alias("offset"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document: ``doc`` (the input row), ``size``, ``source_size``, ``target``, ``copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sizes are words; a null
    text has none. A null source is a source of its own. Repeated rows are
    documents of their own. Where a source has no words at all, its documents
    are taken once. The same rows give the same mix on every run.
    """
    n = docs.count()
    buckets = max(1, -(-n // ROWS_PER_BUCKET))
    hashed = F.xxhash64("doc_id", "text")
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("source").isNull().alias("unnamed"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        word_count("text").alias("size"), hashed.alias("hashed"),
    ).withColumn("length_class", F.floor(F.log2(F.col("size") + 1) * 8)) \
        .withColumn("bucket", F.pmod("hashed", F.lit(buckets)))

    counts = stored(rows.groupBy(*_BUCKET).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "buckets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    targets = source_targets(counts.groupBy(*_SOURCE).agg(F.sum("words").alias("source_size")), weights, max_copies) \
        .withColumn("whole", F.floor(rate)).withColumn("part", rate - F.col("whole"))
    earlier = (Window.unboundedPreceding, -1)
    classes = counts.groupBy(*_SOURCE, "length_class").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).withColumn(
        "shorter", F.coalesce(F.sum("n").over(Window.partitionBy(*_SOURCE).orderBy("length_class").rowsBetween(*earlier)), F.lit(0)))
    targets = stored(_offsets(classes.join(targets, _SOURCE)), "targets")
    starts = counts.withColumn("within", F.sum("n").over(
        Window.partitionBy(*_SOURCE, "length_class").orderBy("bucket").rowsBetween(*earlier))) \
        .join(classes.drop("n", "words"), [*_SOURCE, "length_class"]).join(targets, _SOURCE) \
        .select(*_BUCKET, "source_size", "target", "whole", "part", "offset",
                (F.coalesce("within", F.lit(0)) + F.col("shorter")).alias("start"))

    order = Window.partitionBy(*_BUCKET).orderBy("hashed", "size")
    placed = rows.withColumn("place", F.row_number().over(order)).join(starts, _BUCKET)
    last = F.col("start") + F.col("place")
    crossed = F.least(F.floor(F.col("offset") + F.col("part") * last) - F.floor(F.col("offset") + F.col("part") * (last - 1)), F.lit(1))
    return placed.select("doc", "size", "source_size", "target", (F.col("whole") + crossed).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as it is taken."""
    taken = mix_sources(docs, weights, max_copies).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document of the ``documents`` table, next to its source's target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))
