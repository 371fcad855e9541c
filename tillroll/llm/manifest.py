"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The leaves of a source stand in the order of ``doc_id``. Three neighbours hash
to one parent until one digest is left, the source's root; the roots of all
sources, in their order, hash to the dataset's root in the same way.

Leaves are numbered across tasks and cut into aligned blocks of 729. A block
keeps each of its levels as one string of hex digests, so parents are hashes of
fixed-width substrings, and the siblings that prove a node are the substrings
beside it. The blocks' roots are the leaves of the next, 729 times smaller
round, until every source is one block. On the way back each block receives the
siblings above it once, for all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

WIDTH = 64
ARITY = 3
POWERS = [ARITY ** k for k in range(6)]
BLOCK = ARITY ** len(POWERS)


def document_digest(*values: Column) -> Column:
    """SHA-256 of values that can't run into each other: ``-`` for null, else byte count, ``:`` and value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree`` (a number for each value of ``group``, in their order), ``position`` and ``nodes``.

    Tasks sort neighbouring ranges of rows. Only the number of rows that each
    task has of each group is summed up to tell where its first one stands.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("at", F.monotonically_increasing_id())
                    .withColumn("task", F.shiftright("at", 33)), "numbered")
    whole = Window.partitionBy("name")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy(F.col(group).alias("name"), F.col("task").alias("part")) \
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("name", "part", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("shift"),
                F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("nodes"))
    return placed.join(tasks, (F.col("task") == F.col("part")) & F.col(group).eqNullSafe(F.col("name"))) \
        .withColumn("position", F.col("at") - F.col("shift")).drop("at", "task", "part", "name", "shift")


def _parents(level: Column) -> Column:
    """The level above: the hash of every three digests, the last of which may be fewer."""
    run = ARITY * WIDTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(run)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of ``nodes`` (``tree``, ``position``, ``nodes``, ``digest``, ``item``) with all their levels."""
    steps = F.filter(F.array(*map(F.lit, POWERS)), lambda power: power < F.col("nodes"))
    return nodes.groupBy("tree", F.expr(f"position div {BLOCK}").alias("block")).agg(
        F.first("nodes").alias("nodes"), F.sort_array(F.collect_list(F.struct("position", "digest", "item"))).alias("rows"),
    ).select(
        "tree", "block", F.ceil(F.col("nodes") / BLOCK).alias("blocks"), F.col("rows.item").alias("items"), steps.alias("steps"),
        F.aggregate(steps, F.array(F.array_join("rows.digest", "").cast("binary")),
                    lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))).alias("levels"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of all rounds, leaves first; in the last round every tree is one block."""
    rounds = []
    while True:
        blocks = stored(_blocks(nodes), "blocks")
        rounds.append(blocks)
        if blocks.where("blocks > 1").isEmpty():
            return rounds
        nodes = blocks.select("tree", F.col("block").alias("position"), F.col("blocks").alias("nodes"),
                              _root(), F.lit(0).alias("item"))


def _root() -> Column:
    return F.element_at("levels", -1).cast("string").alias("digest")


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves with the siblings on their way up: those in ``above`` for their tree come last.

    ``above`` has ``tree``, ``position`` (0), ``path`` and columns to hand down.
    """
    kept = [c for c in above.columns if c not in ("tree", "position", "path")]

    def siblings(node: Column, level: Column) -> Column:
        place = node % ARITY
        return F.struct(
            F.substring(level, (node - place) * WIDTH + 1, place * WIDTH).alias("left"),
            F.substring(level, (node + 1) * WIDTH + 1, (ARITY - 1 - place) * WIDTH).alias("right"))

    for blocks in reversed(rounds):
        leaf = F.transform("items", lambda item, i: F.struct(
            (F.col("block") * BLOCK + i).alias("position"), item.alias("item"),
            F.substring(F.col("levels")[0], i * WIDTH + 1, F.lit(WIDTH)).cast("string").alias("digest"),
            F.transform("steps", lambda power, k: siblings(F.floor(i / power).cast("int"), F.col("levels")[k])).alias("own")))
        above = blocks.join(above.withColumnRenamed("position", "block"), ["tree", "block"]) \
            .select("tree", "path", *kept, F.inline(leaf)) \
            .withColumn("path", F.concat("own", "path")).drop("own")
        if blocks is not rounds[0]:
            above = above.drop("item", "digest")
    return above


def merkle_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest of ``docs``, and whether the texts a reader ``received`` belong to it.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``,
    all of which count; other columns are ignored. ``received`` gives the text
    to verify for each row, by default the text itself. Returns one row per
    input row: ``doc_id``, ``leaf``, ``subroot`` (of the source), ``root``,
    ``path`` (the siblings ``left`` and ``right`` of each level up to the root),
    ``folded_root`` (the root that follows from the received text and the path)
    and ``verified`` (whether that is ``root``).

    Null is a value of its own in every column and comes first in the order.
    Rows that share a ``doc_id`` stand in the order of their leaves. An empty
    table has no rows and no root.
    """
    def digest(text: Column) -> Column:
        return document_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    text = F.col("text")
    other = F.lit(None).cast("string") if received is None else F.when(~received.eqNullSafe(text), digest(received))
    leaves = stored(docs.select("doc_id", "source", digest(text).alias("digest"), other.alias("other")), "leaves")
    rounds = _climb(_numbered(leaves, "source", ["doc_id", "digest"]).withColumn("item", F.struct("doc_id", "other")))

    subroots = rounds[-1].select("tree", _root(), F.lit(0).alias("all"))
    top = _climb(_numbered(subroots.withColumnRenamed("tree", "own_tree"), "all", ["own_tree"])
                 .withColumn("item", F.col("own_tree")))
    nothing = F.array().cast("array<struct<left:binary,right:binary>>")
    sources = _descend(top, top[-1].select("tree", F.col("block").alias("position"), nothing.alias("path"),
                                           _root().alias("root")))
    proven = _descend(rounds, sources.select(F.col("item").alias("tree"), F.lit(0).cast("bigint").alias("position"), "path",
                                             F.col("digest").alias("subroot"), "root"))
    folded = F.aggregate("path", F.coalesce("item.other", "digest"), lambda node, beside: F.sha2(
        F.concat(beside["left"], node.cast("binary"), beside["right"]), 256))
    return proven.select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path",
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def path_digest() -> Column:
    """SHA-256 of all siblings in ``path``, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"]).cast("string")), ""), 256)
