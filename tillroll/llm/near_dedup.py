"""Near-duplicate documents by banded MinHash, verified with odd sketches and full shingle sets.

Each document's set of word shingles is summarised by MinHash samples. Bands
of samples put similar documents into common buckets. The samples are also
folded into an odd sketch, a short bitmap in which every sample flips one bit:
the share of bits in which two sketches differ estimates high similarities
closely, so most false candidates go before any text is read again. What
remains is confirmed on the full sets, exactly.

Large groups of copies stay cheap. Documents with equal sets count as one.
In each bucket every member is compared with one hub, not with every other
member, which joins most groups at once. What that leaves apart is compared
without losing a link: documents outside the largest component of a bucket meet
all others of it, in blocks. Sketches alone decide there which components may
belong together, and each such family of components is then compared once, on
full sets. Tasks return no more links than it takes to join their rows.

Pages made from one template crowd the same buckets without being near
duplicates. Where a bucket has too many documents outside its largest component,
its documents meet by their rarest shingles instead. Two sets at the threshold
always share one of those, whatever the order, and pages that have only the
template in common share none.

With 32 bands of 6 samples, a pair at the threshold of 0.8 shares no bucket
with a probability of about 6 in 100,000; more similar pairs are missed less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.textbytes import mix, shingle_sets
from tillroll.operators.graph import connected_components

BANDS = 32
ROWS = 6
SAMPLES = BANDS * ROWS
SKETCH_LONGS = 8
SKETCH_BITS = 64 * SKETCH_LONGS
BLOCK_ROWS = 1000
RARITY_SLOTS = 1 << 20

_rng = np.random.default_rng(11)
_MULTIPLY = (_rng.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_ADD = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_SEATS = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)

_PRINT_SCHEMA = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch array<bigint>"


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 256):
        np.minimum(best, (low[at:at + 256, None] * _MULTIPLY + _ADD).min(axis=0), out=best)
    return best


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """``SKETCH_BITS`` bits, each the parity of the number of samples hashed to it."""
    bit = mix(_SEATS | samples.astype(np.uint64)) % np.uint64(SKETCH_BITS)
    parity = (np.bincount(bit.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(parity).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band; bands don't share buckets."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in samples.reshape(BANDS, ROWS).T.astype(np.uint64):
        key = mix(key * np.uint64(0xD6E8FEB86659FD93) + column)
    return key.view(np.int64)


def _most_differing_bits(similarity: float) -> int:
    """Bits in which sketches of documents at ``similarity`` differ at most, five standard errors included."""
    lowest = max(0.0, similarity - 5 * math.sqrt(similarity * (1 - similarity) / SAMPLES))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - lowest) / SKETCH_BITS)))


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            sizes, first, second, bands, sketches = [], [], [], [], []
            for id_, shingles in zip(ids, shingle_sets(batch.column(1), words)):
                sizes.append(len(shingles))
                if len(shingles) == 0:
                    first.append(id_), second.append(None), bands.append(None), sketches.append(None)
                    continue
                samples = minhash(shingles)
                first.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                bands.append(band_keys(samples))
                sketches.append(odd_sketch(samples))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(bands, longs), pa.array(sketches, longs)],
                ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    return run


def _joining_links(differing: int, percent: int):
    """Links that join the components of one block: rows on the left side are compared with those on the right.

    Rows link if their sketches are close and, where there are shingles, the full sets are as well.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        on_left = table["left"].to_numpy()
        node, label = table["node"].to_numpy(), table["label"].to_numpy().copy()
        bits = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        right = np.flatnonzero(~on_left)
        exact = "shingles" in table.column_names
        if exact:
            sets = table["shingles"].combine_chunks()
            sizes = sets.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            members = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
            marked = np.zeros(len(members) + 1, dtype=bool)
        src, dst = [], []
        for i in np.flatnonzero(on_left):
            near = right[np.bitwise_count(bits[right] ^ bits[i]).sum(axis=1) <= differing]
            near = near[label[near] != label[i]]
            if exact and len(near):
                marked[members[ends[i] - sizes[i]:ends[i]]] = True
                n = sizes[near]
                first = np.concatenate(([0], np.cumsum(n)[:-1]))
                common = np.add.reduceat(
                    marked[members[np.repeat(ends[near] - n - first, n) + np.arange(n.sum())]].astype(np.int64), first)
                marked[members[ends[i] - sizes[i]:ends[i]]] = False
                near = near[100 * common >= percent * (sizes[i] + n - common)]
            others, at = np.unique(label[near], return_index=True)
            if len(others):
                src += [node[i]] * len(others)
                dst += node[near[at]].tolist()
                label[np.isin(label, others)] = label[i]
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
    return run


def _mixed_families(rows: DataFrame) -> DataFrame:
    """Each ``family`` of ``rows`` (``family``, ``node``, ``label``) with several components.

    Has the family's number of ``rows``, its ``largest`` component and how many rows are ``outside`` that.
    """
    return rows.groupBy("family", "label").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("family").agg(F.sum("n").alias("rows"), F.max(F.struct("n", "label")).alias("most")) \
        .where(F.col("rows") > F.col("most.n")) \
        .select("family", "rows", F.col("most.label").alias("largest"), (F.col("rows") - F.col("most.n")).alias("outside"))


def _compared(rows: DataFrame, families: DataFrame, columns: DataFrame,
                              differing: int, percent: int) -> DataFrame:
    """Joining links in each of the ``families`` of ``rows`` (``family``, ``node``, ``label``).

    ``columns`` has what to compare by ``node``. Rows outside a family's largest
    component meet all its rows; two rows of that component never meet.
    """
    blocks = families.select("family", "largest", F.ceil(F.col("rows") / BLOCK_ROWS).alias("all"),
                             F.ceil(F.col("outside") / BLOCK_ROWS).alias("others"))
    met = rows.join(blocks, "family").join(columns, "node").withColumn("hashed", F.xxhash64("node"))
    every = met.withColumn("left", F.lit(False)).withColumn("b", F.pmod("hashed", "all")) \
        .withColumn("a", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    others = met.where("label != largest").withColumn("left", F.lit(True)).withColumn("a", F.pmod("hashed", "others")) \
        .withColumn("b", F.explode(F.sequence(F.lit(0), F.col("all") - 1)))
    return every.unionByName(others).drop("largest", "all", "others", "hashed") \
        .groupBy("family", "a", "b").applyInArrow(_joining_links(differing, percent), "src bigint, dst bigint")


def _rarest(seen: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, labels, kept = batch.column(0).to_numpy(), batch.column(1).to_numpy(), []
            for shingles in batch.column(2):
                values = shingles.values.to_numpy()
                spare = len(values) - -(-percent * len(values) // 100) + 1
                kept.append(values[np.lexsort((values, seen[values % len(seen)]))[:spare]])
            if kept:
                each = [len(k) for k in kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(kept)), pa.array(np.repeat(nodes, each)), pa.array(np.repeat(labels, each))],
                    ["family", "node", "label"])
    return run


def _by_rarest_shingles(rows: DataFrame, percent: int) -> DataFrame:
    """A ``family`` per shingle for the rows (``node``, ``label``, ``shingles``) that have it among their rarest.

    If two sets have a Jaccard similarity of ``percent`` / 100, each lacks at
    most the remaining share of its shingles in the other. So under any common
    order their first shingles, one more than that share, meet. How often
    shingles occur is counted in ``RARITY_SLOTS`` slots; those that share a slot
    only seem more frequent, which costs time but no link.
    """
    counts = rows.select(F.explode("shingles").alias("shingle")) \
        .groupBy(F.pmod("shingle", F.lit(RARITY_SLOTS)).alias("slot")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    seen = np.zeros(RARITY_SLOTS, dtype=np.int64)
    seen[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    return rows.select("node", "label", "shingles").mapInArrow(
        _rarest(seen, percent), "family bigint, node bigint, label bigint")


def _links_between_components(rows: DataFrame, sets: DataFrame, columns: DataFrame,
                              differing: int, percent: int) -> DataFrame:
    """Links between the components (``label``) in each ``family`` of ``rows`` (``family``, ``node``, ``label``).

    Families with few rows outside their largest component compare those with
    all. The rows of the others meet by their rarest shingles in ``sets``.
    """
    mixed = stored(_mixed_families(rows), "mixed")
    links = _compared(rows, mixed.where(F.col("outside") <= BLOCK_ROWS), columns, differing, percent)
    crowded = mixed.where(F.col("outside") > BLOCK_ROWS)
    if not crowded.isEmpty():
        crowd = rows.join(crowded, "family", "left_semi").select("node", "label").distinct().join(sets, "node")
        rare = stored(_by_rarest_shingles(crowd, percent), "rarest")
        links = links.union(_compared(rare, _mixed_families(rare), columns, differing, percent))
    return stored(links, "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100, transitively.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (the smallest ``doc_id`` reachable) and ``kept`` (whether
    the row has that id). Texts that are null or have no words are linked with
    nothing. A text with fewer words than a shingle is one shingle. Rows with a
    null ``doc_id`` are linked with nothing; they have a null component and are
    kept. Rows that share a ``doc_id`` count as one document when linked.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints(shingle_words), _PRINT_SCHEMA), "minhash")
    differing = _most_differing_bits(percent / 100)

    usable = prints.where("id IS NOT NULL AND bands IS NOT NULL")
    owners = usable.groupBy("set_a", "set_b").agg(F.min("id").alias("node"))
    nodes = usable.join(owners, ["set_a", "set_b"]).where("id = node")
    entries = nodes.select("node", F.explode("bands").alias("key"))
    hubs = entries.groupBy("key").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(entries.join(hubs.drop("n"), "key"), "buckets")
    members = shared.select("node").distinct()
    sketches = stored(prints.select(F.col("id").alias("node"), "sketch").where("sketch IS NOT NULL")
                      .join(members, "node", "left_semi"), "sketches")
    sets = stored(texts.join(members.withColumnRenamed("node", "id"), "id", "left_semi")
                  .mapInArrow(_full_sets(shingle_words), "id bigint, shingles array<bigint>"), "shingles")

    starts = shared.where("node != hub").select("node", "hub").distinct() \
        .join(sketches, "node").join(sketches.select(F.col("node").alias("hub"), F.col("sketch").alias("other")), "hub")
    apart = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    common = F.size(F.array_intersect("a", "b"))
    links = stored(
        starts.where(apart <= differing).select("node", "hub")
        .join(sets.select(F.col("id").alias("node"), F.col("shingles").alias("a")), "node")
        .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("b")), "hub")
        .select(F.col("node").alias("src"), F.col("hub").alias("dst"), common.alias("common"),
                (F.size("a") + F.size("b")).alias("sizes"))
        .where(F.lit(100) * F.col("common") >= F.lit(percent) * (F.col("sizes") - F.col("common")))
        .select("src", "dst"), "links")
    components = connected_components(links)

    labels = stored(members.join(components, "node", "left")
                    .select("node", F.coalesce("component", "node").alias("label")), "labels")
    by_node = sets.withColumnRenamed("id", "node")
    loose = _links_between_components(shared.select(F.col("key").alias("family"), "node").join(labels, "node"),
                                      by_node, sketches, differing, percent)
    if not loose.isEmpty():
        named = labels.withColumnRenamed("label", "component")
        families = connected_components(
            loose.join(named.withColumnRenamed("node", "src"), "src").select("dst", F.col("component").alias("src"))
            .join(named.withColumnRenamed("node", "dst"), "dst").select("src", F.col("component").alias("dst")).distinct())
        rows = labels.join(families.select(F.col("node").alias("label"), F.col("component").alias("family")), "label")
        more = _links_between_components(rows, by_node, sketches.join(by_node, "node"), differing, percent)
        components = connected_components(links.union(more))

    found = owners.join(components, "node", "left") \
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, ["set_a", "set_b"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows that share a ``doc_id``, or have none, are compared by their texts like
    any others, and of rows equal in both one is kept.
    """
    # The row stays whole beside the keys, so its own columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"),
                       F.col("text").cast("string").alias("text"))
    text = F.xxhash64("text")
    shared = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min(text).alias("first")) \
        .where("n > 1 OR id IS NULL").drop("n")
    if shared.isEmpty():
        keyed = rows.withColumnRenamed("id", "doc_id")
    else:
        # One text of each id keeps it. The others get keys above all usual ids, so that these are preferred.
        other = F.col("id").isNull() | (F.col("first") != text)
        made = F.shiftrightunsigned(F.xxhash64("id", "text"), 2) + F.lit(1 << 62)
        keyed = rows.join(shared.where("id IS NOT NULL"), "id", "left") \
            .withColumn("doc_id", F.when(other, made).otherwise(F.col("id"))).dropDuplicates(["doc_id"])
    dropped = near_duplicates(keyed, shingle_words, percent).where("NOT kept").select("doc_id")
    return keyed.join(dropped, "doc_id", "left_anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates in the ``documents`` table, by shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
