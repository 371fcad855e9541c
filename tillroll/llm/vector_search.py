"""Approximate nearest neighbours by balanced posting lists.

Vectors are grouped around centroids into posting lists. A vector near a
boundary is stored in the lists of several centroids, so a search that reads
one side of the boundary still finds it. Centroids are few enough to be held in
memory and are searched by walking a graph of neighbouring centroids. A query
reads only the lists whose centroid is not much farther than the nearest one.
How much farther is measured when the index is fitted: as far as it takes to
find nearly all true neighbours within the sample.

Nearness is the inner product. One more coordinate, which gives all vectors the
length of the longest, makes the largest inner product the smallest distance.

Lists are dealt to blocks of bounded size. A list above that size, such as one
around a very common vector, is split over several blocks, and queries that read
it visit all of them. Equal vectors are searched once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

SAMPLE_VECTORS = 20_000
MOST_CENTROIDS = 512
VECTORS_PER_LIST = 50
REPLICAS = 4
BLOCK_VECTORS = 40_000
BLOCK_QUERIES = 20_000
QUERIES_AT_ONCE = 32
SAMPLE_RECALL = 0.97


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


class CentroidIndex:
    """Centroids, the graph that links them, and how far a search has to reach."""

    def __init__(self, sample: np.ndarray, longest: float, centroids: int, neighbours: int, seed: int = 4):
        self.longest = longest
        random = np.random.default_rng(seed)
        points = self.placed(sample)
        self.centroids = self._balanced_means(points, min(centroids, len(points)), random)
        n = len(self.centroids)
        near = np.argsort(_squared_distances(self.centroids, self.centroids), axis=1)[:, 1:17]
        # The step to the next centroid keeps the graph connected; the random ones shorten ways.
        self.links = np.hstack([near, (np.arange(n)[:, None] + 1) % n, random.integers(0, n, (n, 3))])
        self.entries = random.choice(n, min(n, 8), replace=False)
        self.reach, self.usual, self.width = 1.0, 1.0, 1
        self._measure(sample, points, neighbours, random)

    def placed(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that makes all equally long."""
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]]).astype(np.float32)

    def aimed(self, queries: np.ndarray) -> np.ndarray:
        """Queries, scaled to the same length."""
        scaled = queries * (self.longest / np.linalg.norm(queries, axis=1, keepdims=True))
        return np.hstack([scaled, np.zeros((len(queries), 1))]).astype(np.float32)

    @staticmethod
    def _balanced_means(points: np.ndarray, n: int, random: np.random.Generator) -> np.ndarray:
        """K-means in which the smallest clusters move into the largest ones between steps."""
        centroids = points[random.choice(len(points), n, replace=False)].copy()
        for turn in range(10):
            owner = _squared_distances(points, centroids).argmin(axis=1)
            sizes = np.bincount(owner, minlength=n)
            sums = np.zeros_like(centroids)
            np.add.at(sums, owner, points)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
            order = np.argsort(sizes)
            for small, large in zip(order, order[::-1]):
                if turn == 9 or sizes[small] * 4 >= len(points) / n or sizes[large] * n <= 2 * len(points):
                    break
                centroids[small] = points[random.choice(np.flatnonzero(owner == large))]
        return centroids.astype(np.float32)

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of each point and their squared distances, nearest first."""
        found = []
        for at in range(0, len(points), 1000):
            found.append(self._walk(points[at:at + 1000], min(width, len(self.centroids))))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        distance = np.full((len(points), len(self.centroids)), np.inf, dtype=np.float32)
        distance[:, self.entries] = _squared_distances(points, self.centroids[self.entries])
        ahead = distance.copy()
        active = np.arange(len(points))
        while len(active):
            best = ahead[active].argmin(axis=1)
            least = ahead[active, best]
            # A walk ends once all of the nearest centroids found have been visited.
            going = np.isfinite(least) & ((distance[active] < least[:, None]).sum(axis=1) < width)
            active, best = active[going], best[going]
            ahead[active, best] = np.inf
            links = self.links[best]
            rows = np.broadcast_to(active[:, None], links.shape)
            fresh = np.isinf(distance[rows, links])
            rows, links = rows[fresh], links[fresh]
            away = ((points[rows] - self.centroids[links]) ** 2).sum(axis=1)
            distance[rows, links] = away
            ahead[rows, links] = away
        order = np.argsort(distance, axis=1, kind="stable")[:, :width]
        return order, np.take_along_axis(distance, order, axis=1)

    def lists_of(self, points: np.ndarray) -> list[np.ndarray]:
        """The lists that hold each vector: the nearest, and others nearly as near."""
        lists, away = self.nearest(points, REPLICAS)
        return [row[d <= 1.5 * d[0] + 1e-9] for row, d in zip(lists, away)]

    def lists_for(self, points: np.ndarray, sizes: np.ndarray, enough: int) -> list[np.ndarray]:
        """The lists that each query has to read; together they hold ``enough`` vectors, if there are so many."""
        found = []
        for i, (row, d) in enumerate(zip(*self.nearest(points, self.width))):
            lists = row[d <= self.reach * max(d[0], self.usual)]
            if sizes[lists].sum() < enough:
                row = self.nearest(points[i:i + 1], len(self.centroids))[0][0]
                lists = row[:max(len(lists), int(np.searchsorted(np.cumsum(sizes[row]), enough)) + 1)]
            found.append(lists)
        return found

    def _measure(self, sample: np.ndarray, points: np.ndarray, neighbours: int, random: np.random.Generator) -> None:
        chosen = random.choice(len(sample), min(len(sample), 300), replace=False)
        scores = sample[chosen] @ sample.T
        scores[np.arange(len(chosen)), chosen] = -np.inf
        true = np.argsort(-scores, axis=1)[:, :max(1, min(neighbours, len(sample) - 1))]
        away = _squared_distances(self.aimed(sample[chosen]), self.centroids)
        needed = np.full(true.shape, np.inf)
        lists = self.lists_of(points[true.ravel()])
        for k, held in enumerate(lists):
            i, j = divmod(k, true.shape[1])
            needed[i, j] = away[i, held].min()
        nearest = away.min(axis=1, keepdims=True)
        # A query may lie on a centroid; its reach is then that of the usual query.
        self.usual = float(np.median(nearest)) + 1e-9
        nearest = np.maximum(nearest, self.usual)
        self.reach = float(np.quantile(needed / nearest, SAMPLE_RECALL))
        self.width = int((away <= self.reach * nearest).sum(axis=1).max()) + 1


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assign(index: CentroidIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = index.lists_of(index.placed(_matrix(batch.column(1))))
                rows = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(lists), pa.int32()), *(c.take(rows) for c in batch.columns)],
                    ["list", "id", "vector", "copies"])
    return run


def _route(index: CentroidIndex, sizes: np.ndarray, first: np.ndarray, parts: np.ndarray, enough: int):
    """Send each query once to every block that holds a part of one of its lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, blocks, wanted = [], [], []
                for i, lists in enumerate(
                        index.lists_for(index.aimed(_matrix(batch.column(1))), sizes, enough)):
                    by_block: dict[int, list[int]] = {}
                    for one in lists.tolist():
                        for block in range(first[one], first[one] + parts[one]):
                            by_block.setdefault(block, []).append(one)
                    rows += [i] * len(by_block)
                    blocks += by_block
                    wanted += by_block.values()
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks, pa.int64()), *(c.take(at) for c in batch.columns),
                     pa.array(wanted, pa.list_(pa.int32()))], ["block", "query", "vector", "lists"])
    return run


def _list_scores(vectors: np.ndarray, starts: list[int], asked: np.ndarray, wanted: list[list[int]]) -> np.ndarray:
    """The inner products of some queries with the vectors of the lists that each wants; other places hold anything.

    A list is multiplied once with all queries that want it, so its vectors need not be copied for each of them.
    """
    scores = np.empty((len(asked), len(vectors)))
    readers: dict[int, list[int]] = {}
    for i, lists in enumerate(wanted):
        for one in lists:
            readers.setdefault(one, []).append(i)
    for one, who in readers.items():
        held = slice(*starts[one:one + 2])
        scores[who, held] = asked[who] @ vectors[held].T
    return scores


def _search(k: int):
    """The ``k`` nearest rows of one block for each query that visits it."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        query, found = [], []
        if len(vectors) and len(queries):
            held = vectors["list"].to_numpy()
            order, positions = np.argsort(held, kind="stable"), np.arange(len(held))
            held = held[order]
            stored_vectors = _matrix(vectors["vector"].combine_chunks())[order]
            copies = vectors["copies"].to_pylist()
            asked = _matrix(queries["vector"].combine_chunks())
            wanted = queries["lists"].to_pylist()
            starts = np.searchsorted(held, np.arange(MOST_CENTROIDS + 1)).tolist()
            for i, (q, id_, lists) in enumerate(zip(asked, queries["query"].to_pylist(), wanted)):
                if i % QUERIES_AT_ONCE == 0:
                    together = _list_scores(stored_vectors, starts, asked[i:i + QUERIES_AT_ONCE], wanted[i:i + QUERIES_AT_ONCE])
                spans = [slice(*starts[one:one + 2]) for one in lists]
                rows = np.concatenate([positions[s] for s in spans])
                scores = np.concatenate([together[i % QUERIES_AT_ONCE, s] for s in spans])
                if len(rows) > k * REPLICAS:
                    # A vector can be in several of the lists, so the best rows hold k different ones only if taken in excess.
                    rows = rows[np.argpartition(-scores, k * REPLICAS)[:k * REPLICAS]]
                exact = (stored_vectors[rows] * q).sum(axis=1)
                best = {(-s, c) for s, row in zip(exact.tolist(), order[rows].tolist()) for c in copies[row]}
                query.append(id_)
                found.append([{"away": a, "id": c} for a, c in heapq.nsmallest(k, best)])
        return pa.table({"query": pa.array(query, pa.int64()), "found": pa.array(
            found, pa.list_(pa.struct([("away", pa.float64()), ("id", pa.int64())])))})
    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of rows with finite, non-zero vectors of the most common length, each pair once."""
    v = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    v = v.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = v.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return v.where(F.size("vector") == (length["n"] if length else 0)).dropDuplicates(["id", "vector"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, but itself.

    Both hold ``vec_id`` and ``embedding``; ``queries`` are rows of ``vectors``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest
    first, ties by smaller ``vec_id``. Vectors that are null, zero, not finite or
    of an unusual length take no part, nor do rows with a null id. Centroids are
    fitted to about ``SAMPLE_VECTORS`` vectors; all are indexed.
    """
    v = usable_vectors(vectors)
    # Of equal vectors only the smallest ids can be among the k nearest; one more replaces the query itself.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = stored(v.withColumn("n", first).where(F.col("n") <= k + 1)
                      .groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("copies"))
                      .select("id", "vector", "copies"), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    size = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest")).first()
    asked = stored(usable_vectors(queries).withColumnRenamed("id", "query_id"), "queries")
    if size["n"] == 0:
        return asked.select("query_id", F.lit(0).alias("rank"), F.col("query_id").alias("vec_id"),
                            F.lit(0.0).alias("score")).limit(0)
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = distinct.where(place <= min(1.0, SAMPLE_VECTORS / size["n"])).select("id", "vector").toArrow().sort_by("id")
    sample = _matrix(sample["vector"].combine_chunks()) if len(sample) else _matrix(
        distinct.select("vector").limit(1).toArrow()["vector"].combine_chunks())
    centroids = max(1, min(MOST_CENTROIDS, size["n"] // VECTORS_PER_LIST))
    index = CentroidIndex(sample, size["longest"], centroids, k)

    assigned = stored(distinct.mapInArrow(_assign(index), "list int, id bigint, vector array<double>, copies array<bigint>"),
                      "lists")
    sizes = np.zeros(len(index.centroids), dtype=np.int64)
    for row in assigned.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    parts = np.maximum(-(-sizes // BLOCK_VECTORS), 1)
    block, room, first_block = 0, BLOCK_VECTORS, np.zeros(len(sizes), dtype=np.int64)
    for one, n in enumerate(sizes):
        if n > room:
            block, room = block + 1, BLOCK_VECTORS
        first_block[one] = block
        room -= n
        if parts[one] > 1:
            block, room = block + int(parts[one]), BLOCK_VECTORS

    each = asked.groupBy("vector").agg(F.min("query_id").alias("query")).select("query", "vector")
    sent = stored(each.mapInArrow(_route(index, sizes, first_block, parts, (k + 1) * REPLICAS),
                                  "block bigint, query bigint, vector array<double>, lists array<int>"), "sent")
    # Only a block that more than BLOCK_QUERIES queries visit is read more than once.
    turns = sent.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("turns"))
    at = F.col("list") + 1
    held = assigned.withColumn("block", F.element_at(F.array(*map(F.lit, first_block.tolist())), at) + F.pmod(
        F.xxhash64("id"), F.element_at(F.array(*map(F.lit, parts.tolist())), at))) \
        .join(turns, "block").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("turns") - 1))).drop("turns")
    sent = sent.join(turns, "block").withColumn("turn", F.pmod(F.xxhash64("query"), "turns")).drop("turns")
    found = held.groupBy("block", "turn").cogroup(sent.groupBy("block", "turn")).applyInArrow(
        _search(k + 1), "query bigint, found array<struct<away: double, id: bigint>>")
    merged = found.groupBy("query").agg(
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k + 1).alias("found"))

    answers = asked.join(each, "vector").select("query_id", "query").join(merged, "query")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.away")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th row of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
