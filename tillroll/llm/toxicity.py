"""Toxicity scores from averaged subword embeddings under a linear softmax.

A text is read in windows of a few words. A window is the average of the
embeddings of its character n-grams, on which a softmax over two classes
decides; embeddings and softmax are trained together. A misspelt or inflected
insult shares most n-grams with the forms seen in training, so it is scored
like them. A document is as toxic as its worst window, so one insult in a long
text counts as much as in a short one.

Only documents carry labels, not windows. Training therefore alternates: every
pass scores all windows of the sample and learns from the worst ones of each
document, which for toxic documents are soon those with the insult.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.ngrams import ngram_ids
from tillroll.llm.textbytes import pieces, word_spans

LENGTHS = (3, 4, 5)
BITS = 18
DIMENSIONS = 8
WINDOW_WORDS = 8
SAMPLE_PER_CLASS = 1500


class _Windows:
    """The n-gram ids of one piece of texts, by window."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, _, first = word_spans(data, offsets)
        self.words = np.diff(first)
        counts = -(-self.words // WINDOW_WORDS)
        self.first = np.concatenate(([0], np.cumsum(counts)))
        index = np.arange(self.first[-1]) - np.repeat(self.first[:-1], counts)
        self.starts = starts[np.repeat(first[:-1], counts) + index * WINDOW_WORDS] if len(starts) else starts
        self.grams = ngram_ids(data, offsets, LENGTHS, BITS)
        self.size = len(data)
        self.ends = np.append(self.starts[1:], self.size)

    def sums(self, values: list[np.ndarray]) -> np.ndarray:
        """Sums of per-byte values over each window."""
        total = np.zeros(self.size + 1, dtype=np.float64)
        for v in values:
            total[1:len(v) + 1] += v
        total = np.cumsum(total)
        return total[self.ends] - total[self.starts]

    def averages(self, table: np.ndarray) -> np.ndarray:
        """For each window, the mean of ``table`` over its n-grams."""
        total = self.sums([np.where(valid, table[ids], 0) for ids, valid in self.grams])
        return total / np.maximum(self.sums([valid for _, valid in self.grams]), 1)

    def ids(self, window: int) -> np.ndarray:
        a, b = self.starts[window], self.ends[window]
        return np.concatenate([ids[a:b][valid[a:b]] for ids, valid in self.grams])


class ToxicityModel:
    """Subword embeddings and a two-class softmax, trained jointly in numpy."""

    def __init__(self, seed: int = 3):
        self.random = np.random.default_rng(seed)
        self.embeddings = self.random.normal(0, 0.01, (1 << BITS, DIMENSIONS)).astype(np.float32)
        self.weights = self.random.normal(0, 1.0, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, dtype=np.float32)
        self._squares = [np.full_like(x, 1e-8) for x in (self.embeddings, self.weights, self.bias)]

    def table(self) -> tuple[np.ndarray, float]:
        """What each n-gram adds to the log-odds of toxicity, and the log-odds without any."""
        return (self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32), \
            float(self.bias[1] - self.bias[0])

    def _step(self, bags: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
        sizes = np.array([len(b) for b in bags])
        flat = np.concatenate(bags)
        bag = np.repeat(np.arange(len(bags)), sizes)
        mean = np.stack([np.bincount(bag, self.embeddings[flat, d], len(bags)) for d in range(DIMENSIONS)], axis=1) \
            / sizes[:, None]
        logits = mean @ self.weights + self.bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        error = p - np.stack([1 - toxic, toxic], axis=1)
        each = (error @ self.weights.T) / sizes[:, None]
        used, where = np.unique(flat, return_inverse=True)
        pull = np.stack([np.bincount(where, each[bag, d], len(used)) for d in range(DIMENSIONS)], axis=1)
        for x, seen, at, g in ((self.embeddings, self._squares[0], used, pull),
                               (self.weights, self._squares[1], slice(None), mean.T @ error / len(bags)),
                               (self.bias, self._squares[2], slice(None), error.mean(axis=0))):
            seen[at] += g * g
            x[at] -= rate * g / np.sqrt(seen[at])

    def fit(self, texts: pa.Array, toxic: np.ndarray, passes: int = 12) -> "ToxicityModel":
        """Learn from whole texts with labels 0 and 1; with one class or none, the model stays undecided."""
        if len(np.unique(toxic)) < 2:
            self.embeddings[:] = 0
            self.bias[:] = (0, 4) if len(toxic) and toxic[0] == 1 else (4, 0)
            return self
        read = list(pieces(texts))
        for turn in range(passes):
            table, bias = self.table()
            bags, labels = [], []
            for first, _, data, offsets in read:
                windows = _Windows(data, offsets)
                odds = windows.averages(table)
                for i in range(len(offsets) - 1):
                    a, b = windows.first[i], windows.first[i + 1]
                    label = toxic[first + i]
                    if a == b:
                        continue
                    if turn < 2:
                        chosen = a + self.random.permutation(b - a)[:40 if label else 8]
                    else:
                        chosen = a + np.argsort(-odds[a:b])[:1 if label else 3]
                        if not label:
                            chosen = np.append(chosen, a + self.random.integers(b - a))
                    for w in chosen:
                        if len(ids := windows.ids(w)):
                            bags.append(ids)
                            labels.append(label)
            order = self.random.permutation(len(bags))
            labels = np.array(labels, dtype=np.float64)
            for at in range(0, len(order), 256):
                some = order[at:at + 256]
                self._step([bags[i] for i in some], labels[some], 0.3 if turn < 8 else 0.1)
        return self


def _scores(table: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in pieces(batch.column(1)):
                windows = _Windows(data, offsets)
                odds = np.full(len(offsets) - 1, -np.inf)
                texts = np.repeat(np.arange(len(odds)), np.diff(windows.first))
                np.maximum.at(odds, texts, windows.averages(table))
                odds[np.isinf(odds)] = 0
                found.append(1 / (1 + np.exp(-np.clip(odds + bias, -50, 50))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(found or [np.zeros(0)]))], ["doc", "score"])
    return run


def sample_each(rows: DataFrame, label: str, values: list, n: int) -> DataFrame:
    """At most about ``n`` rows of each value of ``label``, chosen by a hash of ``doc_id``, so the same on every run."""
    share = F.lit(0.0)
    for value, count in rows.where(F.col(label).isin(values)).groupBy(label).count().collect():
        share = F.when(F.col(label) == F.lit(value), min(1.0, n / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)


def labelled_sample(docs: DataFrame, label: str, values: list, rows: int) -> pa.Table:
    """At most about ``rows`` whole texts of each value of ``label``."""
    return sample_each(docs, label, values, rows).select("doc_id", "text", label).toArrow().sort_by("doc_id")


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit a model on at most about ``sample_per_class`` documents of either label.

    ``labels`` holds ``doc_id`` and ``toxic``; rows where either is null or
    ``toxic`` is neither 0 nor 1 are not learned from.
    """
    known = labels.select("doc_id", "toxic").where("toxic IN (0, 1) AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    # Chosen by id first: the choice is as small as the sample, so whole texts never have to be shuffled.
    chosen = sample_each(docs.select("doc_id").join(known, "doc_id"), "toxic", [0, 1], sample_per_class).distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return ToxicityModel().fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(np.int64))


def score_toxicity_rows(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of ``docs`` as ``doc``, with its ``score`` from 0 to 1.

    Null texts and texts without words get the score of a window without n-grams.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scores(*model.table()), f"doc {rows.schema['doc'].dataType.simpleString()}, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5 on) for every row of ``docs``."""
    texts = docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scores(*model.table()), f"doc {docs.schema['doc_id'].dataType.simpleString()}, score double") \
        .select(F.col("doc").alias("doc_id"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out() -> F.Column:
    """Whether a document is kept apart from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_toxicity(docs.where(~held_out()), spark.read.parquet(f"{folder}/labels.parquet"))
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return score_toxicity(ids, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
