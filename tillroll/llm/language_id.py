"""Language identification in two steps: the language family, then the language within it.

Texts become frequencies of character n-grams. A softmax picks the family,
which coarse features separate well. Within a family, one linear support
vector machine per pair of languages has to tell only those two apart, and the
language that wins most duels is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.ngrams import ngram_ids
from tillroll.llm.textbytes import LOWER, pieces
from tillroll.llm.toxicity import held_out, labelled_sample

LENGTHS = (1, 2, 3)
BITS = 12
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"

# Language codes by family; a language listed nowhere is in a family with the other unlisted ones.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "bn", "mr", "ne", "ur"),
    "semitic": ("ar", "he"),
    "east asian": ("zh", "ja", "ko"),
}

# ASCII bytes that are not letters separate words like white space does.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _family(lang: str) -> str:
    return next((f for f, members in FAMILIES.items() if lang.lower().split("-")[0] in members), "other")


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Matrices with a row per text: square roots of n-gram shares, scaled to length 1."""
    width = 1 << BITS
    for _, _, data, offsets in pieces(texts):
        n = len(offsets) - 1
        text = np.repeat(np.arange(n), np.diff(offsets))
        for low in range(0, n, 512):
            high = min(n, low + 512)
            a, b = offsets[low], offsets[high]
            counts = np.zeros((high - low) * width)
            for ids, valid in ngram_ids(data[a:b], offsets[low:high + 1] - a, LENGTHS, BITS, _LETTERS):
                at = (text[a:a + len(ids)] - low) * width + ids
                counts += np.bincount(at[valid], minlength=len(counts))
            rows = np.sqrt(counts).reshape(high - low, width).astype(np.float32)
            yield rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class LanguageModel:
    """A softmax over families and a linear support vector machine for each pair of languages in one."""

    def __init__(self):
        self.languages: list[str] = []
        self.families: list[str] = []
        self.family_weights = np.zeros(((1 << BITS) + 1, 0), dtype=np.float32)
        self.duels: list[tuple[int, int]] = []
        self.duel_weights = np.zeros(((1 << BITS) + 1, 0), dtype=np.float32)

    def fit(self, x: np.ndarray, lang: np.ndarray) -> "LanguageModel":
        """Learn from feature rows and their languages."""
        self.languages = sorted(set(lang))
        self.families = sorted({_family(v) for v in self.languages})
        x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
        y = np.array([self.families.index(_family(v)) for v in lang])
        truth = np.eye(len(self.families), dtype=np.float32)[y]
        share = 1 / np.bincount(y)[y][:, None] if len(y) else 1
        w = np.zeros((x.shape[1], len(self.families)), dtype=np.float32)
        for _ in range(300):
            w -= 20 * (x.T @ ((_softmax(x @ w) - truth) * share)) / max(1, len(self.families)) + 1e-4 * w
        self.family_weights = w
        columns = []
        for a, b in combinations(range(len(self.languages)), 2):
            first, second = self.languages[a], self.languages[b]
            if _family(first) == _family(second):
                some = (lang == first) | (lang == second)
                columns.append(self._duel(x[some], np.where(lang[some] == first, 1.0, -1.0)))
                self.duels.append((a, b))
        if columns:
            self.duel_weights = np.stack(columns, axis=1).astype(np.float32)
        return self

    @staticmethod
    def _duel(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """A linear support vector machine with squared hinge loss; both classes weigh the same."""
        share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
        y, share = y.astype(np.float32), share.astype(np.float32)
        w = np.zeros(x.shape[1], dtype=np.float32)
        for _ in range(300):
            slack = np.maximum(0, 1 - y * (x @ w))
            w -= np.float32(0.4) * (np.float32(1e-4) * w - np.float32(2) * x.T @ (share * slack * y))
        return w

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's language and a score from 0 to 1."""
        family = _softmax(x @ self.family_weights[:-1] + self.family_weights[-1])
        member = np.array([self.families.index(_family(v)) for v in self.languages])
        margins = x @ self.duel_weights[:-1] + self.duel_weights[-1]
        wins, nearest = np.zeros((len(x), len(self.languages))), np.ones((len(x), len(self.languages)))
        for k, (a, b) in enumerate(self.duels):
            sure = 1 / (1 + np.exp(-4 * np.clip(margins[:, k], -10, 10)))
            wins[:, a] += (sure > 0.5) + sure * 0.01
            wins[:, b] += (sure <= 0.5) + (1 - sure) * 0.01
            nearest[:, a] = np.minimum(nearest[:, a], sure)
            nearest[:, b] = np.minimum(nearest[:, b], 1 - sure)
        wins[member[None, :] != family.argmax(axis=1)[:, None]] = -1
        best = wins.argmax(axis=1)
        return best, family.max(axis=1) * nearest[np.arange(len(x)), best]


def _predictions(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best, score = [np.zeros(0, dtype=int)], [np.zeros(0)]
            if model.languages:
                for x in features(batch.column(1)):
                    b, s = model.predict(x)
                    best.append(b), score.append(s)
                best, score = np.concatenate(best), np.concatenate(score).astype(float)
            else:
                best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            letters = np.array(batch.column(2).to_pylist(), dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(letters, best, -1)], pa.string()),
                 pa.array(np.where(letters, score, 0.0))], ["doc_id", "lang_pred", "score"])
    return run


def train_language_model(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on at most about ``sample_per_language`` documents of each non-null ``lang``."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    languages = [r[0] for r in known.select("lang").distinct().collect()]
    sample = labelled_sample(known, "lang", languages, sample_per_language) if languages else None
    if not sample:
        return LanguageModel()
    return LanguageModel().fit(np.vstack(list(features(sample["text"].combine_chunks()))),
                               np.array(sample["lang"].to_pylist(), dtype=object))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``, from its text alone.

    Texts that are null or without any letter are ``und`` with score 0, and so
    is every text if the model has learned from no document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(_predictions(model), "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_language(docs, train_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
