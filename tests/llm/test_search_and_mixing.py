"""Vector search, token counts, source mixing, packing and the pipeline on made-up rows."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tillroll.llm import mixing, vector_search
from tillroll.llm.mixing import mix_sources, mixed_documents
from tillroll.llm.packing import best_fit, pack_documents, packed_sequences
from tillroll.llm.token_counts import PieceCounter, count_tokens
from tillroll.llm.vector_search import nearest_vectors

DOCS = "doc_id bigint, text string, source string, size string"


@pytest.mark.parametrize("queries_at_once", [20_000, 7])
def test_neighbours_of_clustered_vectors_and_odd_rows(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", queries_at_once)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 8)) * 4
    rows = [(i, (centres[i % 20] + draw.normal(size=8)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(30)]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [1.0, None] * 4), (5080, [1.0]),
           (None, rows[1][1])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    assert set(found) == {int(i) for i in ids if i % 20 == 0}
    hits = 0
    for query, answers in found.items():
        scores = matrix @ matrix[ids == query][0]
        best = [int(ids[k]) for k in np.lexsort((ids, -np.round(scores, 9))) if ids[k] != query][:20]
        assert len(answers) == 20 and query not in dict(answers)
        hits += len(set(best) & set(dict(answers)))
    assert hits / (20 * len(found)) >= 0.9
    few = spark.createDataFrame(rows[:3] + odd, table.schema)
    assert nearest_vectors(few, few).count() == 6 and nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_token_counts_equal_greedy_matching(spark):
    draw = random.Random(5)
    vocabulary = {b" ", *(bytes([c]) for c in b"abc"), *(
        (b" " if draw.random() < 0.4 else b"") + bytes(draw.choices(b"abc", k=draw.randint(1, 5))) for _ in range(60))}
    counter = PieceCounter(vocabulary)

    def greedy(word):
        at = n = 0
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
            if end is None:
                return 0
            at, n = end, n + 1
        return n

    words = ["".join(draw.choices("abcd" if i % 5 == 0 else "abc", k=draw.randint(1, 14))) for i in range(500)]
    assert [counter.count(b" " + w.encode()) for w in words] == [greedy(b" " + w.encode()) for w in words]
    each = [greedy(b" " + w.encode()) for w in words]
    docs = spark.createDataFrame([(1, "\n".join(words)), (2, None), (3, " ")], "doc_id bigint, text string")
    assert [tuple(r) for r in count_tokens(docs, vocabulary).orderBy("doc_id").collect()] == \
        [(1, 500, sum(n or 1 for n in each), each.count(0)), (2, 0, 0, 0), (3, 0, 0, 0)]


def _sources(n=3000):
    """Made-up documents: one source with half of all rows, a tiny one, an empty one and one without a name."""
    draw = random.Random(6)
    names = ["a", "a", "a", "b", "c", None]
    rows = [(i, "w " * draw.choice([1, 5, 40, 300]), draw.choice(names), "extra") for i in range(n)]
    return rows + [(n, "w w", "d", ""), (n + 1, None, "e", ""), (None, "", "a", ""), (7, "w", "a", ""), (7, "w", "a", "")]


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(_sources(), DOCS)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.doc.source] += r["size"]
        taken[r.doc.source] += r["size"] * r.copies
        targets[r.doc.source] = r.target
    # The same targets by repeated sharing.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    expected, open_, rest = {}, set(order), sum(sizes.values())
    while True:
        share = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share > 3 * sizes[s]}
        if not full:
            break
        expected |= {s: 3 * sizes[s] for s in full}
        rest -= sum(3 * sizes[s] for s in full)
        open_ -= full
    expected |= {s: weight[s] * share for s in open_}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 600 for s in order)
    again = mixed_documents(docs.repartition(5))
    assert again.columns == docs.columns and again.count() == sum(r.copies for r in rows)
    assert mixed_documents(docs.limit(0)).count() == 0


def test_packing_keeps_texts_and_avoids_conflicts(spark):
    rows = [(i, t, s, x) for i, (_, t, s, x) in enumerate(_sources(800))] + [(9000, "é w " * 500, "b", "")]
    pieces = pack_documents(spark.createDataFrame(rows, DOCS), sequence_words=100).collect()
    texts, held = defaultdict(str), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        texts[p.doc_id] += p.text
    assert texts == {r[0]: r[1] or "" for r in rows}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.position)):
        held[p.sequence_id].append(p)
    for sequence in held.values():
        assert sum(p.n_words for p in sequence) <= 100
        assert [p.start_word for p in sequence] == [sum(q.n_words for q in sequence[:i]) for i in range(len(sequence))]
        words = [p.text.lower().split() for p in sequence if p.n_words]
        assert len({tuple(w) for w in words}) == len(words)
        assert all(sum(q.source == p.source for q in sequence) <= 3 for p in sequence)
    assert pack_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_a_source_takes_the_tightest_sequence_with_room_for_it():
    assert best_fit([9, 8, 8, 1], ["a"] * 4, [1, 2, 3, 4], 10, 3) == [(0, 0), (1, 0), (2, 0), (0, 9)]
    placed = best_fit([2] * 9, ["a"] * 7 + ["b"] * 2, [1, 1, *range(2, 9)], 10, 3)
    assert [sequence for sequence, _ in placed] == [0, 1, 0, 0, 1, 1, 2, 0, 0]


def test_near_duplicates_never_share_a_sequence(spark, tmp_path):
    draw = random.Random(9)
    # Made-up texts: ten groups of twelve that differ in one word each, and a copy without an id.
    texts = [[f"w{draw.randrange(10 ** 6)}" for _ in range(60)] for _ in range(10)]
    rows = [(12 * g + i, " ".join([*words[:-1], f"end{i}"]), f"source {i % 5}")
            for g, words in enumerate(texts) for i in range(12)]
    rows.append((None, rows[0][1].upper(), "source 9"))
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    groups = defaultdict(list)
    for p in packed_sequences(spark, str(tmp_path)).collect():
        groups[p.sequence_id].append(0 if p.doc_id is None else p.doc_id // 12)
    assert sum(map(len, groups.values())) == len(rows)
    assert all(len(set(g)) == len(g) for g in groups.values()) and max(map(len, groups.values())) > 5


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pipeline_stages_keep_the_columns_of_documents(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns, name
        assert docs.count() > 0
    assert corpus_pipeline.pack(spark, docs, folder).count() >= docs.count()


def test_targets_of_sources_are_planned_once(spark, sf001, monkeypatch):
    plans, stored = {}, mixing.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(mixing, "stored", noted)
    mixing.source_mix(spark, sf001)
    assert plans["targets"].count("row_number()") == 1


def test_queries_searched_together_find_what_each_finds_in_its_own_lists():
    draw = np.random.default_rng(3)
    lists, vectors = draw.integers(0, 9, 500), draw.normal(size=(500, 6))
    asked = draw.normal(size=(2 * vector_search.QUERIES_AT_ONCE + 5, 6))
    # List 9 holds nothing here, as when its vectors lie in another block.
    wanted = [[9, *draw.choice(9, draw.integers(0, 9), replace=False).tolist()] for _ in asked]
    held = pa.table({"list": pa.array(lists, pa.int32()), "id": np.arange(500), "vector": vectors.tolist(),
                     "copies": [[i] for i in range(500)]})
    found = vector_search._search(4)(held, pa.table({"query": np.arange(len(asked)), "vector": asked.tolist(), "lists": wanted}))
    for query, rows, some in zip(asked, found["found"].to_pylist(), wanted, strict=True):
        read = np.flatnonzero(np.isin(lists, some))
        assert [r["id"] for r in rows] == read[np.argsort(-(vectors[read] @ query))][:4].tolist()
