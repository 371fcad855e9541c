"""Near duplicates, repeated passages and phrase fingerprints against brute-force versions on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from tillroll.llm import near_dedup, repeats
from tillroll.llm.near_dedup import drop_near_duplicates, near_duplicates
from tillroll.llm.phrase_fingerprint import fingerprint_documents, phrase_ends
from tillroll.llm.repeats import WINDOW, remove_repeats, repeat_digests
from tillroll.llm.shard_merge import repeated_windows

SCHEMA = "doc_id bigint, text string, source string, covered string, node string"


def _documents(seed=1):
    """Made-up texts: near and exact copies, shared passages, nulls, empty, one-word and long texts."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randint(5, 200))) for _ in range(20)]
    passage = " ".join(draw.choice(words) for _ in range(60))
    for _ in range(25):
        copy = draw.choice(texts).split(" ")
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [f"{draw.choice(words)} {passage} {draw.choice(words)}" for _ in range(4)]
    texts += [None, None, "", "  \n ", "word", "WORD", "a b", "x" * 700, texts[0], " ".join(draw.choices(words, k=9000))]
    return [(i * 3 + 1, t, None, "extra", "extra") for i, t in enumerate(texts)]


def _shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _template_pages(pages=60):
    """Made-up pages that share 60 % of their words, and near copies of some of them."""
    draw = random.Random(6)
    shared = [f"t{i}" for i in range(90)]
    texts = [" ".join(shared + [f"u{draw.randrange(10 ** 9)}" for _ in range(30)]) for _ in range(pages)]
    texts += [t.replace("t7 ", "other ") for t in texts[::7]]
    return [(i + 1, t, None, "extra", "extra") for i, t in enumerate(texts)]


@pytest.mark.parametrize("words, rows, block", [
    (2, _documents(), 1000), (5, _documents(), 1000), (5, _documents(), 2),
    (2, _template_pages(), 1000), (2, _template_pages(), 4)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, words, rows, block):
    # With small blocks, most buckets are crowded and documents meet by their rarest shingles.
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block)
    sets = {r[0]: _shingles(r[1], words) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == \
        {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0 and drop_near_duplicates(empty).columns == empty.columns
    odd = spark.createDataFrame([(None, "a b c d e f", None, "", ""), (None, "a b c d e f", None, "", ""),
                                 (7, "a b c d e f", None, "", ""), (7, "a b c d e f", None, "", "")], SCHEMA)
    assert sorted((r.component_id or 0, r.kept) for r in near_duplicates(odd).collect()) == \
        [(0, True), (0, True), (7, True), (7, True)]


def test_copies_with_shared_or_missing_ids_leave_one_text(spark):
    draw = random.Random(4)
    # Made-up texts; two different ones have the same id.
    a, b, c, d = (" ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(60)) for _ in range(4))
    rows = [(7, a), (7, a), (None, a), (None, a), (8, b), (8, c), (8, c + " end"), (None, d), (None, d)]
    kept = remove_repeats(drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()
    assert sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept) == sorted([(7, a), (8, b), (8, c), (0, d)])


def test_dropping_near_duplicates_keeps_columns_of_any_name(spark):
    schema = "doc_id bigint, text string, _key string, first int, id string, row string, n int"
    rows = [(1, "a b c d e f", "k", 1, "x", "r", 5), (2, "a b c d e f", "l", 2, "y", "s", 6), (3, "g", "m", 3, "z", "t", 7)]
    for repeats_of_last in (0, 1):
        docs = spark.createDataFrame(rows + rows[2:] * repeats_of_last, schema)
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def _without_repeats(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i:i + WINDOW]] > 1:
                gone[i:i + WINDOW] = b"\1" * WINDOW
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        yield len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


def test_repeated_passages_equal_brute_force(spark):
    rows = _documents(2)
    got = {r.doc_id: tuple(r)[1:] for r in repeat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {r[0]: e for r, e in zip(rows, _without_repeats([r[1] for r in rows]))}
    cleaned = remove_repeats(spark.createDataFrame(rows, SCHEMA))
    assert cleaned.columns == ["doc_id", "text", "source", "covered", "node"] and cleaned.count() == len(rows)
    assert repeat_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_of_a_common_passage_are_never_merged_together(spark, monkeypatch):
    draw = random.Random(8)

    def made_up(n):
        return "".join(draw.choices("abcdefgh ", k=n))

    passage = made_up(330)
    # All texts are made up. The passage stands in most of them, with different text around it; some share more than the passage.
    tails = [made_up(250) for _ in range(60)]
    rows = [(i, made_up(draw.randint(0, 300)) + passage + tails[draw.randint(0, i)]) for i in range(60)]
    rows += [(60 + i, made_up(700)) for i in range(10)] + [rows[3], (99, "é" * 150 + passage)]
    merge = repeats._merged

    def bounded(batches):
        sizes = Counter()

        def counted():
            for batch in batches:
                for seed, part in zip(batch.column(0).to_pylist(), batch.column(4).to_pylist()):
                    sizes[seed] += len(part)
                    assert sizes[seed] <= 10 * 2 * WINDOW
                yield batch
        yield from merge(counted())

    monkeypatch.setattr(repeats, "CROWDED_SEGMENTS", 10)
    monkeypatch.setattr(repeats, "_merged", bounded)
    got = Counter(tuple(r) for r in repeat_digests(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert got == Counter((r[0], *e) for r, e in zip(rows, _without_repeats([r[1] for r in rows])))


def test_merged_transforms_find_repeated_windows():
    draw = random.Random(3)
    base = [bytes(draw.choices(b"ab", k=600)) for _ in range(3)]
    strings = []
    for _ in range(12):
        b, at = draw.choice(base), draw.randrange(400)
        strings.append(b[at:at + draw.randint(0, 500)] + bytes(draw.choices(b"xy", k=draw.randint(0, 80))))
    strings.append(b"a" * 450)
    seen = Counter(s[i:i + 200] for s in strings for i in range(len(s) - 199))
    expected = [[i for i in range(len(s) - 199) if seen[s[i:i + 200]] > 1] for s in strings]
    for shards in (1, 2, 3):
        assert [w.tolist() for w in repeated_windows(strings, 200, shards)] == expected


def test_fingerprints(spark):
    rows = _documents(4)
    got = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    for row, after in zip(order, order[1:] + order[:1]):
        text, half = row[1] or "", len(row[1] or "") // 2
        edited = text[:len(text) - half] + (after[1] or "")[:half]
        r = got[row[0]]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_next <= 1 and (edited != text or r.near_edited == 1)
    by_text = {}
    assert all(by_text.setdefault(r[1] or "", got[r[0]].fingerprint) == got[r[0]].fingerprint for r in rows)
    assert fingerprint_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrase_ends(b"aababcab") == [1, 3, 6, 8]
