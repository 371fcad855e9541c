"""SimHash groups against brute force on made-up fingerprints and texts."""

import random

import pytest
import xxhash

from tillroll.llm import simhash
from tillroll.llm.simhash import close_fingerprints, fingerprint, simhash_groups


def _groups(prints, most=3):
    """The smallest node that a chain of close fingerprints reaches, by comparing all pairs."""
    group = {n: n for n in prints}
    for a in sorted(prints):
        for b in prints:
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= most:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {n: new if g == old else g for n, g in group.items()}
    return group


def _near(draw, base, flips):
    for bit in draw.sample(range(64), flips):
        base ^= 1 << bit
    return base


@pytest.mark.parametrize("most, crowded", [(3, 4096), (3, 20), (1, 20), (0, 4096)])
def test_close_fingerprints_equal_brute_force(spark, monkeypatch, most, crowded):
    draw = random.Random(crowded + most)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:60]:
        prints |= {_near(draw, base, k) for k in (1, 2, 3, 3, 3, 4, 5)}
    # A dense group, and one whose members share many segments without being close.
    prints |= {_near(draw, 0, draw.randint(0, 4)) for _ in range(150)}
    prints |= {(0xABCDEF << 40) | draw.getrandbits(20) for _ in range(150)}
    nodes = dict(enumerate(draw.sample(sorted(prints), len(prints))))
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    monkeypatch.setattr(simhash, "TASK_ROWS", 5000)
    rows = [(n, p - (p >> 63 << 64)) for n, p in nodes.items()]
    got = {r.node: r.component for r in close_fingerprints(spark.createDataFrame(rows, "node bigint, print bigint"), most).collect()}
    assert {n: got.get(n, n) for n in nodes} == _groups(nodes, most)


def _plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_odd_texts(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcÉé", k=5)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(30)]
    texts += [t + " END" for t in texts[:10]] + [t.replace(" ", "\t\n").upper() for t in texts[10:12]]
    texts += [None, "", " \n", "one", "one two", "One\vtwo", "x\x1cy z w", " ".join(draw.choices(words, k=40_000)), texts[0]]
    rows = [(9 * i + 2, t, "extra", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, print string, node int")
    prints = {i: _plain_fingerprint(t) for i, t, *_ in rows}
    assert all(fingerprint(t) % (1 << 64) == prints[i] for i, t, *_ in rows)
    group = _groups(prints)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()} == \
        {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash_groups(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (3, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_groups(odd).collect()) == [(0, 0), (0, 0), (3, 3), (7, 7), (7, 7)]
