"""Divergence of sources against plain counting, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import divergence
from tillroll.llm.divergence import source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, part string, digest int, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows, least, top):
    uses, having, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in TERM.findall(text or "")]
        sources[lang].add(source)
        uses[lang, source].update(words)
        uses[lang].update(words)
        having[lang].update(set(words))
    for lang, names in sources.items():
        kept = [t for t, n in having[lang].items() if n >= least]

        def shares(key):
            below = sum(uses[key][t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (uses[key][t] + 5) // below for t in kept}

        q, p = shares(lang), {s: shares((lang, s)) for s in names}
        for s in names:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in names - {s}]
            more = [(q[t] - p[s][t], t.encode()) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                yield from ((lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1))


def _documents(n):
    draw = random.Random(n)
    words = ["".join(draw.choices("abcXYéÉß", k=draw.randint(1, 4))) for _ in range(150)]
    rows = []
    for i in range(n):
        source = f"s{int(draw.random() ** 2 * 9)}"
        lean = words[int(source[1]) * 10:]
        text = draw.choice([" ", "-", "1", "\n"]).join(draw.choices(words, k=draw.randint(0, 30)) + draw.choices(lean, k=draw.randint(0, 9)))
        rows.append((i, text, draw.choice(["en", "de", None]), draw.choice([source, source, None]), "x", 1, "x"))
    rows += [(None, None, "fr", "alone", "", 0, ""), (None, "", "en", "silent", "", 0, ""), (1, "rare_word", "it", "a", "", 0, ""),
             (1, "", "it", "b", "", 0, ""), rows[0], rows[0]]
    return rows


@pytest.mark.parametrize("digest_bits, chunk, block, held", [(64, 4096, 512, 300_000), (5, 7, 2, 200)])
def test_divergence_equals_plain_counts(spark, monkeypatch, digest_bits, chunk, block, held):
    monkeypatch.setattr(divergence, "CHUNK_TERMS", chunk)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block)
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rows = _documents(400)
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), 5, 12, digest_bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == sorted(_expected(rows, 5, 12))


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
