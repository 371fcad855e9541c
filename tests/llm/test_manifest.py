"""The dataset manifest against a plain tree built in memory, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm.manifest import merkle_manifest, path_digest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, tree string, digest string, copy string"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root of ``nodes`` and the siblings of each on the way up, as (left, right) by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 3
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 3])))
        nodes = [_hash("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def _expected(rows):
    def leaf(r, text):
        return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*r[:4], text)))

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: sorted(((r[0] is not None, r[0] or 0, leaf(r, r[4]), leaf(r, r[7])) for r in rows if r[1] == s))
          for s in sources}
    trees = {s: _tree([x[2] for x in of[s]]) for s in sources}
    root, above = _tree([trees[s][0] for s in sources])
    for s, more in zip(sources, above):
        for (known, doc_id, own, received), path in zip(of[s], trees[s][1]):
            path = path + more
            node = received
            for left, right in path:
                node = _hash(left + node + right)
            yield (doc_id if known else None, own, trees[s][0], root, _hash("".join(a + b for a, b in path)), node, node == root)


@pytest.mark.parametrize("sizes", [[1], [3, 1, 2], [2200, 730, 729, 728, 28, 27, 1, 1, 1, 4]])
def test_manifest_equals_a_plain_tree(spark, sizes):
    draw = random.Random(len(sizes))
    names = [None, "", "é", "src10", "src2", "Z", "a b", "😀", "￿", "-"]
    rows = []
    for name, n in zip(names, sizes):
        for i in range(n):
            text = draw.choice([None, "", "word", "two\nlines", "ü\n\n"])
            copy = text and draw.choice([text, text.replace("\n", "")])
            rows.append((draw.randrange(10 ** 12), name, draw.choice([None, "en", "-"]), draw.choice([None, i]), text, "x", "y", copy))
    rows.append((None, None, None, None, None, "x", "y", "not null"))
    rows += [rows[0]] * 2
    draw.shuffle(rows)
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("copy"))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "path", "folded_root", "verified"]
    got = got.select("doc_id", "leaf", "subroot", "root", path_digest(), "folded_root", "verified").collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(rows), key=str)


def test_manifest_of_an_empty_table_and_without_a_copy(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    row = merkle_manifest(spark.createDataFrame([(1, "a", "en", 1, "x", "", "", "")], SCHEMA)).collect()[0]
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.path == []
