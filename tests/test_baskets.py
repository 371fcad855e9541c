"""Basket analysis against brute-force pair SQL and a brute-force itemset count."""

from collections import Counter
from itertools import combinations

import pytest

from tillroll.operators import baskets as BK
from tillroll.plans import graphs as PG
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (PG.product_pair_cooccurrence, BK.PRODUCT_PAIR_COOCCURRENCE_SQL),
    (PG.product_association_rules, BK.PRODUCT_ASSOCIATION_RULES_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_baskets_match_sql(spark, request, which, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(spark, folder), sql, folder)


def _brute_force_itemsets(baskets, min_count):
    """Every subset of every basket, counted, kept at min_count; fine for small baskets."""
    counts = Counter()
    for items in baskets:
        items = sorted(items)
        for k in range(1, len(items) + 1):
            for combo in combinations(items, k):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= min_count}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_itemsets_equal_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = duckdb_rows("SELECT order_id, list(DISTINCT product_id) FROM order_details "
                          "WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id", folder)
    n = len(rows)
    min_count = max(2, -(-2 * n // 1000))
    expected = _brute_force_itemsets([r[1] for r in rows], min_count)
    got = {tuple(r["items"]): r["orders"] for r in PG.frequent_itemsets(spark, folder).collect()}
    assert got == expected
    assert all(len(k) == s for k, s in ((tuple(r["items"]), r["size"]) for r in
                                        PG.frequent_itemsets(spark, folder).collect()))


def test_itemsets_of_three_are_found(spark):
    # Made-up baskets in which {1, 2, 3} occurs three times.
    rows = [(o, p) for o, items in enumerate([[1, 2, 3], [1, 2, 3], [1, 2, 3, 4], [4, 5], [1, 5]]) for p in items]
    lines = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = {tuple(r["items"]): r["orders"] for r in BK.frequent_itemsets(lines, min_count=3).collect()}
    assert got[(1, 2, 3)] == 3 and got[(1,)] == 4 and (4, 5) not in got


def test_pairs_of_large_equal_baskets(spark):
    lines = spark.range(3 * 40).selectExpr("id div 40 AS order_id", "id % 40 AS product_id")
    pairs = BK.product_pair_cooccurrence(lines)
    assert pairs.count() == 40 * 39 // 2 and pairs.where("orders <> 3").count() == 0
