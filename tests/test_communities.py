"""Product communities on planted groups."""

import random
from collections import Counter
from itertools import combinations

from tillroll.operators.communities import product_communities


def _modularity(baskets, group):
    links = Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))
    total, volume, inside = 2 * sum(links.values()), Counter(), 0
    for (a, b), n in links.items():
        volume[group[a]] += n
        volume[group[b]] += n
        inside += 2 * n * (group[a] == group[b])
    return inside / total - sum((v / total) ** 2 for v in volume.values())


def test_planted_groups_are_found_beside_a_best_seller(spark):
    # Made up: six groups of ten products; one order in ten mixes groups, and product 0 is in half of all orders.
    draw = random.Random(5)
    baskets = []
    for _ in range(1500):
        pool = range(1, 61) if draw.random() < 0.1 else range(1 + 10 * (g := draw.randrange(6)), 11 + 10 * g)
        baskets.append(set(draw.sample(pool, 3)) | ({0} if draw.random() < 0.5 else set()))
    lines = spark.createDataFrame([(order, product) for order, basket in enumerate(baskets) for product in basket],
                                  "order_id bigint, product_id bigint")
    found = {r.product_id: r for r in product_communities(lines.union(lines)).collect()}
    group = {p: r.community_id for p, r in found.items()}
    assert len(found) == 61
    for g in range(6):
        assert len({group[p] for p in range(1 + 10 * g, 11 + 10 * g)}) == 1
    assert len(set(group.values())) in (6, 7)
    sizes = Counter(group.values())
    assert all(r.products == sizes[r.community_id] and group[r.community_id] == r.community_id for r in found.values())
    planted = {p: (p - 1) // 10 if p else 0 for p in range(61)}
    assert _modularity(baskets, group) >= _modularity(baskets, planted) - 0.001


def test_products_never_bought_together_have_no_community(spark):
    lines = spark.createDataFrame([(1, 1), (2, 2), (3, None), (None, 3)], "order_id bigint, product_id bigint")
    assert product_communities(lines).collect() == []
    pair = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "order_id bigint, product_id bigint")
    assert sorted(map(tuple, product_communities(pair).collect())) == [(1, 1, 2), (2, 1, 2)]
