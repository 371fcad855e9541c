"""Category hierarchy and user clusters against brute-force recursive SQL, plus hand-built odd cases."""

import pytest

from tillroll.operators import graph as GR
from tillroll.plans import graphs as PG
from tests.oracle import assert_same_rows

CASES = [
    (PG.category_paths, GR.CATEGORY_PATHS_SQL),
    (PG.category_tree_rollup, GR.CATEGORY_TREE_ROLLUP_SQL),
    (PG.user_duplicate_clusters, GR.USER_DUPLICATE_CLUSTERS_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_graph_matches_sql(spark, request, which, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(spark, folder), sql, folder)


def test_paths_with_cycles_and_missing_parents(spark):
    cats = spark.createDataFrame(
        [(1, "A", None), (2, "B", 1), (3, "C", 2), (4, "D", 99), (5, "E", 4),
         (6, "F", 7), (7, "G", 6), (8, "H", 6), (9, "I", 9)],
        "category_id bigint, name string, parent_category_id bigint")
    got = {r.category_id: tuple(r)[1:] for r in GR.category_paths(cats).collect()}
    assert got[3] == (1, 3, "A > B > C", False)
    assert got[1] == (1, 1, "A", False)
    assert got[5] == (4, 2, "D > E", True)
    assert got[6] == (None, None, None, True)
    assert got[8] == (None, None, None, True)
    assert got[9] == (None, None, None, True)


def test_components_of_a_long_chain(spark):
    n = 200
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)] + [(500, 501)], "src bigint, dst bigint")
    comp = {r.node: r.component for r in GR.connected_components(edges).collect()}
    assert all(comp[i] == 1 for i in range(1, n + 1))
    assert comp[500] == comp[501] == 500
