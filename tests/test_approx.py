"""Approximate aggregates within their error bounds of the exact answers."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx as AP
from tillroll.plans import approximate as PX
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_buyers_within_error(spark, request, which):
    folder = request.getfixturevalue(which)
    _, exact = duckdb_rows(AP.APPROX_DISTINCT_BUYERS_EXACT_SQL, folder)
    exact = dict(exact)
    got = {r.product_id: r.buyers_estimate for r in PX.approx_distinct_buyers_per_product(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = sorted(abs(got[p] - exact[p]) / exact[p] for p in exact)
    assert errors[-1] <= 0.25
    assert errors[int(0.95 * len(errors)) - 1] <= 0.10


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = duckdb_rows("SELECT date_trunc('month', order_date)::DATE, list(total_amount) FROM shop_orders "
                          "WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1", folder)
    amounts = {m: sorted(v) for m, v in rows}
    got = PX.approx_order_value_quantiles(spark, folder).collect()
    assert {r.order_month for r in got} == set(amounts)
    for r in got:
        vals = amounts[r.order_month]
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_heavy_hitters(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = duckdb_rows("WITH l AS (SELECT DISTINCT order_detail_id, product_id FROM order_details "
                          "WHERE product_id IS NOT NULL) SELECT product_id, count(*) FROM l GROUP BY 1", folder)
    counts = dict(rows)
    total = sum(counts.values())
    got = {r.product_id: r.lines_estimate for r in PX.approx_top_products(spark, folder).collect()}
    assert {p for p, k in counts.items() if k >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


def test_purchases_are_gathered_by_product_before_they_are_sketched(spark):
    # Made-up purchases: each file holds lines of all products.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = session.range(40_000).select(F.col("id").alias("order_id"), (F.col("id") % 1_000).alias("product_id"))
    got = AP.approx_distinct_buyers_per_product(lines, session.range(40_000).selectExpr("id AS order_id", "id AS user_id"))
    assert got.count() == 1_000
    assert got.agg(F.min("buyers_estimate")).first()[0] > 30
    assert "REBALANCE_PARTITIONS_BY_COL" in got._jdf.queryExecution().executedPlan().toString()
