"""The marts against their reference SQL on the sf0.01 tables and on the odd tables."""

import re

import pytest

from tillroll.operators import joins as J
from tillroll.operators import marts as M
from tillroll.plans import marts as P
from tests.oracle import assert_same_rows

CASES = [
    (P.build_product_sales_mart, M.PRODUCT_SALES_MART_SQL),
    (P.build_user_orders_mart, M.USER_ORDERS_MART_SQL),
    (P.product_sales_mart_documented, M.PRODUCT_SALES_MART_DOCUMENTED_SQL),
    (P.enriched_order_lines, J.ENRICHED_ORDER_LINES_SQL),
    (P.user_order_totals, M.USER_ORDER_TOTALS_SQL),
    (P.user_favorite_category, M.USER_FAVORITE_CATEGORY_SQL),
    (P.user_top_product_count, M.USER_TOP_PRODUCT_COUNT_SQL),
    (P.user_top_spend_category, M.USER_TOP_SPEND_CATEGORY_SQL),
    (P.build_user_orders_mart_documented, M.USER_ORDERS_MART_DOCUMENTED_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_mart_matches_sql(spark, request, which, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(spark, folder), sql, folder)


def test_user_mart_adds_up_orders_where_their_lines_are(spark, sf001):
    joins = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(joins)
    spark.conf.set(joins, "-1")
    try:
        plan = P.build_user_orders_mart(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(joins, before)
    assert "hashpartitioning(order_id#" in plan and not re.search(r"hashpartitioning\(user_id#\d+L?, order_id#", plan)
