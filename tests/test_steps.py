"""Each single step of the marts, run alone, against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from tillroll.plans import steps
from tests.oracle import assert_same_rows

CASES = [
    (steps.category_names, steps.CATEGORY_NAMES_SQL),
    (steps.lines_with_products, steps.LINES_WITH_PRODUCTS_SQL),
    (steps.products_with_category, steps.PRODUCTS_WITH_CATEGORY_SQL),
    (steps.orders_with_buyers, steps.ORDERS_WITH_BUYERS_SQL),
    (steps.orders_with_lines, steps.ORDERS_WITH_LINES_SQL),
    (steps.product_line_sales, steps.PRODUCT_LINE_SALES_SQL),
    (steps.products_sold, steps.PRODUCTS_SOLD_SQL),
    (steps.product_line_counts, steps.PRODUCT_LINE_COUNTS_SQL),
    (steps.order_mean_line, steps.ORDER_MEAN_LINE_SQL),
    (steps.user_largest_order, steps.USER_LARGEST_ORDER_SQL),
    (steps.user_distinct_orders, steps.USER_DISTINCT_ORDERS_SQL),
    (steps.user_first_line_category, steps.USER_FIRST_LINE_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_first_line_category_keeps_a_null_name(spark, tmp_path):
    # Made-up rows: buyer 1's first line (order 10, product 5) has a product with no category.
    folder = str(tmp_path)
    spark.createDataFrame([(1, "a", "b", "a@x", None, None, None)],
                          "user_id bigint, first_name string, last_name string, email string, phone string, "
                          "registration_date timestamp, loyalty_status string").write.parquet(f"{folder}/users.parquet")
    spark.createDataFrame([(10, 1, None, 5.0, "Pending", None), (11, 1, None, 7.0, "Pending", None)],
                          "order_id bigint, user_id bigint, order_date timestamp, total_amount double, "
                          "status string, delivery_date timestamp").write.parquet(f"{folder}/shop_orders.parquet")
    spark.createDataFrame([(100, 10, 5, 1, 5.0, 5.0), (101, 11, 6, 1, 7.0, 7.0)],
                          "order_detail_id bigint, order_id bigint, product_id bigint, quantity int, "
                          "price_per_unit double, total_price double").write.parquet(f"{folder}/order_details.parquet")
    spark.createDataFrame([(5, "p5", None, None, 5.0, 10, None), (6, "p6", None, 1, 7.0, 10, None)],
                          "product_id bigint, name string, description string, category_id bigint, price double, "
                          "stock_quantity int, creation_date timestamp").write.parquet(f"{folder}/products.parquet")
    spark.createDataFrame([(1, "Toys", None)], "category_id bigint, name string, parent_category_id bigint") \
        .write.parquet(f"{folder}/product_categories.parquet")
    rows = steps.user_first_line_category(spark, folder).collect()
    assert [(r.user_id, r.first_category) for r in rows] == [(1, None)]
