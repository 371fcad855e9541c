"""Approximate aggregates for when an exact answer costs more than it is worth.

Distinct buyers use HyperLogLog++ sketches and quantiles the Greenwald-Khanna
summaries of ``percentile_approx``; both are merged map-side, so every group
costs a small fixed-size buffer however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import month_start
from tillroll.operators.lines import distinct_lines
from tillroll.session import checkpoint_dir


def approx_distinct_buyers_per_product(lines: DataFrame, orders: DataFrame, relative_sd: float = 0.03) -> DataFrame:
    """Estimated number of distinct buyers of each product (relative standard deviation ``relative_sd``).

    Repeated lines do not change a distinct count, so lines are not deduplicated.
    A task keeps a sketch of over 1 KB for each product it meets, so purchases are
    first gathered by product; those of a best seller still go to several tasks.
    """
    buyers = orders.select("order_id", "user_id").where(F.col("user_id").isNotNull())
    return (
        lines.select("order_id", "product_id").where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .join(buyers, "order_id")
        .select("product_id", "user_id", F.xxhash64("product_id").alias("_deal")).hint("rebalance", "_deal")
        .groupBy("product_id")
        .agg(F.approx_count_distinct("user_id", relative_sd).cast("double").alias("buyers_estimate"))
    )


APPROX_DISTINCT_BUYERS_EXACT_SQL = """
SELECT l.product_id, count(DISTINCT o.user_id)::DOUBLE AS buyers
FROM order_details l JOIN shop_orders o ON o.order_id = l.order_id
WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL GROUP BY l.product_id
"""


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact order count and approximate 50th, 90th and 99th percentile amounts.

    The rank error is at most ``1 / accuracy`` of the month's orders.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("order_month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products carrying at least ``min_share`` of all distinct lines with a product, with their line counts.

    Per-product counts are combined map-side, so the final shuffle carries one
    row per product and partition; the counts reported are exact, well inside
    the allowed error. They are kept, one row per product, while their total is taken.
    """
    checkpoint_dir(lines.sparkSession)
    counted = (
        distinct_lines(lines.select("order_detail_id", "product_id"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
        .checkpoint(eager=True)
    )
    total = counted.agg(F.sum("lines_estimate")).first()[0] or 0
    return counted.where(F.col("lines_estimate") >= F.lit(min_share * total)) \
        .select("product_id", F.col("lines_estimate").cast("double"))


APPROX_TOP_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT order_detail_id, product_id FROM order_details WHERE product_id IS NOT NULL),
c AS (SELECT product_id, count(*) AS k FROM l GROUP BY product_id)
SELECT product_id, k::DOUBLE AS lines_estimate FROM c WHERE k >= 0.01 * (SELECT count(*) FROM l)
"""
