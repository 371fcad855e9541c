"""What the marts leave out, so that their totals can be reconciled with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents
from tillroll.operators.lines import distinct_lines


def mart_coverage_report(lines: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders and money per mart and outcome: ``included``, or the first reason why the mart lacks them.

    Orders without lines count for the user mart only. One pass over the lines
    serves both marts: they are summed up per pair of outcomes first.
    """
    present = F.lit(True)
    buyers = users.select("user_id", present.alias("_user"))
    placed = orders.select("order_id", "user_id", "total_amount").join(buyers, "user_id", "left") \
        .select("order_id", "_user", "total_amount", present.alias("_order"))
    known = products.select("product_id", present.alias("_product"))
    items = distinct_lines(lines.select("order_detail_id", "order_id", "product_id", "total_price"), cluster_by="order_id")
    joined = items.withColumn("_line", present).join(placed, "order_id", "full").join(known, "product_id", "left")

    no_line = F.col("_line").isNull()
    product = F.when(F.col("_product").isNull(), "no_product").otherwise("included")
    by_user = (F.when(no_line, "order_without_line").when(F.col("_order").isNull(), "no_order")
               .when(F.col("_user").isNull(), "no_user").otherwise(product))
    sums = joined.groupBy(F.when(~no_line, product).alias("_product_outcome"), by_user.alias("_user_outcome")).agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(cents(F.when(no_line, F.col("total_amount")).otherwise(F.col("total_price")))).alias("_amount"))
    marts = F.array(*[F.struct(F.lit(mart).alias("mart"), F.col(outcome).alias("outcome")) for mart, outcome in (
        ("product_sales_mart", "_product_outcome"), ("user_orders_mart", "_user_outcome"))])
    return (sums.select(F.inline(marts), "_items", "_amount").where("outcome IS NOT NULL").groupBy("mart", "outcome")
            .agg(F.sum("_items").alias("items"), F.coalesce(F.sum("_amount").cast("double"), F.lit(0.0)).alias("amount")))


MART_COVERAGE_REPORT_SQL = """
WITH l AS (SELECT DISTINCT order_detail_id, order_id, product_id, total_price FROM order_details),
j AS (
  SELECT l.total_price, p.product_id IS NOT NULL AS product, o.order_id IS NOT NULL AS placed, u.user_id IS NOT NULL AS buyer
  FROM l LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN shop_orders o ON o.order_id = l.order_id LEFT JOIN users u ON u.user_id = o.user_id),
r AS (
  SELECT 'product_sales_mart' AS mart, CASE WHEN product THEN 'included' ELSE 'no_product' END AS outcome, total_price AS money FROM j
  UNION ALL
  SELECT 'user_orders_mart', CASE WHEN NOT placed THEN 'no_order' WHEN NOT buyer THEN 'no_user'
                                  WHEN NOT product THEN 'no_product' ELSE 'included' END, total_price FROM j
  UNION ALL
  SELECT 'user_orders_mart', 'order_without_line', total_amount FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = o.order_id))
SELECT mart, outcome, count(*)::BIGINT AS items, coalesce(sum(money::DECIMAL(18,2)), 0)::DOUBLE AS amount
FROM r GROUP BY mart, outcome
"""
