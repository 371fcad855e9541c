"""Which pending orders the stock can serve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_ws
from tillroll.operators.lines import distinct_lines
from tillroll.operators.windows import running_totals


def allocate_stock(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Give each line of a pending order its units, or what older orders left of the product's stock.

    Orders without a date come last. A product that is unknown or has no stock
    figure has no stock. Returns ``order_detail_id``, ``order_id``,
    ``product_id``, ``units`` and ``allocated_units``. The lines of a product are
    summed up in order over several tasks, so a best seller isn't one task's work.
    """
    pending = orders.where(F.lower(strip_ws("status")) == "pending") \
        .select("order_id", "order_date", F.col("order_date").isNull().alias("_undated"))
    units = F.greatest(F.col("quantity"), F.lit(0)).cast("bigint").alias("units")
    waiting = distinct_lines(lines.where("order_id IS NOT NULL"), cluster_by="order_id").join(pending, "order_id") \
        .select("order_detail_id", "order_id", "product_id", "order_date", "_undated", units)
    queued = running_totals(waiting, "product_id", ["_undated", "order_date", "order_id", "order_detail_id"], "units", "_upto")
    stock = products.select("product_id", F.greatest(F.col("stock_quantity"), F.lit(0)).alias("_stock"))
    left = F.coalesce("_stock", F.lit(0)) - (F.col("_upto") - F.col("units"))
    return queued.join(stock, "product_id", "left").select(
        "order_detail_id", "order_id", "product_id", "units",
        F.least("units", F.greatest(left, F.lit(0))).cast("bigint").alias("allocated_units"))


def order_fulfilment(allocated: DataFrame) -> DataFrame:
    """Per order: the units it needs, those it got and whether that is all."""
    return allocated.groupBy("order_id").agg(F.sum("units").alias("units"), F.sum("allocated_units").alias("allocated_units")) \
        .withColumn("can_ship", F.col("units") == F.col("allocated_units"))


PENDING_ORDER_FULFILMENT_SQL = """
WITH l AS (SELECT DISTINCT order_detail_id, order_id, product_id, greatest(quantity, 0) AS units FROM order_details),
q AS (
  SELECT l.*, greatest(coalesce(p.stock_quantity, 0), 0) AS stock,
         sum(l.units) OVER (PARTITION BY l.product_id ORDER BY o.order_date NULLS LAST, l.order_id, l.order_detail_id
                            ROWS UNBOUNDED PRECEDING) - l.units AS earlier
  FROM l JOIN shop_orders o ON o.order_id = l.order_id LEFT JOIN products p ON p.product_id = l.product_id
  WHERE lower(trim(o.status, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'pending'),
a AS (SELECT order_id, units, least(units, greatest(stock - earlier, 0)) AS got FROM q)
SELECT order_id, sum(units)::BIGINT AS units, sum(got)::BIGINT AS allocated_units, sum(units) = sum(got) AS can_ship
FROM a GROUP BY order_id
"""
