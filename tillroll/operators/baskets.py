"""Market-basket analysis over orders: co-purchased pairs, association rules and frequent itemsets.

A basket is the set of distinct products on an order's lines. Pairs are
counted by joining each order's products with each other, which costs the
square of a basket's size and nothing more. Frequent itemsets of any size are
mined with Spark's parallel FP-Growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct ``(order_id, product_id)`` pairs of lines with both set; repeats within an order count once."""
    return lines.select("order_id", "product_id") \
        .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).distinct()


def baskets(lines: DataFrame) -> DataFrame:
    """One row per basket: ``(order_id, items)`` with the distinct products of the order."""
    return basket_items(lines).groupBy("order_id").agg(F.collect_list("product_id").alias("items"))


def frequent_itemsets(lines: DataFrame, min_count: int | None = None, min_share: float = 0.002) -> DataFrame:
    """Every set of products contained in at least ``min_count`` baskets, with its basket count.

    Without ``min_count`` the threshold is ``max(2, ceil(min_share * N))`` for
    ``N`` baskets. ``items`` is sorted ascending.
    """
    b = baskets(lines)
    n = b.count()
    if min_count is None:
        min_count = max(2, math.ceil(min_share * n - 1e-9))
    if n == 0:
        return b.sparkSession.createDataFrame([], "items array<bigint>, size int, orders bigint")
    # FP-Growth keeps itemsets with count >= ceil(minSupport * N); half a basket below the
    # threshold makes that ceiling exactly min_count.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0,
                     numPartitions=b.rdd.getNumPartitions()).fit(b)
    return model.freqItemsets.select(
        F.sort_array("items").alias("items"), F.size("items").alias("size"), F.col("freq").alias("orders"))


def product_pair_cooccurrence(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` baskets."""
    items = basket_items(lines)
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    return a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b") \
        .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def product_association_rules(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Rules ``a -> b`` in both directions for every co-purchased pair, with support, confidence and lift."""
    items = basket_items(lines)
    n = items.select("order_id").distinct().count()
    per_item = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("item_orders"))
    pairs = product_pair_cooccurrence(lines, min_orders)
    both = pairs.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "orders") \
        .union(pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "orders"))
    a = per_item.select(F.col("product_id").alias("antecedent"), F.col("item_orders").alias("a_orders"))
    c = per_item.select(F.col("product_id").alias("consequent"), F.col("item_orders").alias("c_orders"))
    confidence = F.col("orders") / F.col("a_orders")
    return (
        both.join(a, "antecedent").join(c, "consequent")
        .select("antecedent", "consequent", F.col("orders").alias("pair_orders"),
                (F.col("orders") / F.lit(float(n))).alias("support"),
                confidence.alias("confidence"),
                (confidence / (F.col("c_orders") / F.lit(float(n)))).alias("lift"))
    )


PRODUCT_ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
i AS (SELECT product_id, count(*) AS k FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS c, count(*) AS k
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.a AS antecedent, p.c AS consequent, p.k::BIGINT AS pair_orders, p.k / n.n AS support,
       p.k / ia.k AS confidence, (p.k / ia.k) / (ic.k / n.n) AS lift
FROM p JOIN i ia ON ia.product_id = p.a JOIN i ic ON ic.product_id = p.c, n
"""
