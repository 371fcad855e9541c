"""The product and user marts.

Two families are built. ``product_sales_mart`` and ``user_orders_mart`` keep
the metric definitions of the original mart code, odd as some are: a
product's ``total_orders`` counts its lines, and a user's ``total_spent``
adds each order's amount once per line. The ``*_documented`` marts and their
parts give the meanings the original documentation describes: distinct
orders, each order's amount once, and favourite categories by units and by
spend.

All sums of amounts are exact in cents (:mod:`tillroll.functions.money`).
Every mart aggregates by id first and attaches descriptive columns after, so
wide text columns never enter a shuffle; this relies on the unique keys that
``check_unique`` verifies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents, exact_mean, exact_sum
from tillroll.operators.joins import ENRICHED_ORDER_LINES_SQL, enriched_order_lines, join_categories_left, product_dimension
from tillroll.operators.lines import distinct_lines

PRODUCT_MART_COLUMNS = [
    "product_id", "name", "description", "category_id", "category_name", "price",
    "total_sales", "total_orders", "avg_order_value", "max_order_value",
]

USER_MART_COLUMNS = [
    "user_id", "first_name", "last_name", "email", "phone", "total_orders", "total_spent",
    "favorite_category", "most_purchased_product_count", "highest_spent_category",
    "avg_order_value", "max_order_value",
]


def _product_rows(products: DataFrame, per_product: DataFrame, categories: DataFrame) -> DataFrame:
    attrs = products.select("product_id", "name", "description", "category_id", "price")
    return join_categories_left(attrs.join(per_product, "product_id", "inner"), categories)


def product_line_sales(lines: DataFrame) -> DataFrame:
    """Per product with a line: exact sales, line count with an order, mean and largest line."""
    return (
        distinct_lines(lines.select("order_detail_id", "order_id", "product_id", "total_price"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            exact_sum("total_price").alias("total_sales"),
            F.count("order_id").alias("total_orders"),
            F.try_divide(exact_sum("total_price"), F.count("total_price")).alias("avg_order_value"),
            F.max("total_price").alias("max_order_value"),
        )
    )


def product_sales_mart(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product that has a line, with the metrics of the original mart code.

    ``total_orders`` counts lines with an order (a product twice in one order
    counts twice); mean and maximum are over lines.
    """
    sales = product_line_sales(lines)
    return _product_rows(products, sales, categories).select(PRODUCT_MART_COLUMNS)


PRODUCT_SALES_MART_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT p.product_id, p.name, p.description, p.category_id, c.name AS category_name, p.price,
       sum(l.total_price::DECIMAL(18,2))::DOUBLE AS total_sales,
       count(l.order_id)::BIGINT AS total_orders,
       sum(l.total_price::DECIMAL(18,2))::DOUBLE / nullif(count(l.total_price), 0) AS avg_order_value,
       max(l.total_price) AS max_order_value
FROM l
JOIN products p ON p.product_id = l.product_id
LEFT JOIN product_categories c ON c.category_id = p.category_id
GROUP BY ALL
"""


def user_orders_mart(orders: DataFrame, users: DataFrame, lines: DataFrame, products: DataFrame,
                     categories: DataFrame, enriched: DataFrame | None = None) -> DataFrame:
    """One row per user with a joined order line, with the metrics of the original mart code.

    The joined rows repeat each order once per line, so ``total_spent`` and
    ``avg_order_value`` weight an order's amount by its number of lines;
    ``favorite_category`` is the category of the row with the smallest
    ``(order_id, product_id)``; ``most_purchased_product_count`` counts rows and
    ``highest_spent_category`` is the sum of line prices.

    Rows are first reduced to one per order, inside the order partitioning of
    the join, and then to one per user; a heavy buyer is pre-aggregated on the
    map side of the second step. Only each user's first product is looked up for
    its category, so no names are carried along with the lines.
    """
    e = enriched if enriched is not None else enriched_order_lines(
        orders, users, lines, products, categories, products_first=True)
    per_order = e.groupBy("user_id", "order_id").agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.sum(cents("total_amount")).alias("amount_times_lines"),
        F.count("total_amount").alias("amount_rows"),
        F.max("total_amount").alias("amount"),
        F.sum(cents("total_price")).alias("line_total"),
        F.min("product_id").alias("first_product"),
    )
    per_user = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount_times_lines").cast("double").alias("total_spent"),
        F.min_by("first_product", "order_id").alias("product_id"),
        F.sum("joined_rows").alias("most_purchased_product_count"),
        F.sum("line_total").cast("double").alias("highest_spent_category"),
        F.try_divide(F.sum("amount_times_lines").cast("double"), F.sum("amount_rows")).alias("avg_order_value"),
        F.max("amount").alias("max_order_value"),
    )
    first_category = product_dimension(products, categories).select("product_id", F.col("category_name").alias("favorite_category"))
    attrs = users.select("user_id", "first_name", "last_name", "email", "phone")
    return (attrs.join(per_user.join(first_category, "product_id", "left"), "user_id", "inner")
            .select(USER_MART_COLUMNS))


USER_ORDERS_MART_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT u.user_id, u.first_name, u.last_name, u.email, u.phone,
       count(DISTINCT o.order_id)::BIGINT AS total_orders,
       sum(o.total_amount::DECIMAL(18,2))::DOUBLE AS total_spent,
       first(c.name ORDER BY o.order_id, p.product_id) AS favorite_category,
       count(p.product_id)::BIGINT AS most_purchased_product_count,
       sum(l.total_price::DECIMAL(18,2))::DOUBLE AS highest_spent_category,
       sum(o.total_amount::DECIMAL(18,2))::DOUBLE / nullif(count(o.total_amount), 0) AS avg_order_value,
       max(o.total_amount) AS max_order_value
FROM shop_orders o
JOIN users u ON u.user_id = o.user_id
JOIN l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
LEFT JOIN product_categories c ON c.category_id = p.category_id
GROUP BY u.user_id, u.first_name, u.last_name, u.email, u.phone
"""


# ----------------------------------------------------------------- documented meanings

def product_sales_mart_documented(lines: DataFrame, products: DataFrame, categories: DataFrame,
                                  orders: DataFrame) -> DataFrame:
    """Rows and sales of ``product_sales_mart``; order count, mean and maximum over distinct orders.

    A product's orders are the distinct known orders among its lines, each
    order's ``total_amount`` counted once.
    """
    sales = product_line_sales(lines).select("product_id", "total_sales")
    product_orders = (
        lines.select("product_id", "order_id")
        .where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .distinct()
        .join(orders.select("order_id", "total_amount"), "order_id", "inner")
    )
    per_product = product_orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        exact_mean("total_amount").alias("avg_order_value"),
        F.max("total_amount").alias("max_order_value"),
    )
    rows = _product_rows(products, sales, categories)
    return (
        rows.join(per_product, "product_id", "left")
        .withColumn("total_orders", F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")))
        .select(PRODUCT_MART_COLUMNS)
    )


PRODUCT_SALES_MART_DOCUMENTED_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
sales AS (
  SELECT p.product_id, p.name, p.description, p.category_id, c.name AS category_name, p.price,
         sum(l.total_price::DECIMAL(18,2))::DOUBLE AS total_sales
  FROM l JOIN products p ON p.product_id = l.product_id
  LEFT JOIN product_categories c ON c.category_id = p.category_id
  GROUP BY ALL),
po AS (
  SELECT DISTINCT l.product_id, l.order_id FROM l WHERE l.product_id IS NOT NULL AND l.order_id IS NOT NULL),
st AS (
  SELECT po.product_id, count(*)::BIGINT AS total_orders,
         sum(o.total_amount::DECIMAL(18,2))::DOUBLE / nullif(count(o.total_amount), 0) AS avg_order_value,
         max(o.total_amount) AS max_order_value
  FROM po JOIN shop_orders o ON o.order_id = po.order_id GROUP BY po.product_id)
SELECT s.product_id, s.name, s.description, s.category_id, s.category_name, s.price, s.total_sales,
       coalesce(st.total_orders, 0)::BIGINT AS total_orders, st.avg_order_value, st.max_order_value
FROM sales s LEFT JOIN st ON st.product_id = s.product_id
"""


def user_order_totals(orders: DataFrame) -> DataFrame:
    """Per non-null ``user_id`` of the orders: count, exact total, mean and largest amount."""
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            exact_sum("total_amount").alias("total_spent"),
            exact_mean("total_amount").alias("avg_order_value"),
            F.max("total_amount").alias("max_order_value"),
        )
    )


USER_ORDER_TOTALS_SQL = """
SELECT user_id, count(*)::BIGINT AS total_orders,
       sum(total_amount::DECIMAL(18,2))::DOUBLE AS total_spent,
       sum(total_amount::DECIMAL(18,2))::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value,
       max(total_amount) AS max_order_value
FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
"""


def _top_named(per_name: DataFrame, measure: str, out_name: str) -> DataFrame:
    """Per user, the name with the largest ``measure``; ties go to the lowest name."""
    return per_name.groupBy("user_id").agg(
        F.min_by("category_name", F.struct((-F.col(measure)).alias("m"), F.col("category_name"))).alias(out_name),
        F.max(measure).alias(measure),
    )


def user_favorite_category(enriched: DataFrame) -> DataFrame:
    """Per buyer, the category name with the most units bought (names compared as stored)."""
    per_name = (
        enriched.where(F.col("category_name").isNotNull())
        .groupBy("user_id", "category_name")
        .agg(F.sum("quantity").alias("units"))
    )
    return _top_named(per_name, "units", "favorite_category").select("user_id", "favorite_category", "units")


USER_FAVORITE_CATEGORY_SQL = f"""
WITH e AS ({ENRICHED_ORDER_LINES_SQL}),
g AS (SELECT user_id, category_name, sum(quantity)::BIGINT AS units
      FROM e WHERE category_name IS NOT NULL GROUP BY ALL)
SELECT user_id, arg_min(category_name, (-units, category_name)) AS favorite_category, max(units) AS units
FROM g GROUP BY user_id
"""


def user_top_product_count(enriched: DataFrame) -> DataFrame:
    """Per buyer, the units of the product they bought most."""
    return (
        enriched.groupBy("user_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("user_id")
        .agg(F.max("units").alias("most_purchased_product_count"))
    )


USER_TOP_PRODUCT_COUNT_SQL = f"""
WITH e AS ({ENRICHED_ORDER_LINES_SQL}),
g AS (SELECT user_id, product_id, sum(quantity)::BIGINT AS units FROM e GROUP BY ALL)
SELECT user_id, max(units) AS most_purchased_product_count FROM g GROUP BY user_id
"""


def user_top_spend_category(enriched: DataFrame) -> DataFrame:
    """Per buyer, the category name with the highest exact spend (0 for all-null prices)."""
    per_name = (
        enriched.where(F.col("category_name").isNotNull())
        .groupBy("user_id", "category_name")
        .agg(F.coalesce(F.sum(cents("total_price")), F.lit(0).cast("decimal(28,2)")).alias("spend"))
    )
    return (
        _top_named(per_name, "spend", "highest_spent_category")
        .select("user_id", "highest_spent_category", F.col("spend").cast("double").alias("spend"))
    )


USER_TOP_SPEND_CATEGORY_SQL = f"""
WITH e AS ({ENRICHED_ORDER_LINES_SQL}),
g AS (SELECT user_id, category_name, coalesce(sum(total_price::DECIMAL(18,2)), 0) AS spend
      FROM e WHERE category_name IS NOT NULL GROUP BY ALL)
SELECT user_id, arg_min(category_name, (-spend, category_name)) AS highest_spent_category,
       max(spend)::DOUBLE AS spend
FROM g GROUP BY user_id
"""


def user_orders_mart_documented(orders: DataFrame, users: DataFrame, lines: DataFrame, products: DataFrame,
                                categories: DataFrame, enriched: DataFrame | None = None) -> DataFrame:
    """One row per user with an order: true order totals plus favourite, top product and top-spend category."""
    e = enriched if enriched is not None else enriched_order_lines(
        orders, users, lines, products, categories)
    attrs = users.select("user_id", "first_name", "last_name", "email", "phone")
    return (
        attrs.join(user_order_totals(orders), "user_id", "inner")
        .join(user_line_picks(e), "user_id", "left")
        .select(USER_MART_COLUMNS)
    )


def user_line_picks(enriched: DataFrame) -> DataFrame:
    """Favourite category, top product units and top-spend category per buyer from one pass over the lines.

    One chain of aggregations: per buyer and product (a product has one
    category, so its name rides along as a grouping key), then per buyer and
    category name, keeping the largest product total, then per buyer. Each
    step pre-aggregates before its shuffle, and a buyer with very many lines
    reaches the last two steps as at most one row per product. Lines of
    products without a category name count for the top product only.
    Results equal :func:`user_favorite_category`,
    :func:`user_top_product_count` and :func:`user_top_spend_category`.
    """
    per_product = (
        enriched.groupBy("user_id", "product_id", "category_name")
        .agg(F.sum("quantity").alias("units"), F.sum(cents("total_price")).alias("spend"))
    )
    per_name = (
        per_product.groupBy("user_id", "category_name")
        .agg(F.sum("units").alias("units"),
             F.coalesce(F.sum("spend"), F.lit(0).cast("decimal(28,2)")).alias("spend"),
             F.max("units").alias("top_units"))
    )
    unnamed = F.col("category_name").isNull()
    return per_name.groupBy("user_id").agg(
        F.min_by("category_name", F.struct(unnamed.alias("u"), (-F.col("units")).alias("m"), F.col("category_name")))
        .alias("favorite_category"),
        F.max("top_units").alias("most_purchased_product_count"),
        F.min_by("category_name", F.struct(unnamed.alias("u"), (-F.col("spend")).alias("m"), F.col("category_name")))
        .alias("highest_spent_category"),
    )


USER_ORDERS_MART_DOCUMENTED_SQL = f"""
WITH t AS ({USER_ORDER_TOTALS_SQL}),
f AS ({USER_FAVORITE_CATEGORY_SQL}),
p AS ({USER_TOP_PRODUCT_COUNT_SQL}),
s AS ({USER_TOP_SPEND_CATEGORY_SQL})
SELECT u.user_id, u.first_name, u.last_name, u.email, u.phone, t.total_orders, t.total_spent,
       f.favorite_category, p.most_purchased_product_count, s.highest_spent_category,
       t.avg_order_value, t.max_order_value
FROM users u JOIN t ON t.user_id = u.user_id
LEFT JOIN f ON f.user_id = u.user_id
LEFT JOIN p ON p.user_id = u.user_id
LEFT JOIN s ON s.user_id = u.user_id
"""
