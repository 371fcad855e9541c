"""Single steps of the mart jobs, each runnable on its own over the stored tables.

The marts chain these steps; running one alone shows its rows (and its plan)
without the rest of the mart. Each step reads only the columns it needs, so
the Parquet scans are pruned to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.operators import joins as J
from tillroll.operators import marts as M
from tillroll.operators.lines import distinct_lines
from tillroll.plans.common import load


def category_names(spark: SparkSession, source) -> DataFrame:
    """The category table with ``name`` renamed to ``category_name``."""
    (categories,) = load(spark, source, "product_categories")
    return J.rename_columns(categories, {"name": "category_name"})


CATEGORY_NAMES_SQL = """
SELECT category_id, name AS category_name, parent_category_id FROM product_categories
"""


def lines_with_products(spark: SparkSession, source) -> DataFrame:
    """Every stored line with its product's name, category and price; lines of unknown products drop out."""
    lines, products = load(spark, source, "order_details", "products")
    return J.join_lines_products(
        lines.select("order_detail_id", "order_id", "product_id", "quantity", "total_price"),
        products.select("product_id", "name", "category_id", "price"),
    )


LINES_WITH_PRODUCTS_SQL = """
SELECT l.product_id, l.order_detail_id, l.order_id, l.quantity, l.total_price, p.name, p.category_id, p.price
FROM order_details l JOIN products p ON p.product_id = l.product_id
"""


def products_with_category(spark: SparkSession, source) -> DataFrame:
    """Every product with its category name, null when it has no known category."""
    products, categories = load(spark, source, "products", "product_categories")
    return J.join_categories_left(products.select("product_id", "name", "category_id"), categories)


PRODUCTS_WITH_CATEGORY_SQL = """
SELECT p.category_id, p.product_id, p.name, c.name AS category_name
FROM products p LEFT JOIN product_categories c ON c.category_id = p.category_id
"""


def orders_with_buyers(spark: SparkSession, source) -> DataFrame:
    """Every order with its buyer's name and e-mail; orders of unknown buyers drop out."""
    orders, users = load(spark, source, "shop_orders", "users")
    return J.join_orders_users(
        orders.select("order_id", "user_id", "order_date", "status", "total_amount"),
        users.select("user_id", "first_name", "last_name", "email"),
    )


ORDERS_WITH_BUYERS_SQL = """
SELECT o.user_id, o.order_id, o.order_date, o.status, o.total_amount, u.first_name, u.last_name, u.email
FROM shop_orders o JOIN users u ON u.user_id = o.user_id
"""


def orders_with_lines(spark: SparkSession, source) -> DataFrame:
    """Each order repeated once per stored line; orders without lines drop out."""
    orders, lines = load(spark, source, "shop_orders", "order_details")
    return J.join_orders_lines(
        orders.select("order_id", "user_id", "total_amount"),
        lines.select("order_detail_id", "order_id", "product_id", "total_price"),
    )


ORDERS_WITH_LINES_SQL = """
SELECT o.order_id, o.user_id, o.total_amount, l.order_detail_id, l.product_id, l.total_price
FROM shop_orders o JOIN order_details l ON l.order_id = o.order_id
"""


def product_line_sales(spark: SparkSession, source) -> DataFrame:
    """Per product with a line: exact sum, count with an order, mean and largest line price."""
    (lines,) = load(spark, source, "order_details")
    return M.product_line_sales(lines)


PRODUCT_LINE_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT product_id,
       sum(total_price::DECIMAL(18,2))::DOUBLE AS total_sales,
       count(order_id)::BIGINT AS total_orders,
       sum(total_price::DECIMAL(18,2))::DOUBLE / nullif(count(total_price), 0) AS avg_order_value,
       max(total_price) AS max_order_value
FROM l WHERE product_id IS NOT NULL GROUP BY product_id
"""


def products_sold(spark: SparkSession, source) -> DataFrame:
    """The groups of the product mart: every product with a line, with its name, description, category and price."""
    lines, products = load(spark, source, "order_details", "products")
    return products.select("product_id", "name", "description", "category_id", "price") \
        .join(lines.select("product_id"), "product_id", "left_semi")


PRODUCTS_SOLD_SQL = """
SELECT product_id, name, description, category_id, price FROM products
WHERE product_id IN (SELECT product_id FROM order_details WHERE product_id IS NOT NULL)
"""


def product_line_counts(spark: SparkSession, source) -> DataFrame:
    """Per product: its lines, those that name an order and those with a price."""
    (lines,) = load(spark, source, "order_details")
    return distinct_lines(lines.select("order_detail_id", "order_id", "product_id", "total_price")) \
        .where("product_id IS NOT NULL").groupBy("product_id") \
        .agg(F.count(F.lit(1)).alias("lines"), F.count("order_id").alias("with_order"),
             F.count("total_price").alias("with_price"))


PRODUCT_LINE_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT product_id, count(*)::BIGINT AS lines, count(order_id)::BIGINT AS with_order,
       count(total_price)::BIGINT AS with_price
FROM l WHERE product_id IS NOT NULL GROUP BY product_id
"""


def order_mean_line(spark: SparkSession, source) -> DataFrame:
    """Per order: the mean price of its lines, an exact sum over a count; null if no line has a price."""
    (lines,) = load(spark, source, "order_details")
    return distinct_lines(lines.select("order_detail_id", "order_id", "total_price"), cluster_by="order_id") \
        .where("order_id IS NOT NULL").groupBy("order_id") \
        .agg(F.try_divide(exact_sum("total_price"), F.count("total_price")).alias("mean_line"))


ORDER_MEAN_LINE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT order_id, sum(total_price::DECIMAL(18,2))::DOUBLE / nullif(count(total_price), 0) AS mean_line
FROM l WHERE order_id IS NOT NULL GROUP BY order_id
"""


def user_largest_order(spark: SparkSession, source) -> DataFrame:
    """Per buyer: the largest amount and the latest date among their orders."""
    (orders,) = load(spark, source, "shop_orders")
    return orders.where("user_id IS NOT NULL").groupBy("user_id") \
        .agg(F.max("total_amount").alias("largest_amount"), F.max("order_date").alias("last_order"))


USER_LARGEST_ORDER_SQL = """
SELECT user_id, max(total_amount) AS largest_amount, max(order_date) AS last_order
FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_distinct_orders(spark: SparkSession, source) -> DataFrame:
    """Per buyer, the exact number of distinct orders that have at least one line."""
    orders, lines = load(spark, source, "shop_orders", "order_details")
    joined = J.join_orders_lines(
        orders.select("order_id", "user_id").where(F.col("user_id").isNotNull()),
        lines.select("order_id"),
    )
    return joined.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders_with_lines"))


USER_DISTINCT_ORDERS_SQL = """
SELECT o.user_id, count(DISTINCT o.order_id)::BIGINT AS orders_with_lines
FROM shop_orders o JOIN order_details l ON l.order_id = o.order_id
WHERE o.user_id IS NOT NULL GROUP BY o.user_id
"""


def user_first_line_category(spark: SparkSession, source) -> DataFrame:
    """Per buyer, the category name of the line with the smallest ``(order_id, product_id)``.

    The name may be null; a null name on that line is kept, not skipped.
    """
    orders, users, lines, products, categories = load(
        spark, source, "shop_orders", "users", "order_details", "products", "product_categories")
    e = J.enriched_order_lines(orders, users, lines, products, categories)
    return e.groupBy("user_id").agg(
        F.min_by("category_name", F.struct("order_id", "product_id")).alias("first_category"))


USER_FIRST_LINE_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT o.user_id, first(c.name ORDER BY o.order_id, p.product_id) AS first_category
FROM shop_orders o
JOIN users u ON u.user_id = o.user_id
JOIN l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
LEFT JOIN product_categories c ON c.category_id = p.category_id
GROUP BY o.user_id
"""

