"""The joins of the mart jobs.

Every join is an equi-join on a key. Dimension sides are projected to the
columns the fact side needs before joining. Adaptive execution broadcasts a
side whose measured size is small and splits hot keys, such as a best-selling
product or a heavy buyer, where both sides are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lines import distinct_lines


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, leaving the others as they are."""
    return df.withColumnsRenamed(mapping)


def category_names(categories: DataFrame) -> DataFrame:
    """``(category_id, category_name)`` pairs of the category table."""
    return rename_columns(categories.select("category_id", "name"), {"name": "category_name"})


def join_lines_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with their product's columns; lines with a null or unknown product drop out."""
    return lines.join(products, "product_id", "inner")


def join_categories_left(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name`` by ``category_id``; rows without a known category keep a null name."""
    names = category_names(categories)
    return df.join(names, "category_id", "left")


def join_orders_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with their buyer's columns; orders with a null or unknown user drop out."""
    return orders.join(users, "user_id", "inner")


def join_orders_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order repeated once per line; orders without lines and lines without an order drop out."""
    return orders.join(lines, "order_id", "inner")


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``(product_id, category_id, category_name)`` for every product."""
    return join_categories_left(products.select("product_id", "category_id"), categories)


def known_buyer_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose ``user_id`` names an existing user (a semi join: users are not repeated)."""
    keys = users.select("user_id")
    return orders.join(keys, "user_id", "left_semi")


ENRICHED_COLUMNS = [
    "order_detail_id", "order_id", "user_id", "order_date", "status", "total_amount",
    "product_id", "category_id", "category_name", "quantity", "price_per_unit", "total_price",
]


def enriched_order_lines(orders: DataFrame, users: DataFrame, lines: DataFrame, products: DataFrame,
                         categories: DataFrame, products_first: bool = False) -> DataFrame:
    """One row per distinct line with its order, a known buyer, a known product and its category.

    Lines are deduplicated inside the ``order_id`` partitioning that the join
    with orders needs, so the line table is shuffled once for both. With
    ``products_first`` that join comes last. The rows then stay partitioned by
    order, and an aggregation per order needs no shuffle of its own.
    """
    order_cols = known_buyer_orders(
        orders.select("order_id", "user_id", "order_date", "status", "total_amount"), users
    )
    line_cols = lines.select("order_detail_id", "order_id", "product_id", "quantity", "price_per_unit", "total_price") \
        .where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    dims = product_dimension(products, categories)
    if products_first:
        known = distinct_lines(join_lines_products(line_cols, dims), cluster_by="order_id")
        return join_orders_lines(order_cols, known).select(ENRICHED_COLUMNS)
    with_orders = join_orders_lines(order_cols, distinct_lines(line_cols, cluster_by="order_id"))
    return with_orders.join(dims, "product_id", "inner").select(ENRICHED_COLUMNS)


ENRICHED_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT l.order_detail_id, l.order_id, o.user_id, o.order_date, o.status, o.total_amount,
       l.product_id, p.category_id, c.name AS category_name, l.quantity, l.price_per_unit, l.total_price
FROM l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN users u ON u.user_id = o.user_id
JOIN products p ON p.product_id = l.product_id
LEFT JOIN product_categories c ON c.category_id = p.category_id
"""
