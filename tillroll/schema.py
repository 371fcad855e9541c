"""Declared schemas and constraints of the shop tables.

Each table is a flat relation whose first column is its key. The declared
constraints (required columns, unique columns, references and text length
limits) are not enforced by the storage formats Spark writes, so they are
checked explicitly by :mod:`tillroll.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("first_name", T.StringType(), False),
        T.StructField("last_name", T.StringType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("phone", T.StringType(), True),
        T.StructField("registration_date", T.TimestampNTZType(), True),
        T.StructField("loyalty_status", T.StringType(), True),
    ]
)

PRODUCT_CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("parent_category_id", T.LongType(), True),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("price", T.DoubleType(), False),
        T.StructField("stock_quantity", T.IntegerType(), False),
        T.StructField("creation_date", T.TimestampNTZType(), True),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("order_date", T.TimestampNTZType(), True),
        T.StructField("total_amount", T.DoubleType(), False),
        T.StructField("status", T.StringType(), True),
        T.StructField("delivery_date", T.TimestampNTZType(), True),
    ]
)

ORDER_DETAILS = T.StructType(
    [
        T.StructField("order_detail_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("price_per_unit", T.DoubleType(), False),
        T.StructField("total_price", T.DoubleType(), False),
    ]
)

ORDER_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("order_id", T.LongType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("changed_at", T.TimestampNTZType(), False),
        T.StructField("captured_at", T.TimestampNTZType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("delivery_date", T.TimestampNTZType(), True),
    ]
)

# The five shop tables, parents before children (the order a load appends them in).
SHOP_TABLES: dict[str, T.StructType] = {
    "product_categories": PRODUCT_CATEGORIES,
    "users": USERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_details": ORDER_DETAILS,
}

ALL_TABLES: dict[str, T.StructType] = {**SHOP_TABLES, "order_changes": ORDER_CHANGES}

# The order in which reports list the five shop tables.
REPORT_ORDER = ["users", "product_categories", "products", "shop_orders", "order_details"]


def key_of(table: str) -> str:
    """Name of the key column (always the first column) of a table."""
    return ALL_TABLES[table].fields[0].name


def required_columns(table: str) -> list[str]:
    """Columns declared NOT NULL, the key first."""
    return [f.name for f in SHOP_TABLES[table].fields if not f.nullable]


# Columns declared unique besides each table's key.
UNIQUE_COLUMNS: dict[str, list[str]] = {
    "users": ["user_id", "email"],
    "product_categories": ["category_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id"],
    "order_details": ["order_detail_id"],
}

# Declared references: (table, column) -> (referenced table, referenced column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("shop_orders", "user_id", "users", "user_id"),
    ("products", "category_id", "product_categories", "category_id"),
    ("product_categories", "parent_category_id", "product_categories", "category_id"),
    ("order_details", "order_id", "shop_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
]

# Declared maximum text lengths, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "users": {"first_name": 50, "last_name": 50, "email": 100, "phone": 30, "loyalty_status": 20},
    "product_categories": {"name": 100},
    "products": {"name": 100, "description": 255},
    "shop_orders": {"status": 20},
}

# Columns whose omitted values the store fills with the load time.
CREATION_TIMESTAMPS: dict[str, list[str]] = {
    "users": ["registration_date"],
    "products": ["creation_date"],
    "shop_orders": ["order_date"],
}
