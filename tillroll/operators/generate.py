"""Seeded generation of the five related shop tables at any size.

Every value is a pure function of ``(seed, table.column, row number)``
through Spark's built-in 64-bit ``xxhash64``, so the output does not depend
on the number of partitions or tasks, and any slice of a table can be
regenerated on its own. Tables are built with ``spark.range`` and column
expressions only; nothing passes through the driver.

Scale 1 gives the original application's sizes: at most 1,500 users (drawn
candidates whose e-mail repeats an earlier one are skipped, keeping the
first), 50 categories, 1,000 products, 1,000 orders and 2,000 order lines.
Keys are dense from 1 in insertion order; references pick a parent key
uniformly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators.prepare import apply_defaults, dedup_keep_first, dense_sequence
from tillroll.session import checkpoint_dir

# Given names drawn for users.
FIRST_NAMES = [
    "Anna", "Boris", "Clara", "Daniel", "Elena", "Felix", "Greta", "Hugo", "Irina", "Jonas",
    "Katya", "Leon", "Maria", "Nikolai", "Olga", "Pavel", "Quinn", "Rosa", "Sergei", "Tamara",
    "Ulrich", "Vera", "Wanda", "Xenia", "Yuri", "Zoe", "Ines", "Omar", "Lena", "Marek",
]
# Family names drawn for users.
LAST_NAMES = [
    "Ivanova", "Petrov", "Schmidt", "Novak", "Kowalski", "Garcia", "Rossi", "Dubois", "Jensen", "Horvat",
    "Smirnov", "Weber", "Lindqvist", "Moreau", "Silva", "Bauer", "Kuznetsov", "Nilsen", "Popescu", "Varga",
    "Fischer", "Costa", "Sokolov", "Meyer", "Larsen", "Orlov", "Keller", "Santos", "Zielinski", "Brandt",
]
# Mail domains of generated e-mail addresses.
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example", "shop.example"]
# Loyalty tiers.
LOYALTY_TIERS = ["Gold", "Silver", "Bronze"]
# Words product names and descriptions are made of.
WORDS = [
    "amber", "brisk", "cedar", "delta", "ember", "fable", "glint", "harbor", "iris", "jade",
    "kestrel", "lumen", "maple", "nimbus", "onyx", "pebble", "quartz", "raven", "sable", "tundra",
    "umber", "velvet", "willow", "xenon", "yarrow", "zephyr", "basalt", "cobalt", "dune", "flint",
]
ORDER_STATUSES = ["Pending", "Completed", "Shipped"]

BASE_SIZES = {"users": 1500, "product_categories": 50, "products": 1000, "shop_orders": 1000, "order_details": 2000}

# Rows that one task generates at most.
ROWS_PER_TASK = 500_000


def draw(seed: int, name: str, row: Column) -> Column:
    """A non-negative 64-bit draw for column ``name`` of row ``row``."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(name), row) % F.lit(1 << 62))


def uniform_int(seed: int, name: str, row: Column, lo: int, hi: int) -> Column:
    """Uniform integer in ``[lo, hi]``."""
    return (F.lit(lo) + F.pmod(draw(seed, name, row), F.lit(hi - lo + 1))).cast("int")


def uniform_cents(seed: int, name: str, row: Column, lo: float, hi: float) -> Column:
    """Uniform amount in ``[lo, hi]`` rounded to whole cents, as a double."""
    c_lo, c_hi = round(lo * 100), round(hi * 100)
    return ((F.lit(c_lo) + F.pmod(draw(seed, name, row), F.lit(c_hi - c_lo + 1))).cast("decimal(18,0)")
            / F.lit(100)).cast("decimal(18,2)").cast("double")


def pick(seed: int, name: str, row: Column, values: list[str]) -> Column:
    """Uniform choice from ``values``."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, name, row), F.lit(len(values))) + 1).cast("int"))


def pick_by_share(seed: int, name: str, row: Column, shares: dict[str, int]) -> Column:
    """Choice among the keys of ``shares``, each as likely as its part of their sum."""
    drawn, below, choice = F.pmod(draw(seed, name, row), F.lit(max(1, sum(shares.values())))), 0, F
    for value, share in shares.items():
        below += share
        choice = choice.when(drawn < below, value)
    return choice


def pick_key(seed: int, name: str, row: Column, parents: int) -> Column:
    """Uniform choice among dense parent keys ``1..parents``."""
    return (F.lit(1) + F.pmod(draw(seed, name, row), F.lit(max(parents, 1)))).cast("bigint")


def _words(seed: int, name: str, row: Column, n_words: int) -> Column:
    return F.concat_ws(" ", *[pick(seed, f"{name}#{i}", row, WORDS) for i in range(n_words)])


def _size(base: int, scale: float) -> int:
    return max(1, int(round(base * scale)))


def _ids(spark: SparkSession, n: int) -> DataFrame:
    """``id`` from 1 to ``n``; more rows give more tasks, not larger ones."""
    return spark.range(1, n + 1, 1, max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK)))


def generate_users(spark: SparkSession, scale: float = 1.0, seed: int = 0, as_of=None,
                   tiers: dict[str, int] | None = None) -> DataFrame:
    """Users with unique e-mails: candidates repeating an earlier e-mail are skipped, keys dense from 1.

    The e-mail space grows with the scale but stays small enough that some
    candidates collide, as drawing fake addresses does. ``tiers`` gives the share
    of each loyalty tier; without it all are equally likely.
    """
    n = _size(BASE_SIZES["users"], scale)
    space = max(10, n * 4)
    r = F.col("id")
    candidates = _ids(spark, n).select(
        F.col("id").alias("_candidate"),
        pick(seed, "users.first_name", r, FIRST_NAMES).alias("first_name"),
        pick(seed, "users.last_name", r, LAST_NAMES).alias("last_name"),
        F.format_string("%s.%s%d@%s",
                        F.lower(pick(seed, "users.first_name", r, FIRST_NAMES)),
                        F.lower(pick(seed, "users.last_name", r, LAST_NAMES)),
                        F.pmod(draw(seed, "users.email", r), F.lit(space)),
                        pick(seed, "users.domain", r, EMAIL_DOMAINS)).alias("email"),
        F.format_string("+1-555-%03d-%04d", uniform_int(seed, "users.phone_a", r, 0, 999),
                        uniform_int(seed, "users.phone_b", r, 0, 9999)).alias("phone"),
        pick_by_share(seed, "users.loyalty_status", r, tiers or dict.fromkeys(LOYALTY_TIERS, 1)).alias("loyalty_status"),
    )
    kept = dedup_keep_first(candidates, ["email"], "_candidate")
    keyed = dense_sequence(kept, ["_candidate"], name="user_id").drop("_candidate")
    return apply_defaults(keyed, "users", as_of)


def generate_categories(spark: SparkSession, names: DataFrame, seed: int = 0, rows: int = 50) -> DataFrame:
    """Categories without parents, with names drawn from the ``name`` column of ``names``."""
    known = names.select("name").where("name IS NOT NULL").distinct() \
        .select("name", F.row_number().over(Window.orderBy("name")).alias("_place"))
    drawn = uniform_int(seed, "product_categories.name", F.col("category_id"), 1, max(1, known.count()))
    df = spark.range(1, rows + 1).select(F.col("id").alias("category_id")).withColumn("_place", drawn)
    return apply_defaults(df.join(known, "_place").drop("_place"), "product_categories")


def with_existing_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Replace the numbers 1 to n in ``column`` by the n values of the one column of ``keys``, in their order."""
    (key,) = keys.columns
    numbered = dense_sequence(keys.where(F.col(key).isNotNull()).distinct(), [key], name="_number") \
        .select(F.col(key).alias("_key"), "_number")
    return df.join(numbered, F.col(column) == F.col("_number")) \
        .select(*[F.col("_key").alias(c) if c == column else F.col(c) for c in df.columns])


def generate_products(spark: SparkSession, categories: int, scale: float = 1.0, seed: int = 0,
                      as_of=None) -> DataFrame:
    """Products in uniformly drawn categories with prices of 10 to 1,000 and stock of 10 to 500."""
    n = _size(BASE_SIZES["products"], scale)
    r = F.col("id")
    df = _ids(spark, n).select(
        F.col("id").alias("product_id"),
        pick(seed, "products.name", r, WORDS).alias("name"),
        F.substring(_words(seed, "products.description", r, 12), 1, 200).alias("description"),
        pick_key(seed, "products.category_id", r, categories).alias("category_id"),
        uniform_cents(seed, "products.price", r, 10, 1000).alias("price"),
        uniform_int(seed, "products.stock_quantity", r, 10, 500).alias("stock_quantity"),
    )
    return apply_defaults(df, "products", as_of)


def generate_orders(spark: SparkSession, users: int, scale: float = 1.0, seed: int = 0, as_of=None) -> DataFrame:
    """Orders of uniformly drawn users with amounts of 50 to 5,000 and one of three statuses."""
    n = _size(BASE_SIZES["shop_orders"], scale)
    r = F.col("id")
    df = _ids(spark, n).select(
        F.col("id").alias("order_id"),
        pick_key(seed, "shop_orders.user_id", r, users).alias("user_id"),
        uniform_cents(seed, "shop_orders.total_amount", r, 50, 5000).alias("total_amount"),
        pick(seed, "shop_orders.status", r, ORDER_STATUSES).alias("status"),
    )
    return apply_defaults(df, "shop_orders", as_of)


def generate_order_details(spark: SparkSession, orders: int, products: int, scale: float = 1.0,
                           seed: int = 0) -> DataFrame:
    """Lines with order and product drawn independently, quantity 1 to 10 and unrelated amounts."""
    n = _size(BASE_SIZES["order_details"], scale)
    r = F.col("id")
    df = _ids(spark, n).select(
        F.col("id").alias("order_detail_id"),
        pick_key(seed, "order_details.order_id", r, orders).alias("order_id"),
        pick_key(seed, "order_details.product_id", r, products).alias("product_id"),
        uniform_int(seed, "order_details.quantity", r, 1, 10).alias("quantity"),
        uniform_cents(seed, "order_details.price_per_unit", r, 5, 500).alias("price_per_unit"),
        uniform_cents(seed, "order_details.total_price", r, 20, 1000).alias("total_price"),
    )
    return apply_defaults(df, "order_details")


def generate_shop_tables(spark: SparkSession, category_names: DataFrame, scale: float = 1.0, seed: int = 0,
                         as_of=None) -> dict[str, DataFrame]:
    """The five related tables, parents first. The user count is taken after skipping repeated e-mails."""
    checkpoint_dir(spark)
    users = generate_users(spark, scale, seed, as_of).checkpoint(eager=True)
    n_users = users.count()
    categories = generate_categories(spark, category_names, seed)
    products = generate_products(spark, BASE_SIZES["product_categories"], scale, seed, as_of)
    orders = generate_orders(spark, n_users, scale, seed, as_of)
    lines = generate_order_details(spark, _size(BASE_SIZES["shop_orders"], scale),
                                   _size(BASE_SIZES["products"], scale), scale, seed)
    out = {"product_categories": categories, "users": users, "products": products,
           "shop_orders": orders, "order_details": lines}
    return {name: out[name].select([f.name for f in S.SHOP_TABLES[name].fields]) for name in S.SHOP_TABLES}
