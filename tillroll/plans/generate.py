"""Generation jobs: shop tables sized like a given set of tables, and the end-to-end seed-to-marts run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import generate as G
from tillroll.operators import quality as Q
from tillroll.plans import marts as PM
from tillroll.plans import tables as PT
from tillroll.plans.common import as_store, report, target_store
from tillroll.sources.store import TableStore

GENERATION_AS_OF = "2027-01-01 00:00:00"


def _rows(spark: SparkSession, source, name: str) -> int:
    return as_store(source).read(spark, name).count()


def _scale(spark: SparkSession, source, name: str) -> float:
    """The scale at which the generator's ``name`` matches the row count of the given table."""
    return _rows(spark, source, name) / G.BASE_SIZES[name]


def _keys(spark: SparkSession, source, name: str) -> DataFrame:
    """The distinct keys of a given table."""
    return as_store(source).read(spark, name).select(S.key_of(name)).distinct()


def generate_users(spark: SparkSession, source, seed: int = 0) -> DataFrame:
    """As many users as are given, with loyalty tiers in the same shares; unknown tiers don't count."""
    given = as_store(source).read(spark, "users")
    tier = F.initcap(F.trim("loyalty_status"))
    counts = {r["tier"]: r["count"] for r in given.groupBy(tier.alias("tier")).count()
              .where(F.col("tier").isin(G.LOYALTY_TIERS)).collect()}
    tiers = {t: counts[t] for t in G.LOYALTY_TIERS if t in counts}
    return G.generate_users(spark, _scale(spark, source, "users"), seed, GENERATION_AS_OF, tiers)


def generate_categories(spark: SparkSession, source, seed: int = 0) -> DataFrame:
    """As many categories as the given category table has, named like them."""
    given = as_store(source).read(spark, "product_categories")
    return G.generate_categories(spark, given, seed, given.count())


def generate_products(spark: SparkSession, source, seed: int = 0) -> DataFrame:
    """Products at the size of the given products table, in the given categories."""
    df = G.generate_products(spark, _keys(spark, source, "product_categories").count(),
                             _scale(spark, source, "products"), seed, GENERATION_AS_OF)
    return G.with_existing_keys(df, "category_id", _keys(spark, source, "product_categories"))


def generate_orders(spark: SparkSession, source, seed: int = 0) -> DataFrame:
    """Orders of the given users, at the size of the given orders table."""
    users = _keys(spark, source, "users")
    df = G.generate_orders(spark, users.count(), _scale(spark, source, "shop_orders"), seed, GENERATION_AS_OF)
    return G.with_existing_keys(df, "user_id", users)


def generate_order_details(spark: SparkSession, source, seed: int = 0) -> DataFrame:
    """Lines of the given orders and products, at the size of the given line table."""
    orders, products = _keys(spark, source, "shop_orders"), _keys(spark, source, "products")
    df = G.generate_order_details(spark, orders.count(), products.count(), _scale(spark, source, "order_details"), seed)
    return G.with_existing_keys(G.with_existing_keys(df, "order_id", orders), "product_id", products)


def generate_shop_tables(spark: SparkSession, source, target=None, seed: int = 0) -> DataFrame:
    """Generate the five tables at the scale of the given orders table and write them to ``target``.

    Returns per table the rows written and the constraint violations found in
    the generated tables, which should be none.
    """
    scale = _scale(spark, source, "shop_orders")
    store = target_store(spark, target, "generated")
    written = {n: store.overwrite(df, n) for n, df in G.generate_shop_tables(
        spark, as_store(source).read(spark, "product_categories"), scale, seed, GENERATION_AS_OF).items()}
    stored = {n: store.read(spark, n) for n in S.SHOP_TABLES}
    found = {r["table_name"]: r["n"] for r in
             Q.constraint_violations(stored).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(n, int(written[n]), int(found.get(n, 0))) for n in S.REPORT_ORDER]
    return report(spark, rows, "table_name string, rows bigint, violations bigint")


def seed_to_marts(spark: SparkSession, source, target=None, seed: int = 0) -> DataFrame:
    """Reset the operational tables, generate and load data, replicate it, then refresh both marts.

    The generated batch is sized like the given orders table. Stores live
    under ``target``: ``operational`` (reset, then loaded), ``replica`` (the
    copy) and ``marts``. Returns one row per step and table with its row count.
    """
    root = target_store(spark, target, "seed_to_marts").root
    operational, replica, marts, batch = (TableStore(root=f"{root}/{p}") for p in
                                          ("operational", "replica", "marts", "batch"))
    steps = []
    for r in PT.reset_tables(spark, source, operational).select("table_name", "row_count").distinct().collect():
        steps.append(("reset", r["table_name"], r["row_count"]))
    for r in generate_shop_tables(spark, source, batch, seed).collect():
        steps.append(("generate", r["table_name"], r["rows"]))
    for r in PT.load_tables(spark, batch, operational).collect():
        if r["violations"]:
            raise ValueError(f"generated {r['table_name']} breaks {r['violations']} constraints")
        steps.append(("load", r["table_name"], r["rows_loaded"]))
    for r in PT.replicate_tables(spark, operational, replica).collect():
        steps.append(("replicate", r["table_name"], r["rows_copied"]))
    for r in PM.refresh_marts(spark, replica, marts).collect():
        steps.append(("refresh", r["mart"], r["rows_written"]))
    return report(spark, steps, "step string, name string, rows bigint")


