"""Mart jobs: build a mart from stored tables and replace its table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import joins as J
from tillroll.operators import marts as M
from tillroll.plans.common import as_store, load, report, target_store

FIVE = ("shop_orders", "users", "order_details", "products", "product_categories")


def build_product_sales_mart(spark: SparkSession, source) -> DataFrame:
    lines, products, categories = load(spark, source, "order_details", "products", "product_categories")
    return M.product_sales_mart(lines, products, categories)


def build_user_orders_mart(spark: SparkSession, source) -> DataFrame:
    return M.user_orders_mart(*load(spark, source, *FIVE))


def build_user_orders_mart_documented(spark: SparkSession, source) -> DataFrame:
    return M.user_orders_mart_documented(*load(spark, source, *FIVE))


# The marts refreshed by the daily job, by table name.
REGISTERED_MARTS: dict[str, Callable[[SparkSession, object], DataFrame]] = {
    "product_sales_mart": build_product_sales_mart,
    "user_orders_mart": build_user_orders_mart,
}


def _write_mart(spark: SparkSession, name: str, mart: DataFrame, target) -> DataFrame:
    store = target_store(spark, target, name)
    store.overwrite(mart, name)
    return store.read(spark, name)


def product_sales_mart(spark: SparkSession, source, target=None) -> DataFrame:
    """Build the product sales mart and replace table ``product_sales_mart``; returns the table."""
    return _write_mart(spark, "product_sales_mart", build_product_sales_mart(spark, source), target)


def user_orders_mart(spark: SparkSession, source, target=None) -> DataFrame:
    """Build the user orders mart and replace table ``user_orders_mart``; returns the table."""
    return _write_mart(spark, "user_orders_mart", build_user_orders_mart(spark, source), target)


def user_orders_mart_documented(spark: SparkSession, source, target=None) -> DataFrame:
    """Build the documented user mart and replace table ``user_orders_mart_documented``."""
    return _write_mart(spark, "user_orders_mart_documented", build_user_orders_mart_documented(spark, source), target)


def product_sales_mart_documented(spark: SparkSession, source) -> DataFrame:
    lines, products, categories, orders = load(
        spark, source, "order_details", "products", "product_categories", "shop_orders")
    return M.product_sales_mart_documented(lines, products, categories, orders)


def enriched_order_lines(spark: SparkSession, source) -> DataFrame:
    return J.enriched_order_lines(*load(spark, source, *FIVE))


def user_order_totals(spark: SparkSession, source) -> DataFrame:
    (orders,) = load(spark, source, "shop_orders")
    return M.user_order_totals(orders)


def user_favorite_category(spark: SparkSession, source) -> DataFrame:
    return M.user_favorite_category(enriched_order_lines(spark, source))


def user_top_product_count(spark: SparkSession, source) -> DataFrame:
    return M.user_top_product_count(enriched_order_lines(spark, source))


def user_top_spend_category(spark: SparkSession, source) -> DataFrame:
    return M.user_top_spend_category(enriched_order_lines(spark, source))


def refresh_marts(spark: SparkSession, source, target=None,
                  marts: dict[str, Callable] | None = None) -> DataFrame:
    """Rebuild every registered mart from ``source`` and replace each mart table at ``target``.

    Each mart is staged and replaced on its own, so a failing mart leaves the
    others' tables complete; the first failure is raised after all marts ran.
    Returns one row per mart with the number of rows written.
    """
    store = target_store(spark, target, "marts")
    rows, errors = [], []
    for name, build in (marts or REGISTERED_MARTS).items():
        try:
            rows.append((name, store.overwrite(build(spark, as_store(source)), name)))
        except Exception as exc:  # keep refreshing the other marts
            errors.append(exc)
    if errors:
        raise errors[0]
    return report(spark, rows, "mart string, rows_written bigint")
