"""Hierarchy, record-linkage and market-basket jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets as BK
from tillroll.operators import communities as CM
from tillroll.operators import graph as GR
from tillroll.plans.common import load


def category_paths(spark: SparkSession, source) -> DataFrame:
    return GR.category_paths(*load(spark, source, "product_categories"))


def category_tree_rollup(spark: SparkSession, source) -> DataFrame:
    return GR.category_tree_rollup(*load(spark, source, "product_categories", "products", "order_details"))


def user_duplicate_clusters(spark: SparkSession, source) -> DataFrame:
    return GR.user_duplicate_clusters(*load(spark, source, "users"))


def product_pair_cooccurrence(spark: SparkSession, source) -> DataFrame:
    return BK.product_pair_cooccurrence(*load(spark, source, "order_details"))


def product_association_rules(spark: SparkSession, source) -> DataFrame:
    return BK.product_association_rules(*load(spark, source, "order_details"))


def frequent_itemsets(spark: SparkSession, source) -> DataFrame:
    return BK.frequent_itemsets(*load(spark, source, "order_details"))


def product_communities(spark: SparkSession, source) -> DataFrame:
    return CM.product_communities(*load(spark, source, "order_details"))
