"""Approximate-aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx as AP
from tillroll.plans.common import load


def approx_distinct_buyers_per_product(spark: SparkSession, source) -> DataFrame:
    return AP.approx_distinct_buyers_per_product(*load(spark, source, "order_details", "shop_orders"))


def approx_order_value_quantiles(spark: SparkSession, source) -> DataFrame:
    return AP.approx_order_value_quantiles(*load(spark, source, "shop_orders"))


def approx_top_products(spark: SparkSession, source) -> DataFrame:
    return AP.approx_top_products(*load(spark, source, "order_details"))
