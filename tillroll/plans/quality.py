"""Data-quality jobs: constraint reports, quarantine of bad lines, profiles and load preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import lines as L
from tillroll.operators import prepare as P
from tillroll.operators import quality as Q
from tillroll.plans.common import as_store, load, target_store
from tillroll.session import checkpoint_dir


def _shop_tables(spark: SparkSession, source) -> dict[str, DataFrame]:
    store = as_store(source)
    return {t: store.read(spark, t) for t in S.REPORT_ORDER}


def check_not_null(spark: SparkSession, source) -> DataFrame:
    return Q.check_not_null(_shop_tables(spark, source))


def check_unique(spark: SparkSession, source) -> DataFrame:
    return Q.check_unique(_shop_tables(spark, source))


def check_foreign_keys(spark: SparkSession, source) -> DataFrame:
    return Q.check_foreign_keys(_shop_tables(spark, source))


def check_max_length(spark: SparkSession, source) -> DataFrame:
    return Q.check_max_length(_shop_tables(spark, source))


def constraint_violations(spark: SparkSession, source, target=None) -> DataFrame:
    """Check all five tables and write the report to table ``constraint_violations``."""
    store = target_store(spark, target, "constraint_violations")
    store.overwrite(Q.constraint_violations(_shop_tables(spark, source)), "constraint_violations")
    return store.read(spark, "constraint_violations").select(Q.VIOLATION_COLUMNS)


def quarantine_order_details(spark: SparkSession, source, target=None) -> DataFrame:
    """Write clean lines to ``order_details_clean`` and rejected ones to ``order_details_quarantine``.

    The classified lines are checkpointed once, so both tables come from one
    evaluation and every distinct line lands in exactly one of them. Returns
    both tables together, ``reason`` null for clean lines.
    """
    lines, orders, products = load(spark, source, "order_details", "shop_orders", "products")
    checkpoint_dir(spark)
    classified = Q.classify_order_details(lines, orders, products).checkpoint(eager=True)
    store = target_store(spark, target, "quarantine")
    store.overwrite(classified.where(F.col("reason").isNull()).drop("reason"), "order_details_clean")
    store.overwrite(classified.where(F.col("reason").isNotNull()), "order_details_quarantine")
    clean = store.read(spark, "order_details_clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(store.read(spark, "order_details_quarantine", schema=None))


def table_profile(spark: SparkSession, source) -> DataFrame:
    store = as_store(source)
    return Q.table_profile({t: store.read(spark, t) for t in S.ALL_TABLES})


def dedup_keep_first(spark: SparkSession, source) -> DataFrame:
    (users,) = load(spark, source, "users")
    return P.dedup_keep_first(users, ["email"], "user_id")


APPLY_DEFAULTS_AS_OF = "2027-01-01 00:00:00"


def apply_defaults(spark: SparkSession, source, as_of: str = APPLY_DEFAULTS_AS_OF) -> DataFrame:
    (users,) = load(spark, source, "users")
    return P.apply_defaults(users, "users", as_of)


def assign_surrogate_keys(spark: SparkSession, source) -> DataFrame:
    (changes,) = load(spark, source, "order_changes")
    return P.assign_surrogate_keys(changes)


def duplicate_line_rows(spark: SparkSession, source) -> DataFrame:
    (lines,) = load(spark, source, "order_details")
    return L.duplicate_line_rows(lines)
