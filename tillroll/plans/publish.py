"""The nightly run: valid tables and marts of one night, published together.

Nights take turns in two folders, ``night_0`` and ``night_1``. A run fills the
folder that readers don't use. Its last step adds one file to table ``nights``;
from then on :func:`published_tables` gives the new folder. A run stopped
before that has changed nothing that readers see, and the next one starts over.
One run at a time may publish to a folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.functions.money import exact_sum_or_zero
from tillroll.operators import quality as Q
from tillroll.plans.changes import merge_order_changes
from tillroll.plans.common import as_store, target_store
from tillroll.plans.marts import REGISTERED_MARTS
from tillroll.sources.store import TableStore

NIGHTS = T.StructType([
    T.StructField("night", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()), T.StructField("rows_rejected", T.LongType()),
    T.StructField("amount", T.DoubleType())])
AMOUNTS = {"shop_orders": "total_amount", "order_details": "total_price",
           "product_sales_mart": "total_sales", "user_orders_mart": "highest_spent_category"}


def _folder(store: TableStore, night: int) -> TableStore:
    return TableStore(root=f"{store.root.rstrip('/')}/night_{night % 2}")


def _last_night(spark: SparkSession, store: TableStore) -> int | None:
    if store.root is None:
        raise ValueError("nights are published to a folder")
    return store.read(spark, "nights", NIGHTS).agg(F.max("night")).first()[0] if store.exists(spark, "nights") else None


def published_tables(spark: SparkSession, target) -> TableStore | None:
    """The tables of the last night that was published at ``target``; None before the first one."""
    store = as_store(target)
    night = _last_night(spark, store)
    return None if night is None else _folder(store, night)


def nightly_publish(spark: SparkSession, source, target=None) -> DataFrame:
    """Merge the order changes, keep valid rows, build both marts from them and publish all seven tables at once.

    The orders replica lives in folder ``replica`` of ``target``. Rejected rows
    stand beside each table in ``<name>_quarantine``, with the rule they broke.
    Returns one row per published table: its rows, its rejected rows and the sum
    of its money column, if it has one. Table ``nights`` keeps these for all nights.
    """
    store = target_store(spark, target, "published")
    last = _last_night(spark, store)
    night = 0 if last is None else last + 1
    tonight = _folder(store, night)

    def put(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(tonight.location(name))

    orders = merge_order_changes(spark, source, TableStore(root=f"{store.root.rstrip('/')}/replica"))
    batch = {name: as_store(source).read(spark, name) for name in S.SHOP_TABLES if name != "shop_orders"} | {"shop_orders": orders}
    judged = Q.judge_batch(batch)
    for name, rows in judged.items():
        put(rows.where("rule IS NULL").drop("rule"), name)
        put(rows.where("rule IS NOT NULL"), f"{name}_quarantine")
    for name, build in REGISTERED_MARTS.items():
        put(build(spark, tonight), name)

    def summary(name: str) -> DataFrame:
        amount = exact_sum_or_zero(AMOUNTS[name]) if name in AMOUNTS else F.lit(None).cast("double")
        rejected = judged[name].where("rule IS NOT NULL").count() if name in judged else 0
        return tonight.read(spark, name).agg(F.count(F.lit(1)).alias("rows_written"), amount.alias("amount")).select(
            F.lit(night).cast("bigint").alias("night"), F.lit(name).alias("table_name"), "rows_written",
            F.lit(rejected).cast("bigint").alias("rows_rejected"), "amount")

    # One file, so that the night appears whole or not at all.
    store.append(reduce(DataFrame.union, map(summary, [*judged, *REGISTERED_MARTS])).coalesce(1), "nights")
    return store.read(spark, "nights", NIGHTS).where(F.col("night") == night).drop("night")
