"""Streaming jobs run over the change feed file of a table folder until everything available is processed.

Each call starts from a fresh checkpoint and target; pass the same
``checkpoint`` and ``target`` again to resume a stopped job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.common import as_store, target_store
from tillroll.session import streaming_checkpoint
from tillroll.sources.store import is_folder
from tillroll.streaming import changes as SC
from tillroll.streaming import waits as W


def _feed(spark: SparkSession, source, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed of a folder holding ``order_changes.parquet`` (a file or a folder of files)."""
    root = as_store(source).root
    table = f"{root.rstrip('/')}/order_changes.parquet"
    if is_folder(spark, table):
        return SC.read_change_stream(spark, table, None, max_files_per_trigger)
    return SC.read_change_stream(spark, root, "order_changes.parquet", max_files_per_trigger)


def stream_dedup_changes(spark: SparkSession, source, target=None, checkpoint: str | None = None) -> DataFrame:
    sink = f"{target_store(spark, target, 'stream_dedup').root}/order_changes_dedup"
    return SC.stream_dedup_changes(spark, _feed(spark, source), sink,
                                   checkpoint or streaming_checkpoint(spark, "dedup_changes"))


def stream_order_changes_upsert(spark: SparkSession, source, target=None, checkpoint: str | None = None) -> DataFrame:
    snapshot = as_store(source).read(spark, "shop_orders")
    return SC.stream_order_changes_upsert(spark, _feed(spark, source), snapshot,
                                          target_store(spark, target, "stream_upsert").root,
                                          checkpoint or streaming_checkpoint(spark, "order_changes_upsert"))


def stream_status_counts(spark: SparkSession, source, target=None, checkpoint: str | None = None) -> DataFrame:
    return SC.stream_status_counts(spark, _feed(spark, source), target_store(spark, target, "stream_status").root,
                                   checkpoint or streaming_checkpoint(spark, "status_counts"))


def stream_hourly_order_revenue(spark: SparkSession, source, target=None, checkpoint: str | None = None) -> DataFrame:
    return SC.stream_hourly_order_revenue(spark, _feed(spark, source),
                                          target_store(spark, target, "stream_hourly").root,
                                          checkpoint or streaming_checkpoint(spark, "hourly_order_revenue"))


def order_delay_alerts(spark: SparkSession, source, target=None, checkpoint: str | None = None) -> DataFrame:
    """Orders that weren't shipped within three days, appended to table ``order_delay_alerts`` as time passes."""
    orders = as_store(source).read(spark, "shop_orders")
    return W.order_delay_alerts(spark, _feed(spark, source), orders,
                                f"{target_store(spark, target, 'stream_alerts').root}/order_delay_alerts",
                                checkpoint or streaming_checkpoint(spark, "order_delay_alerts"))


def stream_order_shipments(spark: SparkSession, source, target=None, checkpoint: str | None = None) -> DataFrame:
    """Each order with its first shipment within three days, followed in table ``order_shipments``."""
    orders = as_store(source).read(spark, "shop_orders")
    return W.stream_order_shipments(spark, _feed(spark, source), orders,
                                    f"{target_store(spark, target, 'stream_shipments').root}/order_shipments",
                                    checkpoint or streaming_checkpoint(spark, "order_shipments"))
