"""How long orders wait for their shipment, followed live on the change feed.

Each order has a row of a few numbers in a table of :mod:`tillroll.streaming.buckets`.
A micro-batch updates the rows of its orders and then looks up what the clock has
passed, so something can happen to an order of which nothing more is heard. The
clock is the latest arrival; what was committed longer before it than a change may
take to arrive has arrived, and later arrivals of such changes are ignored. A
decision taken when the clock has passed a moment is therefore final, whatever
the size of the micro-batches.

The orders' rows and the clock lie in the job's checkpoint folder. Each batch
appends its results to a Parquet table as a partition of its own, which replaces
what a stopped run of the same batch has left. State grows with the number of
orders seen in the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import time as TM
from tillroll.functions.text import strip_ws
from tillroll.sources.store import hadoop_path
from tillroll.streaming import buckets as B
from tillroll.streaming.changes import EMPTY_TABLE_BUCKETS

DAYS_TO_SHIP = 3
DAYS_TO_ARRIVE = 3
DAY = 86_400_000_000


def _micros(column: str) -> Column:
    return F.unix_micros(TM.wall_clock_instant(column))


def _wall_clock(micros: str) -> Column:
    return TM.instant_wall_clock(F.timestamp_micros(micros))


def _status(column: str = "status") -> Column:
    return F.lower(strip_ws(column))


def _events(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Changes that arrived in time, with the date and status of the order if it is ``stored`` in ``orders``."""
    known = orders.select("order_id", F.lit(True).alias("stored"), _micros("order_date").alias("stored_at"),
                          _status().alias("stored_status"))
    return (changes.where(_micros("captured_at") - _micros("changed_at") <= DAYS_TO_ARRIVE * DAY)
            .select("order_id", "op", _status().alias("status"), _micros("changed_at").alias("at"))
            .join(known, "order_id", "left").withColumn("stored", F.coalesce("stored", F.lit(False))))


def _arrived(moment: Column, clock: int | None) -> Column:
    """Whether all changes committed up to ``moment`` have arrived; reaching the last possible arrival isn't enough."""
    return F.lit(False) if clock is None else moment + DAYS_TO_ARRIVE * DAY < clock


def _advance(batch: DataFrame, folder: str, number: int) -> tuple[int | None, int | None]:
    """The clock before and after a batch. Every change moves it, also one that arrived too late."""
    spark = batch.sparkSession
    fs, last = hadoop_path(spark, f"{folder}/{number - 1}")
    before = spark.read.schema("clock bigint").parquet(f"{folder}/{number - 1}").first().clock if fs.exists(last) else None
    now = max((t for t in (before, batch.agg(F.max(_micros("captured_at"))).first()[0]) if t is not None), default=None)
    spark.range(1).select(F.lit(now).cast("bigint").alias("clock")).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{number}")
    return before, now


def _run(changes: DataFrame, sink: str, checkpoint: str, results: Callable[[DataFrame, int, int | None, int | None], DataFrame]) -> None:
    """Append ``results(batch, its number, the clock before, the clock after)`` to ``sink`` for all that is available."""
    def apply(batch: DataFrame, number: int) -> None:
        before, now = _advance(batch, f"{checkpoint}/clock", number)
        results(batch, number, before, now).write.mode("overwrite").parquet(f"{sink}/batch={number}")

    fs, folder = hadoop_path(changes.sparkSession, sink)
    fs.mkdirs(folder)
    changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True) \
        .start().awaitTermination()


# ---------------------------------------------------------------- alerts

_WAITS = T.StructType([T.StructField(c, T.LongType()) for c in ("order_id", "placed", "settled")])


def _update_waits(held: DataFrame, events: DataFrame) -> DataFrame:
    """Each order's earliest insert and the earliest change that ended its wait."""
    return held.unionByName(events).groupBy("order_id").agg(F.min("placed").alias("placed"), F.min("settled").alias("settled"))


def order_delay_alerts(spark: SparkSession, changes: DataFrame, orders: DataFrame, sink: str, checkpoint: str,
                       days: int = DAYS_TO_SHIP) -> DataFrame:
    """Append an alert to the table at ``sink`` for each order that isn't shipped ``days`` after it was placed.

    ``orders`` are those known when the job first runs, of which the pending
    ones wait; orders inserted later wait from their earliest insert. A shipped
    or completed status or a delete ends a wait. An alert needs no further
    change of its order, is raised once and stays. Returns all alerts so far.
    """
    table, patience = f"{checkpoint}/waits", days * DAY
    waits = orders.where((_status() == "pending") & F.col("order_date").isNotNull()) \
        .groupBy("order_id").agg(F.min(_micros("order_date")).alias("placed"))
    B.create(waits.withColumn("settled", F.lit(None).cast("bigint")), table, "order_id")
    settles = F.coalesce((F.col("op") == "delete") | F.col("status").isin("shipped", "completed"), F.lit(False))
    waiting = F.coalesce(~F.col("stored") | ((F.col("stored_status") == "pending") & F.col("stored_at").isNotNull()), F.lit(False))

    def alerts(batch: DataFrame, number: int, before: int | None, now: int | None) -> DataFrame:
        events = _events(batch, orders).where(waiting).select(
            "order_id", F.when((F.col("op") == "insert") & ~F.col("stored"), F.col("at")).alias("placed"),
            F.when(settles, F.col("at")).alias("settled")).where("placed IS NOT NULL OR settled IS NOT NULL")
        B.update(events, table, _WAITS, "order_id", _update_waits)
        due = F.col("placed") + patience
        return (B.read(spark, table, _WAITS).where(_arrived(due, now) & ~_arrived(due, before))
                .where(F.col("settled").isNull() | (F.col("settled") > due)).withColumn("due", due)
                .select("order_id", _wall_clock("placed").alias("placed_at"), _wall_clock("due").alias("due_at")))

    _run(changes, sink, checkpoint, alerts)
    return spark.read.schema("order_id bigint, placed_at timestamp_ntz, due_at timestamp_ntz").parquet(sink) \
        .select("order_id", "placed_at", "due_at")


_TEXT = "lower(trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))"
_ARRIVED_SQL = "SELECT DISTINCT * FROM order_changes WHERE captured_at <= changed_at + INTERVAL 3 DAY"

ORDER_DELAY_ALERTS_SQL = f"""
WITH c AS ({_ARRIVED_SQL}),
w AS (
  SELECT order_id, order_date AS placed_at FROM shop_orders WHERE {_TEXT} = 'pending' AND order_date IS NOT NULL
  UNION ALL
  SELECT order_id, min(changed_at) FROM c
  WHERE op = 'insert' AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = c.order_id) GROUP BY order_id)
SELECT order_id, placed_at, placed_at + INTERVAL 3 DAY AS due_at FROM w
WHERE placed_at + INTERVAL 6 DAY < (SELECT max(captured_at) FROM order_changes)
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.order_id = w.order_id AND c.changed_at <= w.placed_at + INTERVAL 3 DAY
                  AND (c.op = 'delete' OR {_TEXT} IN ('shipped', 'completed')))
"""


# ---------------------------------------------------------------- shipments

# ``first`` is the order's shipment so far; ``batch`` found it as the order's ``version``-th.
_SHIPMENTS = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("placed", T.LongType()),
    T.StructField("shipped", T.ArrayType(T.LongType())), T.StructField("first", T.LongType()),
    T.StructField("version", T.IntegerType()), T.StructField("batch", T.LongType())])


def _update_shipments(patience: int, number: int, clock: int | None) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Find each order's first shipment in time anew, unless it was certain at ``clock``."""
    def change(held: DataFrame, events: DataFrame) -> DataFrame:
        found = F.array_min(F.filter("shipped", lambda t: t.between(F.col("placed"), F.col("placed") + patience)))
        changed = ~F.col("first").eqNullSafe(F.col("found"))
        return (held.unionByName(events, allowMissingColumns=True).groupBy("order_id")
                .agg(F.min("placed").alias("placed"), F.array_distinct(F.flatten(F.collect_list("shipped"))).alias("shipped"),
                     F.max("first").alias("first"), F.coalesce(F.max("version"), F.lit(0)).alias("version"), F.max("batch").alias("batch"))
                .withColumn("found", F.when(_arrived(F.col("first"), clock), F.col("first")).otherwise(found))
                .select("order_id", "placed", "shipped", F.col("found").alias("first"),
                        (F.col("version") + changed.cast("int")).alias("version"),
                        F.when(changed, F.lit(number)).otherwise(F.col("batch")).cast("bigint").alias("batch")))
    return change


def stream_order_shipments(spark: SparkSession, changes: DataFrame, orders: DataFrame, sink: str, checkpoint: str,
                           days: int = DAYS_TO_SHIP) -> DataFrame:
    """Match each order with its first ``Shipped`` change at most ``days`` after it was placed.

    An order was placed at its date in ``orders`` or else at its earliest insert,
    which may arrive after the shipment. The table at ``sink`` gets a row when a
    match is found or changes, and one with ``certain`` set when nothing that
    still arrives can change it. Returns the latest match of each order, certain or not yet.
    """
    table = f"{checkpoint}/shipments"
    B.create(spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in _SHIPMENTS]), table, "order_id", EMPTY_TABLE_BUCKETS)
    ships = F.coalesce((F.col("op") != "delete") & (F.col("status") == "shipped"), F.lit(False))

    def matches(batch: DataFrame, number: int, before: int | None, now: int | None) -> DataFrame:
        events = _events(batch, orders).where(F.when(F.col("stored"), F.col("stored_at").isNotNull() & ships)
                                              .otherwise(ships | (F.col("op") == "insert"))).select(
            "order_id", F.when(F.col("stored"), F.col("stored_at")).when(F.col("op") == "insert", F.col("at")).alias("placed"),
            F.when(ships, F.array("at")).otherwise(F.array().cast("array<bigint>")).alias("shipped"))
        B.update(events, table, _SHIPMENTS, "order_id", _update_shipments(days * DAY, number, before))
        orders_now, first = B.read(spark, table, _SHIPMENTS), F.col("first")
        new = orders_now.where(F.col("batch") == number).withColumn("certain", F.lit(False))
        final = orders_now.where(_arrived(first, now) & ~_arrived(first, before)) \
            .withColumn("version", F.col("version") + 1).withColumn("certain", F.lit(True))
        return new.unionByName(final).select("order_id", "placed", first.alias("shipped"), "version", "certain")

    _run(changes, sink, checkpoint, matches)
    columns = "order_id bigint, placed bigint, shipped bigint, version int, certain boolean"
    latest = spark.read.schema(columns).parquet(sink).groupBy("order_id") \
        .agg(F.max_by(F.struct("placed", "shipped"), "version").alias("m")).select("order_id", "m.*").where("shipped IS NOT NULL")
    return latest.select("order_id", _wall_clock("placed").alias("placed_at"), _wall_clock("shipped").alias("shipped_at"),
                         ((F.col("shipped") - F.col("placed")) / F.lit(3_600_000_000.0)).alias("wait_hours"))


STREAM_ORDER_SHIPMENTS_SQL = f"""
WITH c AS ({_ARRIVED_SQL}),
p AS (
  SELECT order_id, order_date AS placed_at FROM shop_orders WHERE order_date IS NOT NULL
  UNION ALL
  SELECT order_id, min(changed_at) FROM c
  WHERE op = 'insert' AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = c.order_id) GROUP BY order_id)
SELECT p.order_id, p.placed_at, min(c.changed_at) AS shipped_at,
       date_diff('microsecond', p.placed_at, min(c.changed_at)) / 3600000000.0 AS wait_hours
FROM p JOIN c ON c.order_id = p.order_id AND c.changed_at BETWEEN p.placed_at AND p.placed_at + INTERVAL 3 DAY
WHERE c.op <> 'delete' AND {_TEXT} = 'shipped' GROUP BY p.order_id, p.placed_at
"""
