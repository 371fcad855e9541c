"""Structured Streaming jobs over the order change feed.

The feed is read as an unbounded stream of Parquet files with the declared
schema. Every job keeps its progress (and any operator state) in a
checkpoint folder, and every sink is exactly-once: file sinks commit through
their own log, and ``foreachBatch`` sinks apply idempotent upserts, so a
micro-batch re-run after a failure writes the same rows again.

Results that change live in tables of :mod:`tillroll.streaming.buckets`: a batch
rewrites only the buckets it touches, and a job may stop at any point.

State grows with the number of distinct keys (change ids, orders); on a
cluster, run these jobs with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.functions.money import cents
from tillroll.functions.time import instant_wall_clock, wall_clock_instant
from tillroll.operators import changes as C
from tillroll.streaming import buckets as B

# For a table that starts empty, whose size can't tell yet.
EMPTY_TABLE_BUCKETS = 64
LATE_ARRIVAL = "3 days 1 hour"


def read_change_stream(spark: SparkSession, location: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed under ``location`` as a stream, files in arrival order, with the declared schema."""
    reader = spark.readStream.schema(S.ORDER_CHANGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def _run_available(writer, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()


# ---------------------------------------------------------------- deduplication

def stream_dedup_changes(spark: SparkSession, changes: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append each change once, at its first arrival, to the Parquet table at ``sink``.

    The set of seen change ids is operator state, so a repeat is dropped
    however late it arrives; the file sink's commit log makes a restart
    neither re-emit nor lose a change.
    """
    _run_available(changes.dropDuplicates(["change_id"]).writeStream.format("parquet").outputMode("append"),
                   checkpoint, sink)
    return spark.read.schema(S.ORDER_CHANGES).parquet(sink)


# ---------------------------------------------------------------- upserts

STATE_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in S.SHOP_ORDERS.fields]
    + [T.StructField("_in_snapshot", T.BooleanType()), T.StructField("_first_changed_at", T.TimestampNTZType()),
       T.StructField("_changed_at", T.TimestampNTZType()), T.StructField("_change_id", T.LongType()),
       T.StructField("_deleted", T.BooleanType())]
)


def _upsert_orders(changes: DataFrame, state_path: str, checkpoint: str, output_mode: str = "append") -> DataFrame:
    """Apply every available change to the stored state and return the orders it holds then.

    The state ignores changes that it already holds, so a batch that is run again does no harm.
    """
    def apply(batch: DataFrame, _: int) -> None:
        B.update(batch, state_path, STATE_SCHEMA, "order_id", C.apply_changes)

    _run_available(changes.writeStream.outputMode(output_mode).foreachBatch(apply), checkpoint)
    return C.visible_orders(B.read(changes.sparkSession, state_path, STATE_SCHEMA))


def stream_order_changes_upsert(spark: SparkSession, changes: DataFrame, snapshot: DataFrame, target: str,
                                checkpoint: str, buckets: int | None = None) -> DataFrame:
    """Continuously upsert the change stream into the orders replica at ``target``.

    The replica starts as ``snapshot`` when it does not exist yet; unless given,
    the number of its buckets follows from the snapshot's size. Returns the
    orders the replica holds after everything available has been processed.
    """
    state_path = f"{target.rstrip('/')}/orders_state"
    B.create(C.orders_state(snapshot), state_path, "order_id", buckets)
    return _upsert_orders(changes, state_path, checkpoint)


def stream_status_counts(spark: SparkSession, changes: DataFrame, target: str, checkpoint: str,
                         buckets: int = EMPTY_TABLE_BUCKETS) -> DataFrame:
    """Number of live orders per status, kept from the change stream alone.

    A streaming aggregate keeps each order's current change (its last by
    ``(changed_at, change_id)``) as operator state; each micro-batch emits the
    orders it updated, which are upserted into a per-order table. Counts are
    taken over that table: deleted orders are left out, a null status is
    written ``unknown``.
    """
    state_path = f"{target.rstrip('/')}/current_changes"
    B.create(C.empty_state(spark), state_path, "order_id", buckets)
    image = F.struct(*[F.col(c) for c in S.ORDER_CHANGES.fieldNames()])
    current = (
        changes.groupBy("order_id")
        .agg(F.max_by(image, F.struct("changed_at", "change_id")).alias("c"))
        .select("c.*")
    )
    live = _upsert_orders(current, state_path, checkpoint, "update")
    return live.groupBy(F.coalesce(F.col("status"), F.lit("unknown")).alias("status")) \
        .agg(F.count(F.lit(1)).alias("orders"))


# ---------------------------------------------------------------- windows

HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampNTZType()), T.StructField("new_orders", T.LongType()),
                              T.StructField("_revenue", T.DecimalType(28, 2))])


def _replace_windows(held: DataFrame, changed: DataFrame) -> DataFrame:
    return held.join(changed.select("window_start"), "window_start", "left_anti").unionByName(changed)


def stream_hourly_order_revenue(spark: SparkSession, changes: DataFrame, target: str, checkpoint: str,
                                late_arrival: str = LATE_ARRIVAL) -> DataFrame:
    """Hourly count and exact value of inserted orders, updated as late changes arrive.

    The watermark trails the latest commit time by ``late_arrival``, so a
    change arriving up to three days after its commit still updates its
    window, and window and deduplication state is dropped after that. Each
    micro-batch emits the windows it changed with their full totals, which
    replace those windows' rows in the result table.
    """
    table = f"{target.rstrip('/')}/hourly_order_revenue"
    inserts = (
        changes.withColumn("_et", wall_clock_instant("changed_at"))
        .withWatermark("_et", late_arrival)
        .dropDuplicates(["change_id", "_et"])
        .where(F.col("op") == "insert")
    )
    windows = inserts.groupBy(F.window("_et", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("new_orders"), F.sum(cents("total_amount")).alias("_revenue"))

    B.create(spark.createDataFrame([], HOURLY_SCHEMA), table, "window_start", 1)

    def apply(batch: DataFrame, _: int) -> None:
        rows = batch.select(instant_wall_clock("w.start").alias("window_start"), "new_orders",
                            F.col("_revenue").cast(HOURLY_SCHEMA["_revenue"].dataType).alias("_revenue"))
        B.update(rows, table, HOURLY_SCHEMA, "window_start", _replace_windows)

    _run_available(windows.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return B.read(spark, table, HOURLY_SCHEMA).select("window_start", "new_orders",
                                                      F.col("_revenue").cast("double").alias("revenue"))


HOURLY_ORDER_REVENUE_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, count(*)::BIGINT AS new_orders,
       sum(total_amount::DECIMAL(18,2))::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM order_changes) WHERE op = 'insert' GROUP BY 1
"""

STATUS_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
l AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c)
SELECT coalesce(status, 'unknown') AS status, count(*)::BIGINT AS orders
FROM l WHERE rn = 1 AND op <> 'delete' GROUP BY 1
"""
