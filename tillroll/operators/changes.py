"""The order change feed: deduplication, upserts into the orders replica and feed diagnostics.

Each change carries the order's full image after it. The replica keeps, per
order, the version ``(changed_at, change_id)`` of the change it reflects and
a tombstone for deleted orders, so applying a change twice, or applying a
change older than the one already applied, changes nothing. This makes the
batch merge, the point-in-time view and the streaming upsert the same
function of the set of changes, whatever their arrival order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions import time as TM
from tillroll.operators.prepare import timestamp_literal

ORDER_COLUMNS = [f.name for f in S.SHOP_ORDERS.fields]
IMAGE_COLUMNS = ["user_id", "total_amount", "status", "delivery_date"]
# Bookkeeping columns of the replica state besides the order's own columns.
STATE_COLUMNS = ["_in_snapshot", "_first_changed_at", "_changed_at", "_change_id", "_deleted"]


def dedup_order_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; repeated deliveries are exact copies."""
    return changes.dropDuplicates(["change_id"])


DEDUP_ORDER_CHANGES_SQL = "SELECT DISTINCT * FROM order_changes"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per order, the image of its last change by ``(changed_at, change_id)`` and its first commit time.

    ``max_by`` over the version struct is a map-side-combined aggregate, so an
    order with many changes is reduced before the shuffle.
    """
    version = F.struct("changed_at", "change_id")
    image = F.struct("op", *IMAGE_COLUMNS, "changed_at", "change_id")
    return (
        changes.groupBy("order_id")
        .agg(F.max_by(image, version).alias("c"), F.min("changed_at").alias("c_first"))
        .select("order_id", "c.*", "c_first")
    )


def orders_state(orders: DataFrame) -> DataFrame:
    """The replica state of a snapshot of orders: no change applied yet."""
    return orders.select(
        *ORDER_COLUMNS,
        F.lit(True).alias("_in_snapshot"),
        F.lit(None).cast("timestamp_ntz").alias("_first_changed_at"),
        F.lit(None).cast("timestamp_ntz").alias("_changed_at"),
        F.lit(None).cast("bigint").alias("_change_id"),
        F.lit(False).alias("_deleted"),
    )


def empty_state(spark) -> DataFrame:
    """A replica state with no order."""
    return orders_state(spark.createDataFrame([], S.SHOP_ORDERS))


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a batch of changes into a replica state.

    A change is applied only if its version is newer than the one the state
    holds, so late, repeated or re-run changes never overwrite a later one.
    Deletes leave a tombstone carrying their version. ``order_date`` keeps
    the snapshot's value; an order the snapshot lacks takes the commit time of
    its earliest change seen so far.
    """
    last = latest_changes(changes.dropDuplicates(["change_id"])).alias("c")
    s = state.alias("s")
    j = s.join(last, F.col("s.order_id") == F.col("c.order_id"), "full_outer")
    newer = F.col("c.changed_at").isNotNull() & (
        F.col("s._changed_at").isNull()
        | (F.struct(F.col("c.changed_at"), F.col("c.change_id"))
           > F.struct(F.col("s._changed_at"), F.col("s._change_id")))
    )
    in_snapshot = F.coalesce(F.col("s._in_snapshot"), F.lit(False))
    first_at = F.least(F.col("s._first_changed_at"), F.col("c.c_first"))
    cols = [F.coalesce(F.col("s.order_id"), F.col("c.order_id")).alias("order_id")]
    for c in ORDER_COLUMNS[1:]:
        if c == "order_date":
            cols.append(F.when(in_snapshot, F.col("s.order_date")).otherwise(first_at).alias("order_date"))
        else:
            cols.append(F.when(newer, F.col(f"c.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    cols += [
        in_snapshot.alias("_in_snapshot"),
        first_at.alias("_first_changed_at"),
        F.when(newer, F.col("c.changed_at")).otherwise(F.col("s._changed_at")).alias("_changed_at"),
        F.when(newer, F.col("c.change_id")).otherwise(F.col("s._change_id")).alias("_change_id"),
        F.when(newer, F.col("c.op") == "delete").otherwise(F.coalesce(F.col("s._deleted"), F.lit(False)))
        .alias("_deleted"),
    ]
    return j.select(cols)


def visible_orders(state: DataFrame) -> DataFrame:
    """The orders table a state represents: tombstones and bookkeeping dropped."""
    return state.where(~F.col("_deleted")).select(ORDER_COLUMNS)


def committed_by(changes: DataFrame, as_of) -> DataFrame:
    """Changes committed at or before ``as_of``."""
    return changes.where(F.col("changed_at") <= timestamp_literal(as_of))


def merge_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The current state of every order: the snapshot with the change feed applied."""
    return visible_orders(apply_changes(orders_state(orders), changes))


def orders_as_of(orders: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The orders as they stood at ``as_of``: only changes committed by then are applied."""
    return merge_order_changes(orders, committed_by(changes, as_of))


def merge_sql(changes_filter: str = "TRUE") -> str:
    """Reference SQL of the merge over the changes passing ``changes_filter``."""
    return f"""
WITH c AS (SELECT DISTINCT * FROM order_changes WHERE {changes_filter}),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM c),
l AS (SELECT * FROM r WHERE rn = 1),
f AS (SELECT order_id, min(changed_at) AS first_at FROM c GROUP BY order_id)
SELECT coalesce(o.order_id, l.order_id) AS order_id,
       CASE WHEN l.order_id IS NULL THEN o.user_id ELSE l.user_id END AS user_id,
       CASE WHEN o.order_id IS NOT NULL THEN o.order_date ELSE f.first_at END AS order_date,
       CASE WHEN l.order_id IS NULL THEN o.total_amount ELSE l.total_amount END AS total_amount,
       CASE WHEN l.order_id IS NULL THEN o.status ELSE l.status END AS status,
       CASE WHEN l.order_id IS NULL THEN o.delivery_date ELSE l.delivery_date END AS delivery_date
FROM shop_orders o
FULL JOIN l ON l.order_id = o.order_id
LEFT JOIN f ON f.order_id = coalesce(o.order_id, l.order_id)
WHERE l.op IS DISTINCT FROM 'delete'
"""


MERGE_ORDER_CHANGES_SQL = merge_sql()
ORDERS_AS_OF_TIME = "2025-07-01 00:00:00"
ORDERS_AS_OF_SQL = merge_sql(f"changed_at <= TIMESTAMP '{ORDERS_AS_OF_TIME}'")


def touched_users(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Users whose orders a batch of changes touched: the old and the new buyer of each changed order."""
    changed = changes.select("order_id").distinct()
    old = before.join(changed, "order_id", "left_semi").select("user_id")
    new = after.join(changed, "order_id", "left_semi").select("user_id")
    return old.union(new).where(F.col("user_id").isNotNull()).distinct()


# ---------------------------------------------------------------- history

def order_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every order with the period ``[valid_from, valid_to)`` in which it held.

    The snapshot's row is an order's first version, without a start. Each
    change opens a version that ends at the next change; a delete only ends
    one. Of changes of one order committed at the same moment the largest
    ``change_id`` counts. Snapshot rows and changes meet in one shuffle on
    ``order_id``.
    """
    image = F.struct("op", *IMAGE_COLUMNS)
    counted = (changes.groupBy("order_id", F.col("changed_at").alias("valid_from"))
               .agg(F.max_by(image, "change_id").alias("c"))
               .select("order_id", "valid_from", "c.*", F.col("valid_from").alias("order_date")))
    stored = orders.select(*ORDER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                           F.lit("snapshot").alias("op"))
    in_order = Window.partitionBy("order_id").orderBy(F.col("valid_from").asc_nulls_first())
    return (stored.unionByName(counted)
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .withColumn("order_date", F.first("order_date").over(in_order))
            .where("op <> 'delete'")
            .select("order_id", "valid_from", "valid_to", *ORDER_COLUMNS[1:]))


ORDER_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) AS rn FROM c),
k AS (SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS next_at,
             min(changed_at) OVER (PARTITION BY order_id) AS first_at FROM r WHERE rn = 1),
f AS (SELECT DISTINCT order_id, first_at FROM k)
SELECT o.order_id, NULL::TIMESTAMP AS valid_from, f.first_at AS valid_to, o.user_id, o.order_date, o.total_amount,
       o.status, o.delivery_date
FROM shop_orders o LEFT JOIN f ON f.order_id = o.order_id
UNION ALL
SELECT k.order_id, k.changed_at, k.next_at, k.user_id,
       CASE WHEN o.order_id IS NULL THEN k.first_at ELSE o.order_date END, k.total_amount, k.status, k.delivery_date
FROM k LEFT JOIN shop_orders o ON o.order_id = k.order_id WHERE k.op <> 'delete'
"""


# ---------------------------------------------------------------- diagnostics

def replica_drift_report(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders in which a replica differs from the state that the change feed leads to.

    ``drift`` is ``missing`` (the replica lacks the order), ``extra`` (it was
    deleted at the source) or ``changed``, with the differing columns. Only
    changed orders can differ, so the feed is reduced to one row per order
    and joined with the replica once.
    """
    held = replica.select("order_id", F.lit(True).alias("_held"), *[F.col(c).alias(f"_{c}") for c in IMAGE_COLUMNS])
    now = latest_changes(changes).join(held, "order_id", "left")
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), c) for c in IMAGE_COLUMNS]),
                         lambda name: name.isNotNull())
    deleted, known = F.col("op") == "delete", F.col("_held").isNotNull()
    drift = (F.when(deleted & known, "extra").when(~deleted & ~known, "missing")
             .when(~deleted & (F.size("_differing") > 0), "changed"))
    return (now.withColumn("_differing", differing).withColumn("drift", drift).where("drift IS NOT NULL")
            .select("order_id", "drift", F.when(F.col("drift") == "changed", F.col("_differing")).alias("changed_columns")))


REPLICA_DRIFT_REPORT_SQL = f"""
WITH s AS ({MERGE_ORDER_CHANGES_SQL}),
d AS (
  SELECT coalesce(o.order_id, s.order_id) AS order_id,
         CASE WHEN o.order_id IS NULL THEN 'missing' WHEN s.order_id IS NULL THEN 'extra' ELSE 'changed' END AS drift,
         [x FOR x IN [CASE WHEN o.user_id IS DISTINCT FROM s.user_id THEN 'user_id' END,
                      CASE WHEN o.order_date IS DISTINCT FROM s.order_date THEN 'order_date' END,
                      CASE WHEN o.total_amount IS DISTINCT FROM s.total_amount THEN 'total_amount' END,
                      CASE WHEN o.status IS DISTINCT FROM s.status THEN 'status' END,
                      CASE WHEN o.delivery_date IS DISTINCT FROM s.delivery_date THEN 'delivery_date' END]
          IF x IS NOT NULL] AS cols
  FROM shop_orders o FULL JOIN s ON s.order_id = o.order_id)
SELECT order_id, drift, CASE WHEN drift = 'changed' THEN cols END AS changed_columns
FROM d WHERE drift <> 'changed' OR len(cols) > 0
"""


def late_changes_report(changes: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Changes that arrived more than ``late_seconds`` after commit, or after a later-committed change.

    A change is out of order when some change of the same order arrived
    before it (smaller ``(captured_at, change_id)``) with a later commit time.
    """
    c = changes.dropDuplicates(["change_id"])
    earlier = Window.partitionBy("order_id").orderBy("captured_at", "change_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (
        c.select(
            "change_id", "order_id", "changed_at", "captured_at",
            TM.whole_seconds_between("changed_at", "captured_at").alias("delay_seconds"),
            F.coalesce(F.max("changed_at").over(earlier) > F.col("changed_at"), F.lit(False)).alias("out_of_order"),
        )
        .where((F.col("delay_seconds") > late_seconds) | F.col("out_of_order"))
    )


LATE_CHANGES_REPORT_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
x AS (
  SELECT change_id, order_id, changed_at, captured_at,
         floor(date_diff('microsecond', changed_at, captured_at) / 1000000)::BIGINT AS delay_seconds,
         coalesce(max(changed_at) OVER (PARTITION BY order_id ORDER BY captured_at, change_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > changed_at, false) AS out_of_order
  FROM c)
SELECT * FROM x WHERE delay_seconds > 3600 OR out_of_order
"""


def order_status_durations(changes: DataFrame) -> DataFrame:
    """Per status, the number, mean and longest length in hours of stays between consecutive changes.

    Lengths are summed as exact microseconds before dividing.
    """
    c = changes.dropDuplicates(["change_id"])
    w = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    stays = (
        c.select("status", "op", "changed_at", F.lead("changed_at").over(w).alias("next_at"))
        .where(F.col("next_at").isNotNull() & (F.col("op") != "delete") & F.col("status").isNotNull())
        .select("status", TM.micros_between("changed_at", "next_at").alias("us"))
    )
    return stays.groupBy("status").agg(
        F.count(F.lit(1)).alias("stays"),
        (F.sum("us") / F.count(F.lit(1)) / F.lit(3_600_000_000.0)).alias("avg_hours"),
        (F.max("us") / F.lit(3_600_000_000.0)).alias("max_hours"),
    )


ORDER_STATUS_DURATIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
s AS (
  SELECT status, op, changed_at,
         lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS next_at
  FROM c),
t AS (SELECT status, date_diff('microsecond', changed_at, next_at) AS us FROM s
      WHERE next_at IS NOT NULL AND op <> 'delete' AND status IS NOT NULL)
SELECT status, count(*)::BIGINT AS stays, sum(us)::DOUBLE / count(*) / 3600000000.0 AS avg_hours,
       max(us) / 3600000000.0 AS max_hours
FROM t GROUP BY status
"""
