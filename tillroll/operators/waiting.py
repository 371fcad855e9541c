"""What happens between two orders of the same buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import time as TM
from tillroll.operators.changes import ORDER_HISTORY_SQL
from tillroll.operators.prepare import timestamp_literal
from tillroll.operators.timeseries import first_orders
from tillroll.operators.windows import latest_known, previous_in_group

SURVIVAL_AS_OF = "2027-01-01 00:00:00"


def line_status_as_of(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The status each order had when its buyer placed the next one.

    The moments asked about and the changes of all orders are sorted together
    once; each moment takes the last change before it. Neither a buyer with
    many orders nor an order with many changes is held by one task.
    """
    dated = orders.where("user_id IS NOT NULL AND order_date IS NOT NULL").select("order_id", "user_id", "order_date", "status")
    followed = previous_in_group(dated, "user_id", ["order_date", "order_id"], ["order_id", "status"]).where("prev_order_id IS NOT NULL")
    # At one moment changes come before the question.
    asked = followed.select(F.col("prev_order_id").alias("order_id"), F.col("order_date").alias("at"), F.lit(True).alias("asked"),
                            F.lit(0).cast("bigint").alias("change_id"), F.col("order_id").alias("next_order_id"),
                            F.col("prev_status").alias("status"))
    known = changes.dropDuplicates(["change_id"]).select(
        "order_id", F.col("changed_at").alias("at"), F.lit(False).alias("asked"), "change_id",
        F.struct((F.col("op") == "delete").alias("deleted"), "status").alias("change"))
    answered = latest_known(asked.unionByName(known, allowMissingColumns=True), "order_id", ["at", "asked", "change_id"], "change", "then")
    deleted = F.coalesce(F.col("then.deleted"), F.lit(False))
    return answered.where("asked").select(
        "order_id", "next_order_id",
        F.when(F.col("then").isNull(), F.col("status")).when(~deleted, F.col("then.status")).alias("status_then"),
        deleted.alias("deleted"))


LINE_STATUS_AS_OF_SQL = f"""
WITH h AS ({ORDER_HISTORY_SQL}),
o AS (SELECT order_id, lead(order_id) OVER w AS next_order_id, lead(order_date) OVER w AS t
      FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id))
SELECT o.order_id, o.next_order_id, h.status AS status_then, h.order_id IS NULL AS deleted
FROM o LEFT JOIN h ON h.order_id = o.order_id AND (h.valid_from IS NULL OR h.valid_from <= o.t)
                  AND (h.valid_to IS NULL OR h.valid_to > o.t)
WHERE o.next_order_id IS NOT NULL
"""


def repurchase_survival(orders: DataFrame, as_of=SURVIVAL_AS_OF) -> DataFrame:
    """The share of buyers who have not bought again after a number of days (Kaplan-Meier).

    A buyer waits from the first to the second order, or still waits at
    ``as_of``. Unfinished waits count among those at risk for as long as they
    have lasted. Waits are counted per day before they are put in order, so the
    ordered part has a row per day at most, whatever the number of buyers.
    """
    end = timestamp_literal(as_of)
    past = orders.where(F.col("order_date") < end)
    first = first_orders(past).select("user_id", F.col("order_id").alias("_id"), F.col("order_date").alias("_from"))
    second = past.join(first.select("user_id", "_id"), "user_id").where("order_id != _id").groupBy("user_id") \
        .agg(F.min("order_date").alias("_to"))
    waits = first.join(second, "user_id", "left").select(
        TM.whole_days_between("_from", F.coalesce("_to", end)).alias("days"), F.col("_to").isNotNull().cast("bigint").alias("_done"))
    by_day = waits.groupBy("days").agg(F.count(F.lit(1)).alias("_waits"), F.sum("_done").alias("returned"))
    on = Window.orderBy("days")
    return (by_day.withColumn("at_risk", F.sum("_waits").over(on.rowsBetween(0, Window.unboundedFollowing)))
            .where("returned > 0")
            .withColumn("waiting_share", F.product(1 - F.col("returned") / F.col("at_risk"))
                        .over(on.rowsBetween(Window.unboundedPreceding, 0)))
            .select(F.col("days").cast("int").alias("days"), "at_risk", "returned", "waiting_share"))


REPURCHASE_SURVIVAL_SQL = f"""
WITH o AS (SELECT user_id, order_date, row_number() OVER w AS n, lead(order_date) OVER w AS next_at
           FROM shop_orders WHERE user_id IS NOT NULL AND order_date < TIMESTAMP '{SURVIVAL_AS_OF}'
           WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id)),
d AS (SELECT floor(date_diff('microsecond', order_date, coalesce(next_at, TIMESTAMP '{SURVIVAL_AS_OF}')) / 86400000000)::INT AS days,
             next_at IS NOT NULL AS done FROM o WHERE n = 1),
r AS (SELECT t.days, (SELECT count(*) FROM d WHERE d.days >= t.days) AS at_risk, t.returned
      FROM (SELECT days, count(*) AS returned FROM d WHERE done GROUP BY days) t)
SELECT days, at_risk::BIGINT AS at_risk, returned::BIGINT AS returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS waiting_share
FROM r
"""
