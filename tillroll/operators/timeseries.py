"""Buyer behaviour over time and calendar reports of orders and lines.

Per-buyer sequences (running spend, gaps between orders) and exact order
statistics (medians, percentiles, score ranks) use the skew-safe primitives
of :mod:`tillroll.operators.windows`, so a heavy buyer or a busy month is
spread over many tasks. Everything else is a map-side-combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import time as TM
from tillroll.functions.money import cents, exact_sum, exact_sum_or_zero
from tillroll.operators.joins import category_names
from tillroll.operators.lines import distinct_lines
from tillroll.operators.prepare import timestamp_literal
from tillroll.session import checkpoint_dir
from tillroll.operators.windows import count_below, exact_quantiles, previous_in_group, running_totals


def _dated_buyer_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())


# ---------------------------------------------------------------- per-buyer sequences

def running_user_spend(orders: DataFrame) -> DataFrame:
    """Each buyer's order number and cumulative exact spend in ``(order_date, order_id)`` order."""
    o = _dated_buyer_orders(orders).select(
        "order_id", "user_id", "order_date", F.coalesce(cents("total_amount"), F.lit(0).cast("decimal(18,2)"))
        .alias("amount"))
    run = running_totals(o, "user_id", ["order_date", "order_id"], "amount", "_cum", count_name="order_number")
    return run.select("order_id", "user_id", "order_date", "order_number",
                      F.col("_cum").cast("double").alias("cumulative_spent"))


RUNNING_USER_SPEND_SQL = """
SELECT order_id, user_id, order_date,
       row_number() OVER w::INT AS order_number,
       sum(coalesce(total_amount::DECIMAL(18,2), 0)) OVER w::DOUBLE AS cumulative_spent
FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def user_order_gaps(orders: DataFrame) -> DataFrame:
    """For each order with a predecessor by the same buyer, that order and the whole seconds since it."""
    o = _dated_buyer_orders(orders).select("order_id", "user_id", "order_date")
    prev = previous_in_group(o, "user_id", ["order_date", "order_id"], ["order_id", "order_date"])
    return (
        prev.where(F.col("prev_order_id").isNotNull())
        .select("order_id", "user_id", "prev_order_id",
                TM.whole_seconds_between("prev_order_date", "order_date").alias("gap_seconds"))
    )


USER_ORDER_GAPS_SQL = """
WITH x AS (
  SELECT order_id, user_id, order_date,
         lag(order_id) OVER w AS prev_order_id, lag(order_date) OVER w AS prev_date
  FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id))
SELECT order_id, user_id, prev_order_id,
       floor(date_diff('microsecond', prev_date, order_date) / 1000000)::BIGINT AS gap_seconds
FROM x WHERE prev_order_id IS NOT NULL
"""


def first_orders(orders: DataFrame) -> DataFrame:
    """Each buyer's first order by ``(order_date, order_id)``: ``(user_id, order_id, order_date)``."""
    return (
        _dated_buyer_orders(orders)
        .groupBy("user_id")
        .agg(F.min(F.struct("order_date", "order_id")).alias("f"))
        .select("user_id", F.col("f.order_id").alias("order_id"), F.col("f.order_date").alias("order_date"))
    )


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    """Per day, the buyers' first orders and all other orders."""
    o = _dated_buyer_orders(orders).select("order_id", "order_date")
    firsts = first_orders(orders).select("order_id", F.lit(True).alias("_first"))
    return (
        o.join(firsts, "order_id", "left")
        .groupBy(TM.day_of("order_date").alias("order_day"))
        .agg(F.count("_first").alias("new_orders"),
             F.count(F.when(F.col("_first").isNull(), 1)).alias("returning_orders"))
    )


NEW_VS_RETURNING_DAILY_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
r AS (SELECT order_date::DATE AS order_day,
             row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS rn FROM o)
SELECT order_day, count(*) FILTER (WHERE rn = 1)::BIGINT AS new_orders,
       count(*) FILTER (WHERE rn > 1)::BIGINT AS returning_orders
FROM r GROUP BY order_day
"""


def user_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-order month and months since it: cohort size, active buyers and their share."""
    o = _dated_buyer_orders(orders)
    active = o.select("user_id", TM.month_start("order_date").alias("month")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return (
        active.join(cohort, "user_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(F.broadcast(sizes), "cohort_month")
        .select("cohort_month", "months_since", "cohort_users", "active_users",
                (F.col("active_users") / F.col("cohort_users")).alias("retention"))
    )


USER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', order_date)::DATE AS month
           FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month),
g AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month)::INT AS months_since,
             count(*) AS active_users
      FROM a JOIN c USING (user_id) GROUP BY ALL)
SELECT g.cohort_month, g.months_since, s.cohort_users::BIGINT AS cohort_users,
       g.active_users::BIGINT AS active_users, g.active_users / s.cohort_users AS retention
FROM g JOIN s USING (cohort_month)
"""


RFM_AS_OF = "2027-01-01 00:00:00"


def buyer_values(orders: DataFrame, as_of=RFM_AS_OF) -> DataFrame:
    """Per buyer: whole days since the last order, number of orders and exact spend (``_money``, a decimal)."""
    return (
        _dated_buyer_orders(orders)
        .groupBy("user_id")
        .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
             F.coalesce(F.sum(cents("total_amount")), F.lit(0).cast("decimal(28,2)")).alias("_money"))
        .select("user_id", TM.whole_days_between("_last", timestamp_literal(as_of)).alias("recency_days"),
                "frequency", "_money")
    )


def rfm_scores(orders: DataFrame, as_of=RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary values per buyer with scores from 1 to 5.

    A score is ``1 + floor(5 * s / n)`` capped at 5, where ``s`` counts buyers
    with a strictly smaller value (strictly larger for recency) and ``n`` is the
    number of buyers; equal values get equal scores.
    """
    per_user = buyer_values(orders, as_of)
    checkpoint_dir(orders.sparkSession)
    per_user = per_user.checkpoint(eager=True)
    n = per_user.count()

    def score(col: str, descending: bool = False):
        below = count_below(per_user.select(col), col, descending=descending)
        s = F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * F.col("below") / F.lit(max(n, 1)))).cast("int")
        return below.select(col, s.alias(f"_{col}_score"))

    return (
        per_user
        .join(score("recency_days", descending=True), "recency_days")
        .join(score("frequency"), "frequency")
        .join(score("_money"), "_money")
        .select("user_id", "recency_days", "frequency", F.col("_money").cast("double").alias("monetary"),
                F.col("_recency_days_score").alias("r_score"), F.col("_frequency_score").alias("f_score"),
                F.col("__money_score").alias("m_score"))
    )


RFM_SCORES_SQL = """
WITH u AS (
  SELECT user_id,
         floor(date_diff('microsecond', max(order_date), TIMESTAMP '2027-01-01 00:00:00') / 86400000000)::BIGINT
           AS recency_days,
         count(*)::BIGINT AS frequency,
         coalesce(sum(total_amount::DECIMAL(18,2)), 0) AS money
  FROM shop_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id),
n AS (SELECT count(*) AS n FROM u),
r AS (SELECT u.*,
        (SELECT count(*) FROM u v WHERE v.recency_days > u.recency_days) AS sr,
        (SELECT count(*) FROM u v WHERE v.frequency < u.frequency) AS sf,
        (SELECT count(*) FROM u v WHERE v.money < u.money) AS sm
      FROM u)
SELECT user_id, recency_days, frequency, money::DOUBLE AS monetary,
       least(5, 1 + floor(5 * sr / n))::INT AS r_score,
       least(5, 1 + floor(5 * sf / n))::INT AS f_score,
       least(5, 1 + floor(5 * sm / n))::INT AS m_score
FROM r, n
"""


# ------------------------------------------------------------ order statistics per month

def _month_amounts(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
        .select("order_id", TM.month_start("order_date").alias("order_month"), "total_amount")
    )


def monthly_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Per month: order count and the exact median and 90th percentile amounts (stored values)."""
    q = exact_quantiles(_month_amounts(orders), "order_month", "total_amount",
                        {"median_amount": 0.5, "p90_amount": 0.9})
    return q.select("order_month", F.col("n").alias("orders"), "median_amount", "p90_amount")


MONTHLY_ORDER_VALUE_PERCENTILES_SQL = """
WITH a AS (SELECT date_trunc('month', order_date)::DATE AS order_month, total_amount,
                  row_number() OVER (PARTITION BY date_trunc('month', order_date) ORDER BY total_amount) AS pos,
                  count(*) OVER (PARTITION BY date_trunc('month', order_date)) AS n
           FROM shop_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL)
SELECT order_month, max(n)::BIGINT AS orders,
       min(total_amount) FILTER (WHERE pos >= ceil(0.5 * n)) AS median_amount,
       min(total_amount) FILTER (WHERE pos >= ceil(0.9 * n)) AS p90_amount
FROM a GROUP BY order_month
"""


def order_amount_outliers(orders: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Orders farther than ``threshold`` median absolute deviations from their month's median amount."""
    a = _month_amounts(orders)
    med = exact_quantiles(a, "order_month", "total_amount", {"median_amount": 0.5}).select(
        "order_month", "median_amount")
    dev = a.join(F.broadcast(med), "order_month").withColumn(
        "_dev", F.abs(cents("total_amount") - cents("median_amount")))
    mad = exact_quantiles(dev, "order_month", "_dev", {"mad": 0.5}).select("order_month", "mad")
    return (
        dev.join(F.broadcast(mad), "order_month")
        .where(F.col("_dev") > F.lit(threshold) * F.col("mad"))
        .select("order_id", "order_month", "total_amount", "median_amount", F.col("mad").cast("double").alias("mad"))
    )


ORDER_AMOUNT_OUTLIERS_SQL = """
WITH a AS (SELECT order_id, date_trunc('month', order_date)::DATE AS order_month, total_amount
           FROM shop_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY total_amount) AS pos,
             count(*) OVER (PARTITION BY order_month) AS n FROM a),
m AS (SELECT order_month, min(total_amount) FILTER (WHERE pos >= ceil(0.5 * n)) AS median_amount
      FROM r GROUP BY order_month),
d AS (SELECT a.*, m.median_amount,
             abs(a.total_amount::DECIMAL(18,2) - m.median_amount::DECIMAL(18,2)) AS dev
      FROM a JOIN m USING (order_month)),
dr AS (SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY dev) AS pos,
              count(*) OVER (PARTITION BY order_month) AS n FROM d),
md AS (SELECT order_month, min(dev) FILTER (WHERE pos >= ceil(0.5 * n)) AS mad FROM dr GROUP BY order_month)
SELECT d.order_id, d.order_month, d.total_amount, d.median_amount, md.mad::DOUBLE AS mad
FROM d JOIN md USING (order_month) WHERE d.dev > 5 * md.mad
"""


def delivery_lead_times(orders: DataFrame) -> DataFrame:
    """Per order month: delivered and impossible (delivery before order) orders, mean and longest lead hours."""
    o = orders.where(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull()).select(
        TM.month_start("order_date").alias("order_month"),
        TM.micros_between("order_date", "delivery_date").alias("us"))
    ok = F.col("us") >= 0
    return o.groupBy("order_month").agg(
        F.count(F.when(ok, 1)).alias("delivered"),
        F.count(F.when(~ok, 1)).alias("invalid"),
        (F.sum(F.when(ok, F.col("us"))) / F.count(F.when(ok, 1)) / F.lit(3_600_000_000.0)).alias("avg_lead_hours"),
        (F.max(F.when(ok, F.col("us"))) / F.lit(3_600_000_000.0)).alias("max_lead_hours"),
    )


DELIVERY_LEAD_TIMES_SQL = """
WITH o AS (SELECT date_trunc('month', order_date)::DATE AS order_month,
                  date_diff('microsecond', order_date, delivery_date) AS us
           FROM shop_orders WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL)
SELECT order_month, count(*) FILTER (WHERE us >= 0)::BIGINT AS delivered,
       count(*) FILTER (WHERE us < 0)::BIGINT AS invalid,
       (sum(us) FILTER (WHERE us >= 0))::DOUBLE / nullif(count(*) FILTER (WHERE us >= 0), 0) / 3600000000.0
         AS avg_lead_hours,
       (max(us) FILTER (WHERE us >= 0)) / 3600000000.0 AS max_lead_hours
FROM o GROUP BY order_month
"""


def daily_order_revenue(orders: DataFrame) -> DataFrame:
    """Per order day: orders, exact revenue and distinct buyers."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(TM.day_of("order_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum_or_zero("total_amount").alias("revenue"),
             F.count_distinct("user_id").alias("buyers"))
    )


DAILY_ORDER_REVENUE_SQL = """
SELECT order_date::DATE AS order_day, count(*)::BIGINT AS orders,
       coalesce(sum(total_amount::DECIMAL(18,2)), 0)::DOUBLE AS revenue,
       count(DISTINCT user_id)::BIGINT AS buyers
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


STOCK_AS_OF = "2027-01-01 00:00:00"


def stock_cover_days(products: DataFrame, lines: DataFrame, orders: DataFrame, as_of=STOCK_AS_OF,
                     days: int = 30) -> DataFrame:
    """Days of stock left per product at its sales rate over the ``days`` before ``as_of``."""
    end = timestamp_literal(as_of)
    recent = orders.where((F.col("order_date") >= end - F.expr(f"INTERVAL {days} DAYS")) & (F.col("order_date") < end)) \
        .select("order_id")
    units = (
        lines.select("order_detail_id", "order_id", "product_id", "quantity").join(recent, "order_id", "left_semi")
        .dropDuplicates(["order_id", "order_detail_id"])
        .groupBy("product_id").agg(F.sum("quantity").alias("units_30d"))
    )
    return (
        products.where(F.col("stock_quantity").isNotNull()).select("product_id", "stock_quantity")
        .join(units, "product_id", "left")
        .select("product_id", "stock_quantity",
                F.coalesce(F.col("units_30d"), F.lit(0).cast("bigint")).alias("units_30d"))
        .withColumn("cover_days", F.when(F.col("units_30d") != 0,
                                         F.col("stock_quantity") / (F.col("units_30d") / F.lit(float(days)))))
    )


STOCK_COVER_DAYS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
u AS (SELECT l.product_id, sum(l.quantity) AS units
      FROM l JOIN shop_orders o ON o.order_id = l.order_id
      WHERE o.order_date >= TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
        AND o.order_date < TIMESTAMP '2027-01-01 00:00:00'
      GROUP BY l.product_id)
SELECT p.product_id, p.stock_quantity, coalesce(u.units, 0)::BIGINT AS units_30d,
       CASE WHEN coalesce(u.units, 0) <> 0 THEN p.stock_quantity / (u.units / 30.0) END AS cover_days
FROM products p LEFT JOIN u ON u.product_id = p.product_id
WHERE p.stock_quantity IS NOT NULL
"""


def _dated_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return (
        distinct_lines(lines.select("order_detail_id", "order_id", "product_id", "quantity", "total_price")
                       .where(F.col("order_id").isNotNull()), cluster_by="order_id")
        .join(o, "order_id", "inner")
    )


def monthly_category_sales(lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per month and category name: lines, units and exact revenue of dated lines of known products."""
    dims = products.select("product_id", "category_id").join(
        category_names(categories), "category_id", "left") \
        .select("product_id", "category_name")
    return (
        _dated_lines(lines.where(F.col("product_id").isNotNull()), orders)
        .join(dims, "product_id", "inner")
        .groupBy(TM.month_start("order_date").alias("month"), "category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), exact_sum("total_price").alias("revenue"))
    )


MONTHLY_CATEGORY_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT date_trunc('month', o.order_date)::DATE AS month, c.name AS category_name,
       count(*)::BIGINT AS lines, sum(l.quantity)::BIGINT AS units,
       sum(l.total_price::DECIMAL(18,2))::DOUBLE AS revenue
FROM l JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
LEFT JOIN product_categories c ON c.category_id = p.category_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
"""


def weekly_product_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product and week (starting Monday): lines, units and exact revenue of dated lines."""
    return (
        _dated_lines(lines.where(F.col("product_id").isNotNull()), orders)
        .groupBy("product_id", TM.week_start("order_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), exact_sum("total_price").alias("revenue"))
    )


WEEKLY_PRODUCT_UNITS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT l.product_id, date_trunc('week', o.order_date)::DATE AS week_start,
       count(*)::BIGINT AS lines, sum(l.quantity)::BIGINT AS units,
       sum(l.total_price::DECIMAL(18,2))::DOUBLE AS revenue
FROM l JOIN shop_orders o ON o.order_id = l.order_id
WHERE o.order_date IS NOT NULL AND l.product_id IS NOT NULL
GROUP BY 1, 2
"""


FORECAST_AS_OF = "2026-11-02 00:00:00"


def product_demand_forecast(products: DataFrame, lines: DataFrame, orders: DataFrame, as_of=FORECAST_AS_OF,
                            weeks_ahead: int = 4, decay: float = 0.97) -> DataFrame:
    """Expected units of every product in each of the weeks from ``as_of``, a Monday, on.

    The forecast is the mean of the product's weekly units before ``as_of``,
    in which a week weighs ``decay`` times as much as the week after it and
    weeks without a sale count as 0. Most products sell a few units a week, so
    a long memory beats a short one, while the weights still follow a trend.
    All orders before ``as_of`` count.
    """
    start = timestamp_literal(as_of)
    # The week just before ``as_of`` has age 0.
    age = (F.datediff(F.to_date(start), TM.week_start("order_date")) / 7 - 1).cast("int")
    past = orders.where(F.col("order_date") < start)
    total_weight = 1 / (1 - decay)
    weekly = (_dated_lines(lines.where("product_id IS NOT NULL"), past)
              .groupBy("product_id", age.alias("_age")).agg(F.sum("quantity").alias("_units")))
    mean = weekly.groupBy("product_id").agg(
        (F.sum(F.col("_units") * F.pow(F.lit(decay), F.col("_age"))) / F.lit(total_weight)).alias("_mean"))
    weeks = F.explode(F.array(*[F.date_add(F.to_date(start), 7 * i) for i in range(weeks_ahead)]))
    return (products.select("product_id").distinct().join(mean, "product_id", "left")
            .select("product_id", weeks.alias("week_start"),
                    F.greatest(F.coalesce("_mean", F.lit(0.0)), F.lit(0.0)).alias("forecast_units")))
