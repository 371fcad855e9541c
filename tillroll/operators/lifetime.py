"""Expected orders and spend of each buyer, from a purchase rate that differs between buyers.

A buyer orders at a constant rate of their own; the rates of all buyers follow a
gamma distribution. Its two parameters are fitted by maximum likelihood, given
that only people with an order are seen: each step of Newton's method is one
aggregation that sums gradients and second derivatives over the buyers. A
forecast then lies between the buyer's own rate and that of all buyers, but at
most a standard error from the former, since a few buyers order far more often
than any gamma distribution allows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import time as TM
from tillroll.operators.prepare import timestamp_literal
from tillroll.session import checkpoint_dir

VALUE_AS_OF = "2025-11-02 00:00:00"
YEAR = 365.0


def _log_gamma_slopes(z: Column) -> tuple[Column, Column]:
    """First and second derivative of the logarithm of the gamma function, by its series above 6."""
    w = z + 6
    first = F.log(w) - 1 / (2 * w) - 1 / (12 * w ** 2) + 1 / (120 * w ** 4) - 1 / (252 * w ** 6)
    second = 1 / w + 1 / (2 * w ** 2) + 1 / (6 * w ** 3) - 1 / (30 * w ** 5) + 1 / (42 * w ** 7)
    for i in range(6):
        first, second = first - 1 / (z + i), second + 1 / (z + i) ** 2
    return first, second


def fit_rates(buyers: DataFrame, most_steps: int = 50) -> tuple[float, float]:
    """Shape and inverse scale of the rates' gamma distribution, from the ``orders`` of each buyer in ``years``.

    Buyers with equal values are summed up first. Without buyers both are 1.
    """
    checkpoint_dir(buyers.sparkSession)
    groups = buyers.groupBy("orders", "years").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    x, t, n = F.col("orders"), F.col("years"), F.col("n")
    at = np.zeros(2)
    for _ in range(most_steps):
        r, a = np.exp(at).tolist()
        first, second = _log_gamma_slopes(x + r)
        first_r, second_r = _log_gamma_slopes(F.lit(r))
        # Odds of having no order, which nobody seen has, and the slopes of their logarithm.
        by_r, by_a = F.log(a / (t + a)), r / a - r / (t + a)
        none = F.exp(r * by_r)
        odds = none / (1 - none)
        more = odds * (1 + odds)
        sums = groups.agg(*[F.sum(n * c) for c in (
            first - first_r + by_r + odds * by_r,
            r / a - (x + r) / (t + a) + odds * by_a,
            second - second_r + more * by_r ** 2,
            by_a / r + more * by_r * by_a + odds * by_a / r,
            (x + r) / (t + a) ** 2 - r / a ** 2 + more * by_a ** 2 + odds * (r / (t + a) ** 2 - r / a ** 2))]).first()
        if sums[0] is None:
            break
        slope = np.array(sums[:2]) * (r, a)
        curve = np.array([[sums[2], sums[3]], [sums[3], sums[4]]]) * np.outer((r, a), (r, a)) + np.diag(slope)
        rising = np.linalg.eigvalsh(curve).max() >= 0
        step = slope / np.abs(slope).max() / 2 if rising else -np.linalg.solve(curve, slope)
        step *= min(1, 1 / max(np.abs(step).max(), 1e-12))
        at = np.clip(at + step, -15, 15)
        if np.abs(step).max() < 1e-6:
            break
    return math.exp(at[0]), math.exp(at[1])


def customer_lifetime_value(orders: DataFrame, as_of=VALUE_AS_OF, days: int = 365) -> DataFrame:
    """Each buyer's expected orders and spend in the ``days`` from ``as_of``, from the orders before it.

    Buyers are taken to be customers since the first of all orders.
    The amount of an order is the buyer's mean, drawn towards that of all orders
    by as much as amounts vary within buyers more than between them.
    """
    start = timestamp_literal(as_of)
    checkpoint_dir(orders.sparkSession)
    buyers = (orders.where(F.col("user_id").isNotNull() & (F.col("order_date") < start)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first"), F.count("total_amount").alias("n"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.sum(F.col("total_amount") ** 2), F.lit(0.0)).alias("squares"))
        .checkpoint(eager=True))
    years = (buyers.agg(TM.micros_between(F.min("first"), start)).first()[0] or 0) / (86_400_000_000 * YEAR)
    buyers = buyers.withColumn("years", F.lit(years))
    shape, scale = fit_rates(buyers)

    mean = F.col("amount") / F.col("n")
    total, n, within, free, between, inverse = buyers.where("n > 0").agg(
        F.sum("amount"), F.sum("n"), F.sum(F.col("squares") - F.col("amount") * mean), F.sum(F.col("n") - 1),
        F.var_pop(mean), F.avg(1 / F.col("n"))).first()
    overall = total / n if n else 0.0
    noise = within / free if free else 0.0
    # How many orders the mean of all counts for beside a buyer's own.
    weight = noise / max((between or 0.0) - noise * (inverse or 0.0), noise * 1e-6, 1e-9)
    seen = F.greatest(F.col("years"), F.lit(1 / YEAR))
    own, error = F.col("orders") / seen, F.sqrt("orders") / seen
    common = (F.col("orders") + shape) / (seen + scale)
    expected = F.greatest(own - error, F.least(own + error, common)) * (days / YEAR)
    per_order = (F.col("amount") + overall * weight) / F.greatest(F.col("n") + weight, F.lit(1e-9))
    return buyers.select("user_id", expected.alias("expected_orders"),
                         F.greatest(expected * per_order, F.lit(0.0)).alias("expected_spend"))
