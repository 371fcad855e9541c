"""Distinct buyers of any range of days from stored daily summaries.

A summary is a theta sketch of the day's buyers: the smallest hashes of their
ids, at most a few tens of kilobytes however many there are. Sketches merge
without counting a buyer twice, in any order, so any range is answered from its
days alone and the orders are never read again. The error doesn't grow with the
number of days merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import time as TM

# 2**12 hashes: a standard error of about 1.6 %.
SKETCH_BITS = 12


def daily_buyers(orders: DataFrame) -> DataFrame:
    """``(day, orders, buyers)`` for each day with orders of a known buyer; ``buyers`` is a sketch."""
    return (orders.where("user_id IS NOT NULL AND order_date IS NOT NULL")
            .groupBy(TM.day_of("order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.theta_sketch_agg("user_id", SKETCH_BITS).alias("buyers")))


def reach(days: DataFrame, *period: str | Column) -> DataFrame:
    """Orders and estimated distinct buyers of the given daily summaries, by ``period`` if there is one."""
    return days.groupBy(*period).agg(F.sum("orders").alias("orders"),
                                     F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_BITS)).cast("double").alias("buyers_estimate"))


def buyer_reach_by_period(days: DataFrame) -> DataFrame:
    """:func:`reach` of every calendar week (from Monday), month, quarter and year with an order."""
    starts = F.create_map(F.lit("week"), TM.week_start("day"), *[
        part for unit in ("month", "quarter", "year") for part in (F.lit(unit), F.trunc("day", unit))])
    return reach(days.select("*", F.explode(starts).alias("period", "period_start")), "period", "period_start")
