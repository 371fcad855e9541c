"""Weeks in which a category's revenue moved to a new level.

Spark reduces the lines to one row per category and week. A series then has as
many values as the calendar has weeks, so each is cut by exact dynamic
programming within one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import time as TM
from tillroll.functions.money import cents
from tillroll.operators.joins import product_dimension
from tillroll.operators.lines import distinct_lines
from tillroll.operators.prepare import timestamp_literal

BREAKS_AS_OF = "2026-11-02 00:00:00"


def best_runs(values: np.ndarray) -> list[int]:
    """Where each run starts if ``values`` are cut so that squared distances to the runs' means cost least.

    Each run costs three times the noise between neighbours times the logarithm
    of the length as well. Of equally good cuts, the one with fewest runs is taken.
    """
    n = len(values)
    if n == 1:
        return [0]
    price = 1.5 * np.mean(np.diff(values) ** 2) * math.log(n)
    values = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(v)) for v in (values, values ** 2))
    # Costs nearer than this are equal but for rounding.
    same = 1e-9 * (squares[-1] + price)
    cost, runs, start = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for end in range(1, n + 1):
        begin = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        total = cost[:end] + np.maximum(within, 0) + price
        good = np.flatnonzero(total <= total.min() + same)
        start[end] = good[np.argmin(runs[good])]
        cost[end], runs[end] = total[start[end]], runs[start[end]] + 1
    cuts, end = [], n
    while end:
        end = start[end]
        cuts.append(int(end))
    return cuts[::-1]


def _runs_of_series(last_week: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["week"].min()
        values = np.zeros(last_week - first + 1)
        values[rows["week"] - first] = rows["revenue"]
        cuts = best_runs(values)
        ends = cuts[1:] + [len(values)]
        return pd.DataFrame({"category_name": rows["category_name"].iloc[0], "from_week": [first + a for a in cuts],
                             "to_week": [first + b - 1 for b in ends],
                             "mean_revenue": [values[a:b].mean() for a, b in zip(cuts, ends)]})
    return run


def category_revenue_breaks(lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame,
                            as_of=BREAKS_AS_OF) -> DataFrame:
    """Runs of weeks before ``as_of``, a Monday, in which a category name's revenue kept one level.

    A series begins with the category's first line; weeks without revenue count as 0.
    """
    monday, end = F.lit("1970-01-05").cast("date"), timestamp_literal(as_of)
    week = (F.datediff(TM.week_start("order_date"), monday) / 7).cast("int")
    past = orders.where(F.col("order_date") < end).select("order_id", week.alias("week"))
    known = distinct_lines(lines.where("order_id IS NOT NULL AND product_id IS NOT NULL")
                           .select("order_detail_id", "order_id", "product_id", "total_price"), cluster_by="order_id")
    weekly = (known.join(past, "order_id").join(product_dimension(products, categories), "product_id")
              .groupBy("category_name", "week")
              .agg(F.coalesce(F.sum(cents("total_price")).cast("double"), F.lit(0.0)).alias("revenue")))
    last_week = orders.sparkSession.range(1).select((F.datediff(F.to_date(end), monday) / 7).cast("int") - 1).first()[0]
    runs = weekly.groupBy("category_name").applyInPandas(
        _runs_of_series(last_week), "category_name string, from_week int, to_week int, mean_revenue double")
    return runs.select("category_name", *[F.date_add(monday, F.col(c) * 7).alias(c) for c in ("from_week", "to_week")], "mean_revenue")
