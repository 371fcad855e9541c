"""Names, reach, waits, forecasts and revenue levels where SQL can't state the result."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import breaks as BR
from tillroll.operators import lifetime as LT
from tillroll.operators import names as N
from tillroll.operators import reach as RE
from tillroll.operators.windows import latest_known
from tillroll.plans import analytics as A
from tillroll.plans.common import load
from tests.oracle import duckdb_rows


def _one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) < len(b):
        return a[i:] == b[i + 1:]
    return a[i + 1:] == b[i + 1:] or (a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:])


def _similar(users):
    white, people = " \t\n\r\v\f", []
    for user_id, first, last, email, phone in users:
        first, last = ((x or "").strip(white).lower() for x in (first, last))
        digits = "".join(c for c in phone or "" if c in "0123456789")
        if first and last:
            people.append((user_id, f"{first} {last}", (email or "").strip(white).lower() if email is not None else None,
                           digits if len(digits) >= 7 else None))
    for a, b in itertools.combinations(sorted(people), 2):
        if abs(len(a[1]) - len(b[1])) < 2 and _one_error(a[1], b[1]) and not any(x is not None and x == y for x, y in zip(a[2:], b[2:])):
            yield a[0], b[0], a[1], b[1]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similar_names_equal_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    _, users = duckdb_rows("SELECT user_id, first_name, last_name, email, phone FROM users", folder)
    assert sorted(map(tuple, A.similar_name_customers(spark, folder).collect())) == sorted(_similar(users))


def test_every_planted_typing_error_is_found(spark):
    # Made-up people and misspellings of their names, with repeated letters and letters outside ASCII.
    draw = random.Random(3)
    users, letters = [], "aabbéñ ß😀"
    for i in range(60):
        name = "".join(draw.choices(letters, k=draw.randint(2, 7)))
        at = draw.randrange(len(name))
        for typed in (name, name[:at] + name[at + 1:], name[:at] + draw.choice(letters) + name[at:], name[:at] + "x" + name[at + 1:],
                      name[:at] + name[at:at + 2][::-1] + name[at + 2:]):
            users.append((len(users), typed, "Li", draw.choice([None, "a@b.c", f"{i}@b.c"]), None))
    rows = spark.createDataFrame(users, "user_id bigint, first_name string, last_name string, email string, phone string")
    found = sorted(map(tuple, N.similar_name_customers(rows).collect()))
    assert found == sorted(_similar(users)) and len(found) > 100


def test_latest_known_carries_values_across_partitions(spark):
    draw = random.Random(4)
    rows = [(min(draw.randrange(9), 3), i, draw.choice([None, None, None, i])) for i in range(400)]
    expected, last = {}, {}
    for group, at, value in sorted(rows):
        last[group] = value if value is not None else last.get(group)
        expected[at] = last[group]
    got = latest_known(spark.createDataFrame(rows, "g int, at int, v int"), "g", ["at"], "v", "known", partitions=13)
    assert {r["at"]: r.known for r in got.collect()} == expected


def test_reach_is_near_the_exact_number_and_merges_twice_the_same(spark, sf01, tmp_path):
    found = {(r.period, r.period_start): r for r in A.buyer_reach_by_period(spark, sf01, str(tmp_path)).collect()}
    _, exact = duckdb_rows("""
        SELECT p, date_trunc(p, order_date)::DATE, count(*), count(DISTINCT user_id)
        FROM shop_orders, (VALUES ('week'), ('month'), ('quarter'), ('year')) t(p)
        WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2""", sf01)
    assert {(p, d) for p, d, *_ in exact} == set(found)
    errors = [abs(found[p, d].buyers_estimate / buyers - 1) for p, d, _, buyers in exact]
    assert all(found[p, d].orders == n for p, d, n, _ in exact)
    assert max(errors) <= 0.1 and np.mean(np.array(errors) <= 0.05) >= 0.95
    days = spark.read.parquet(str(tmp_path / "daily_buyers.parquet"))
    once, twice = (RE.reach(d).first().buyers_estimate for d in (days, days.union(days)))
    assert once == twice


def test_lifetime_value_beats_the_year_before(spark, sf01):
    (orders,) = load(spark, sf01, "shop_orders")
    value = A.customer_lifetime_value(spark, sf01)
    assert value.where("expected_orders >= 0 AND expected_spend >= 0").count() == value.count()

    def year(start, end, name):
        return orders.where(f"order_date >= '{start}' AND order_date < '{end}'").groupBy("user_id").agg(
            F.count(F.lit(1)).alias(f"orders_{name}"), F.sum("total_amount").alias(f"spend_{name}"))

    both = value.join(year("2025-11-02", "2026-11-02", "next"), "user_id", "left") \
        .join(year("2024-11-02", "2025-11-02", "before"), "user_id", "left").na.fill(0)
    for what in ("orders", "spend"):
        ours, plain = both.agg(F.sum(F.expr(f"pow(expected_{what} - {what}_next, 2)")),
                               F.sum(F.expr(f"pow({what}_before - {what}_next, 2)"))).first()
        assert ours <= plain
    earlier = A.LT.customer_lifetime_value(orders.where("order_date < '2025-11-02'"))
    assert earlier.exceptAll(value).count() == 0
    assert A.LT.customer_lifetime_value(orders.limit(0)).count() == 0


def test_rates_are_recovered(spark):
    # Made-up buyers with rates from a known distribution.
    draw = np.random.default_rng(1)
    years = draw.integers(300, 700, 60_000) / 365
    orders = draw.poisson(draw.gamma(0.8, 1 / 0.5, 60_000) * years)
    rows = spark.createDataFrame(list(zip(orders.tolist(), years.tolist())), "orders bigint, years double").where("orders > 0")
    assert LT.fit_rates(rows) == pytest.approx((0.8, 0.5), rel=0.1)


def test_runs_equal_exhaustive_search():
    draw = np.random.default_rng(2)
    for n in range(1, 10):
        for values in (draw.integers(0, 5, n) * 100.0, np.full(n, 123.45), np.repeat([1.0, 90.0], 5)[:n]):
            price = 1.5 * np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0
            options = []
            for k in range(n):
                for inner in itertools.combinations(range(1, n), k):
                    parts = np.split(values, inner)
                    options.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * (k + 1), 6), k + 1))
            cuts = BR.best_runs(values)
            parts = np.split(values, cuts[1:])
            assert (round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(cuts), 6), len(cuts)) == min(options)


def test_revenue_runs_cover_every_week_and_find_a_planted_break(spark, sf01):
    runs = A.category_revenue_breaks(spark, sf01).collect()
    for name in {r.category_name for r in runs}:
        own = sorted((r.from_week, r.to_week) for r in runs if r.category_name == name)
        assert str(own[-1][1]) == "2026-10-26"
        assert all((b[0] - a[1]).days == 7 for a, b in zip(own, own[1:]))
    # Made up: 40 weeks at about 100, then 40 at about 300.
    draw = np.random.default_rng(3)
    assert BR.best_runs(np.repeat([100.0, 300.0], 40) + draw.normal(0, 20, 80)) == [0, 40]
