"""Buyer-behaviour, calendar and business reports against reference SQL."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import coverage as CO
from tillroll.operators import customers as CU
from tillroll.operators import fulfilment as FU
from tillroll.operators import reports as R
from tillroll.operators import timeseries as TS
from tillroll.operators import waiting as WA
from tillroll.plans import analytics as A
from tillroll.plans.common import load
from tests.oracle import assert_same_rows

CASES = [
    (A.user_cohort_retention, TS.USER_COHORT_RETENTION_SQL),
    (A.rfm_scores, TS.RFM_SCORES_SQL),
    (A.user_order_gaps, TS.USER_ORDER_GAPS_SQL),
    (A.running_user_spend, TS.RUNNING_USER_SPEND_SQL),
    (A.new_vs_returning_daily, TS.NEW_VS_RETURNING_DAILY_SQL),
    (A.delivery_lead_times, TS.DELIVERY_LEAD_TIMES_SQL),
    (A.stock_cover_days, TS.STOCK_COVER_DAYS_SQL),
    (A.monthly_order_value_percentiles, TS.MONTHLY_ORDER_VALUE_PERCENTILES_SQL),
    (A.order_amount_outliers, TS.ORDER_AMOUNT_OUTLIERS_SQL),
    (A.daily_order_revenue, TS.DAILY_ORDER_REVENUE_SQL),
    (A.monthly_category_sales, TS.MONTHLY_CATEGORY_SALES_SQL),
    (A.weekly_product_units, TS.WEEKLY_PRODUCT_UNITS_SQL),
    (A.order_amount_reconciliation, R.ORDER_AMOUNT_RECONCILIATION_SQL),
    (A.line_amount_consistency, R.LINE_AMOUNT_CONSISTENCY_SQL),
    (A.email_duplicate_groups, R.EMAIL_DUPLICATE_GROUPS_SQL),
    (A.top_products_per_category, R.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (A.top_customers_by_spend, R.TOP_CUSTOMERS_BY_SPEND_SQL),
    (A.price_band_sales, R.PRICE_BAND_SALES_SQL),
    (A.loyalty_tier_summary, R.LOYALTY_TIER_SUMMARY_SQL),
    (A.user_category_spend, R.USER_CATEGORY_SPEND_SQL),
    (A.basket_size_histogram, R.BASKET_SIZE_HISTOGRAM_SQL),
    (A.order_status_funnel, R.ORDER_STATUS_FUNNEL_SQL),
    (A.unified_customers, CU.UNIFIED_CUSTOMERS_SQL),
    (A.sales_cube, R.SALES_CUBE_SQL),
    (A.line_status_as_of, WA.LINE_STATUS_AS_OF_SQL),
    (A.repurchase_survival, WA.REPURCHASE_SURVIVAL_SQL),
    (A.mart_coverage_report, CO.MART_COVERAGE_REPORT_SQL),
    (A.pending_order_fulfilment, FU.PENDING_ORDER_FULFILMENT_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_analytics_match_sql(spark, request, which, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(spark, folder), sql, folder)


def test_forecast_beats_the_mean_of_four_weeks(spark, sf01):
    lines, orders, products = load(spark, sf01, "order_details", "shop_orders", "products")
    forecast = A.product_demand_forecast(spark, sf01)
    assert forecast.count() == 4 * products.count() and forecast.where("forecast_units >= 0").count() == forecast.count()
    sales = TS.weekly_product_units(lines, orders)
    plain = (sales.where("week_start >= DATE '2026-10-05' AND week_start < DATE '2026-11-02'")
             .groupBy("product_id").agg((F.sum("units") / 4).alias("plain")))
    error = (forecast.join(sales, ["product_id", "week_start"], "left").join(plain, "product_id", "left")
             .na.fill(0).agg(F.sum(F.expr("pow(forecast_units - units, 2)")), F.sum(F.expr("pow(plain - units, 2)"))))
    ours, simple = error.first()
    assert ours <= simple


def test_forecast_remembers_old_sales(spark):
    # Made up: product 1 sold 10 units in the last week, product 2 three years before.
    orders = spark.sql("SELECT * FROM VALUES (1, TIMESTAMP'2026-10-28'), (2, TIMESTAMP'2023-11-01') AS t(order_id, order_date)")
    lines = spark.sql("SELECT order_id AS order_detail_id, order_id, order_id AS product_id, 10 AS quantity, 1.0D AS unit_price,"
                      " 10.0D AS total_price FROM VALUES (1), (2) AS t(order_id)")
    forecast = TS.product_demand_forecast(lines.select("product_id"), lines, orders, weeks_ahead=1).collect()
    assert {r.product_id: r.forecast_units for r in forecast} == pytest.approx({1: 10 * 0.03, 2: 10 * 0.03 * 0.97 ** 156})


def test_forecast_ignores_later_orders(spark, sf001):
    lines, orders, products = load(spark, sf001, "order_details", "shop_orders", "products")
    whole = TS.product_demand_forecast(products, lines, orders)
    earlier = TS.product_demand_forecast(products, lines.union(lines), orders.where("order_date < '2026-11-02'"))
    assert sorted(whole.collect()) == sorted(earlier.collect())
