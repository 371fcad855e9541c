"""Analytics jobs over the shop tables: buyer behaviour, calendar reports and business summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import breaks as BR
from tillroll.operators import coverage as CO
from tillroll.operators import customers as CU
from tillroll.operators import fulfilment as FU
from tillroll.operators import lifetime as LT
from tillroll.operators import names as N
from tillroll.operators import reach as RE
from tillroll.operators import reports as R
from tillroll.operators import timeseries as TS
from tillroll.operators import waiting as WA
from tillroll.plans.common import load, target_store
from tillroll.plans.marts import enriched_order_lines


def user_cohort_retention(spark: SparkSession, source) -> DataFrame:
    return TS.user_cohort_retention(*load(spark, source, "shop_orders"))


def rfm_scores(spark: SparkSession, source, as_of: str = TS.RFM_AS_OF) -> DataFrame:
    return TS.rfm_scores(*load(spark, source, "shop_orders"), as_of=as_of)


def user_order_gaps(spark: SparkSession, source) -> DataFrame:
    return TS.user_order_gaps(*load(spark, source, "shop_orders"))


def running_user_spend(spark: SparkSession, source) -> DataFrame:
    return TS.running_user_spend(*load(spark, source, "shop_orders"))


def new_vs_returning_daily(spark: SparkSession, source) -> DataFrame:
    return TS.new_vs_returning_daily(*load(spark, source, "shop_orders"))


def delivery_lead_times(spark: SparkSession, source) -> DataFrame:
    return TS.delivery_lead_times(*load(spark, source, "shop_orders"))


def stock_cover_days(spark: SparkSession, source, as_of: str = TS.STOCK_AS_OF) -> DataFrame:
    products, lines, orders = load(spark, source, "products", "order_details", "shop_orders")
    return TS.stock_cover_days(products, lines, orders, as_of=as_of)


def monthly_order_value_percentiles(spark: SparkSession, source) -> DataFrame:
    return TS.monthly_order_value_percentiles(*load(spark, source, "shop_orders"))


def order_amount_outliers(spark: SparkSession, source) -> DataFrame:
    return TS.order_amount_outliers(*load(spark, source, "shop_orders"))


def daily_order_revenue(spark: SparkSession, source) -> DataFrame:
    return TS.daily_order_revenue(*load(spark, source, "shop_orders"))


def monthly_category_sales(spark: SparkSession, source) -> DataFrame:
    return TS.monthly_category_sales(
        *load(spark, source, "order_details", "shop_orders", "products", "product_categories"))


def weekly_product_units(spark: SparkSession, source) -> DataFrame:
    return TS.weekly_product_units(*load(spark, source, "order_details", "shop_orders"))


def order_amount_reconciliation(spark: SparkSession, source) -> DataFrame:
    return R.order_amount_reconciliation(*load(spark, source, "shop_orders", "order_details"))


def line_amount_consistency(spark: SparkSession, source) -> DataFrame:
    return R.line_amount_consistency(*load(spark, source, "order_details"))


def email_duplicate_groups(spark: SparkSession, source) -> DataFrame:
    return R.email_duplicate_groups(*load(spark, source, "users"))


def top_products_per_category(spark: SparkSession, source) -> DataFrame:
    return R.top_products_per_category(*load(spark, source, "order_details", "products"))


def top_customers_by_spend(spark: SparkSession, source) -> DataFrame:
    return R.top_customers_by_spend(*load(spark, source, "shop_orders", "users"))


def price_band_sales(spark: SparkSession, source) -> DataFrame:
    return R.price_band_sales(*load(spark, source, "products", "order_details"))


def loyalty_tier_summary(spark: SparkSession, source) -> DataFrame:
    return R.loyalty_tier_summary(*load(spark, source, "users", "shop_orders"))


def user_category_spend(spark: SparkSession, source) -> DataFrame:
    return R.user_category_spend(enriched_order_lines(spark, source))


def basket_size_histogram(spark: SparkSession, source) -> DataFrame:
    return R.basket_size_histogram(*load(spark, source, "shop_orders", "order_details"))


def order_status_funnel(spark: SparkSession, source) -> DataFrame:
    return R.order_status_funnel(*load(spark, source, "shop_orders"))


def product_demand_forecast(spark: SparkSession, source, as_of: str = TS.FORECAST_AS_OF) -> DataFrame:
    products, lines, orders = load(spark, source, "products", "order_details", "shop_orders")
    return TS.product_demand_forecast(products, lines, orders, as_of)


def unified_customers(spark: SparkSession, source, target=None) -> DataFrame:
    """Write one row per person to ``unified_customers``, with the two tables that lead to it.

    ``customer_of_user`` gives every user its customer and
    ``orders_by_customer`` holds the orders with their buyers so replaced.
    """
    users, orders = load(spark, source, "users", "shop_orders")
    store = target_store(spark, target, "unified_customers")
    store.overwrite(CU.customer_of_user(users), "customer_of_user")
    customers = store.read(spark, "customer_of_user")
    store.overwrite(CU.orders_by_customer(orders, customers), "orders_by_customer")
    store.overwrite(CU.unified_customers(users, orders, customers), "unified_customers")
    return store.read(spark, "unified_customers")


def sales_cube(spark: SparkSession, source) -> DataFrame:
    return R.sales_cube(enriched_order_lines(spark, source), *load(spark, source, "users", "product_categories"))


def similar_name_customers(spark: SparkSession, source) -> DataFrame:
    return N.similar_name_customers(*load(spark, source, "users"))


def line_status_as_of(spark: SparkSession, source) -> DataFrame:
    return WA.line_status_as_of(*load(spark, source, "shop_orders", "order_changes"))


def repurchase_survival(spark: SparkSession, source, as_of: str = WA.SURVIVAL_AS_OF) -> DataFrame:
    return WA.repurchase_survival(*load(spark, source, "shop_orders"), as_of=as_of)


def buyer_reach_by_period(spark: SparkSession, source, target=None) -> DataFrame:
    """Write one summary per day to table ``daily_buyers`` and answer every calendar period from it."""
    store = target_store(spark, target, "buyer_reach")
    store.overwrite(RE.daily_buyers(*load(spark, source, "shop_orders")), "daily_buyers")
    return RE.buyer_reach_by_period(store.read(spark, "daily_buyers"))


def customer_lifetime_value(spark: SparkSession, source, as_of: str = LT.VALUE_AS_OF) -> DataFrame:
    return LT.customer_lifetime_value(*load(spark, source, "shop_orders"), as_of=as_of)


def category_revenue_breaks(spark: SparkSession, source, as_of: str = BR.BREAKS_AS_OF) -> DataFrame:
    return BR.category_revenue_breaks(
        *load(spark, source, "order_details", "shop_orders", "products", "product_categories"), as_of=as_of)


def mart_coverage_report(spark: SparkSession, source) -> DataFrame:
    return CO.mart_coverage_report(*load(spark, source, "order_details", "shop_orders", "users", "products"))


def pending_order_fulfilment(spark: SparkSession, source, target=None) -> DataFrame:
    """Allocate stock to pending orders; what each line got goes to table ``stock_allocations``."""
    orders, lines, products = load(spark, source, "shop_orders", "order_details", "products")
    store = target_store(spark, target, "stock_allocations")
    store.overwrite(FU.allocate_stock(orders, lines, products), "stock_allocations")
    return FU.order_fulfilment(store.read(spark, "stock_allocations"))
