"""Business reports over orders, lines, products and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents, exact_sum, exact_sum_or_zero, round_cents
from tillroll.functions.text import canonical_label, normalized_email
from tillroll.functions.time import month_start
from tillroll.operators.graph import CATEGORY_PATHS_SQL, category_paths
from tillroll.operators.joins import ENRICHED_ORDER_LINES_SQL
from tillroll.operators.lines import distinct_lines

STATUS_LABELS = ["Pending", "Shipped", "Completed"]
TIER_LABELS = ["Gold", "Silver", "Bronze"]


def order_amount_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's amount against the exact sum of its distinct lines, flagged when they differ."""
    per_order = (
        distinct_lines(lines.select("order_detail_id", "order_id", "total_price")
                       .where(F.col("order_id").isNotNull()), cluster_by="order_id")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum(cents("total_price")).alias("_line_total"))
    )
    diff = cents("total_amount") - F.col("_line_total")
    return (
        orders.select("order_id", "total_amount")
        .join(per_order, "order_id", "left")
        .select(
            "order_id", "total_amount",
            F.coalesce(F.col("line_count"), F.lit(0).cast("bigint")).alias("line_count"),
            F.col("_line_total").cast("double").alias("line_total"),
            diff.cast("double").alias("difference"),
            F.coalesce(diff == 0, F.lit(False)).alias("matched"),
        )
    )


ORDER_AMOUNT_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
p AS (SELECT order_id, count(*) AS line_count, sum(total_price::DECIMAL(18,2)) AS line_total
      FROM l WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.total_amount, coalesce(p.line_count, 0)::BIGINT AS line_count,
       p.line_total::DOUBLE AS line_total,
       (o.total_amount::DECIMAL(18,2) - p.line_total)::DOUBLE AS difference,
       coalesce(o.total_amount::DECIMAL(18,2) - p.line_total = 0, false) AS matched
FROM shop_orders o LEFT JOIN p ON p.order_id = o.order_id
"""


def line_amount_consistency(lines: DataFrame) -> DataFrame:
    """Distinct lines whose total price is missing or differs from quantity times unit price in cents."""
    expected = round_cents(F.col("quantity") * F.col("price_per_unit"))
    return (
        distinct_lines(lines.select("order_detail_id", "quantity", "price_per_unit", "total_price"))
        .select("order_detail_id", "quantity", "price_per_unit", "total_price", expected.alias("expected_total"))
        .where(F.col("total_price").isNull()
               | (F.abs(F.col("total_price") - F.col("expected_total")) >= F.lit(0.005)))
    )


LINE_AMOUNT_CONSISTENCY_SQL = """
WITH l AS (SELECT DISTINCT order_detail_id, quantity, price_per_unit, total_price FROM order_details),
x AS (SELECT *, round((quantity * price_per_unit)::DECIMAL(38,10), 2)::DOUBLE AS expected_total FROM l)
SELECT * FROM x WHERE total_price IS NULL OR abs(total_price - expected_total) >= 0.005
"""


def email_duplicate_groups(users: DataFrame) -> DataFrame:
    """Groups of two or more users whose e-mails are equal ignoring case and surrounding white space.

    ``user_ids`` lists a group's members, so it is as long as the group; the
    group key and counts are aggregated with map-side combining first.
    """
    u = users.select("user_id", normalized_email("email").alias("normalized_email")) \
        .where(F.col("normalized_email").isNotNull())
    return (
        u.groupBy("normalized_email")
        .agg(F.count(F.lit(1)).alias("users"), F.min("user_id").alias("first_user_id"),
             F.sort_array(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("users") >= 2)
    )


EMAIL_DUPLICATE_GROUPS_SQL = """
WITH u AS (SELECT user_id, lower(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))
                  AS normalized_email FROM users WHERE email IS NOT NULL)
SELECT normalized_email, count(*)::BIGINT AS users, min(user_id) AS first_user_id,
       list(user_id ORDER BY user_id) AS user_ids
FROM u GROUP BY normalized_email HAVING count(*) >= 2
"""


def product_units(lines: DataFrame) -> DataFrame:
    """Units per product over distinct lines."""
    return (
        distinct_lines(lines.select("order_detail_id", "product_id", "quantity"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.sum("quantity").alias("units"))
    )


def top_products_per_category(lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with most units in each category (ties by lower product id).

    Units are aggregated per product first; the ranking window then sees one
    row per product of the category.
    """
    ranked = (
        product_units(lines)
        .join(products.select("product_id", "category_id").where(F.col("category_id").isNotNull()), "product_id")
        .withColumn("rank", F.row_number().over(
            Window.partitionBy("category_id").orderBy(F.col("units").desc(), F.col("product_id"))))
        .where(F.col("rank") <= k)
    )
    return ranked.select("category_id", F.col("rank").cast("int"), "product_id", "units")


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT order_detail_id, product_id, quantity FROM order_details),
u AS (SELECT product_id, sum(quantity)::BIGINT AS units FROM l WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT p.category_id, u.product_id, u.units,
             row_number() OVER (PARTITION BY p.category_id ORDER BY u.units DESC, u.product_id) AS rank
      FROM u JOIN products p ON p.product_id = u.product_id WHERE p.category_id IS NOT NULL)
SELECT category_id, rank::INT AS rank, product_id, units FROM r WHERE rank <= 3
"""


def top_customers_by_spend(orders: DataFrame, users: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` known users with the highest exact order total (ties by lower user id).

    Each task keeps only its own top ``k`` before the final ranking, so the
    final sort sees at most ``k`` rows per partition.
    """
    spend = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.coalesce(F.sum(cents("total_amount")), F.lit(0).cast("decimal(28,2)")).alias("_spent"))
        .join(users.select("user_id", "email"), "user_id", "inner")
    )
    top = spend.orderBy(F.col("_spent").desc(), F.col("user_id")).limit(k)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("_spent").desc(), F.col("user_id"))))
        .select(F.col("rank").cast("int"), "user_id", "email", "orders", F.col("_spent").cast("double").alias("total_spent"))
    )


TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH s AS (SELECT o.user_id, count(*)::BIGINT AS orders,
                  coalesce(sum(o.total_amount::DECIMAL(18,2)), 0) AS spent
           FROM shop_orders o WHERE o.user_id IS NOT NULL GROUP BY o.user_id),
r AS (SELECT row_number() OVER (ORDER BY s.spent DESC, s.user_id) AS rank, s.user_id, u.email, s.orders,
             s.spent::DOUBLE AS total_spent
      FROM s JOIN users u ON u.user_id = s.user_id)
SELECT rank::INT AS rank, user_id, email, orders, total_spent FROM r WHERE rank <= 100
"""


PRICE_BANDS = [(25, "0-25"), (50, "25-50"), (100, "50-100"), (250, "100-250"), (500, "250-500")]


def price_band(col: str = "price"):
    out = F.when(F.col(col).isNull(), F.lit(None).cast("string"))
    for upper, label in PRICE_BANDS:
        out = out.when(F.col(col) < upper, label)
    return out.otherwise("500+")


def price_band_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per price band of products: product count, units and exact revenue of their distinct lines."""
    sales = (
        distinct_lines(lines.select("order_detail_id", "product_id", "quantity", "total_price"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(cents("total_price")).alias("_rev"))
    )
    return (
        products.select("product_id", price_band("price").alias("price_band"))
        .join(sales, "product_id", "left")
        .groupBy("price_band")
        .agg(F.count(F.lit(1)).alias("products"),
             F.coalesce(F.sum("units"), F.lit(0).cast("bigint")).alias("units"),
             F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("revenue"))
    )


PRICE_BAND_SALES_SQL = """
WITH l AS (SELECT DISTINCT order_detail_id, product_id, quantity, total_price FROM order_details),
s AS (SELECT product_id, sum(quantity) AS units, sum(total_price::DECIMAL(18,2)) AS rev
      FROM l WHERE product_id IS NOT NULL GROUP BY product_id),
p AS (SELECT product_id, CASE WHEN price IS NULL THEN NULL WHEN price < 25 THEN '0-25' WHEN price < 50 THEN '25-50'
             WHEN price < 100 THEN '50-100' WHEN price < 250 THEN '100-250' WHEN price < 500 THEN '250-500'
             ELSE '500+' END AS price_band FROM products)
SELECT p.price_band, count(*)::BIGINT AS products, coalesce(sum(s.units), 0)::BIGINT AS units,
       coalesce(sum(s.rev), 0)::DOUBLE AS revenue
FROM p LEFT JOIN s ON s.product_id = p.product_id GROUP BY p.price_band
"""


def loyalty_tier_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per unified loyalty tier: users, buyers among them, their orders and exact spend."""
    per_user = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum(cents("total_amount")).alias("_spent"))
    )
    return (
        users.select("user_id", canonical_label("loyalty_status", TIER_LABELS, "None").alias("tier"))
        .join(per_user, "user_id", "left")
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("users"), F.count("_orders").alias("buyers"),
             F.coalesce(F.sum("_orders"), F.lit(0).cast("bigint")).alias("orders"),
             F.coalesce(F.sum("_spent").cast("double"), F.lit(0.0)).alias("spent"))
    )


def _sql_label(col: str, labels: list[str], null_label: str) -> str:
    t = f"trim({col}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
    cases = " ".join(f"WHEN lower({t}) = '{lab.lower()}' THEN '{lab}'" for lab in labels)
    return f"CASE WHEN {col} IS NULL THEN '{null_label}' {cases} ELSE {t} END"


LOYALTY_TIER_SUMMARY_SQL = f"""
WITH p AS (SELECT user_id, count(*) AS orders, sum(total_amount::DECIMAL(18,2)) AS spent
           FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT {_sql_label('u.loyalty_status', TIER_LABELS, 'None')} AS tier, count(*)::BIGINT AS users,
       count(p.user_id)::BIGINT AS buyers, coalesce(sum(p.orders), 0)::BIGINT AS orders,
       coalesce(sum(p.spent), 0)::DOUBLE AS spent
FROM users u LEFT JOIN p ON p.user_id = u.user_id GROUP BY 1
"""


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per unified order status: order count and exact amount."""
    return (
        orders.groupBy(canonical_label("status", STATUS_LABELS, "Unknown").alias("status"))
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum_or_zero("total_amount").alias("total_amount"))
    )


ORDER_STATUS_FUNNEL_SQL = f"""
SELECT {_sql_label('status', STATUS_LABELS, 'Unknown')} AS status, count(*)::BIGINT AS orders,
       coalesce(sum(total_amount::DECIMAL(18,2)), 0)::DOUBLE AS total_amount
FROM shop_orders GROUP BY 1
"""


def user_category_spend(enriched: DataFrame) -> DataFrame:
    """Per buyer and category name (null for none): lines, units and exact spend."""
    return enriched.groupBy("user_id", "category_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), exact_sum("total_price").alias("spend"))


USER_CATEGORY_SPEND_SQL = f"""
WITH e AS ({ENRICHED_ORDER_LINES_SQL})
SELECT user_id, category_name, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units,
       sum(total_price::DECIMAL(18,2))::DOUBLE AS spend
FROM e GROUP BY 1, 2
"""


def sales_cube(enriched: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines, exact sales and distinct buyers for every combination of month, tier and root category, with all subtotals.

    A null in one of the three columns stands for all its values. Lines are
    summed per buyer before the combinations are formed, so eight copies are
    made of the sums and not of the lines.
    """
    roots = (category_paths(categories).select("category_id", "root_id")
             .join(categories.select(F.col("category_id").alias("root_id"), F.col("name").alias("root_category")), "root_id")
             .select("category_id", "root_category"))
    tiers = users.select("user_id", canonical_label("loyalty_status", TIER_LABELS, "None").alias("tier"))
    per_buyer = (enriched.where("order_date IS NOT NULL")
                 .groupBy("user_id", "category_id", month_start("order_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum(cents("total_price")).alias("_sales"))
                 .join(tiers, "user_id").join(roots, "category_id", "left")
                 .withColumn("root_category", F.coalesce("root_category", F.lit("None"))))
    # The grand total of no rows is no row.
    return (per_buyer.cube("month", "tier", "root_category")
            .agg(F.sum("_lines").alias("lines"), F.coalesce(F.sum("_sales").cast("double"), F.lit(0.0)).alias("sales"),
                 F.count_distinct("user_id").alias("buyers")).where("lines > 0"))


SALES_CUBE_SQL = f"""
WITH e AS ({ENRICHED_ORDER_LINES_SQL}), k AS ({CATEGORY_PATHS_SQL}),
x AS (SELECT date_trunc('month', e.order_date)::DATE AS month, {_sql_label('u.loyalty_status', TIER_LABELS, 'None')} AS tier,
             coalesce(r.name, 'None') AS root_category, e.total_price, e.user_id
      FROM e JOIN users u ON u.user_id = e.user_id LEFT JOIN k ON k.category_id = e.category_id
      LEFT JOIN product_categories r ON r.category_id = k.root_id WHERE e.order_date IS NOT NULL)
SELECT month, tier, root_category, count(*)::BIGINT AS lines, coalesce(sum(total_price::DECIMAL(18,2)), 0)::DOUBLE AS sales,
       count(DISTINCT user_id)::BIGINT AS buyers
FROM x GROUP BY CUBE (month, tier, root_category) HAVING count(*) > 0
"""


def basket_size_histogram(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Number of orders by their count of distinct lines (0 for orders without lines)."""
    per_order = (
        lines.select("order_id", "order_detail_id").where(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        orders.select("order_id").join(per_order, "order_id", "left")
        .groupBy(F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("line_count"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


BASKET_SIZE_HISTOGRAM_SQL = """
WITH p AS (SELECT order_id, count(DISTINCT order_detail_id) AS n FROM order_details
           WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(p.n, 0)::BIGINT AS line_count, count(*)::BIGINT AS orders
FROM shop_orders o LEFT JOIN p ON p.order_id = o.order_id GROUP BY 1
"""
