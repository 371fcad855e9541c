"""One customer per person: user records that share an e-mail or phone number are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents
from tillroll.operators.graph import USER_DUPLICATE_CLUSTERS_SQL, user_duplicate_clusters

# Columns of which a customer takes the first stored value of its user records.
FIRST_KNOWN = ["first_name", "last_name", "email", "phone", "loyalty_status"]


def customer_of_user(users: DataFrame) -> DataFrame:
    """``(user_id, customer_id)`` for every user; a customer is named by its smallest user id."""
    clusters = user_duplicate_clusters(users).select("user_id", "cluster_id")
    return (users.select("user_id").distinct().join(clusters, "user_id", "left")
            .select("user_id", F.coalesce("cluster_id", "user_id").alias("customer_id")))


def orders_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The orders with each known buyer replaced by its customer; other buyers stay as they are."""
    return (orders.join(customers, "user_id", "left")
            .withColumn("user_id", F.coalesce("customer_id", "user_id")).select(orders.columns))


def unified_customers(users: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer with its details, number of orders and exact spend.

    Each detail is the stored value of the smallest user id that has one.
    Orders are summed per user before they meet the customers, so a heavy
    buyer is reduced to one row first.
    """
    spent = (orders.where("user_id IS NOT NULL").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("_orders"), F.sum(cents("total_amount")).alias("_spent")))
    first_known = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("user_id"))).alias(c) for c in FIRST_KNOWN]
    return (users.join(customers, "user_id").join(spent, "user_id", "left")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("user_records"), *first_known,
                 F.min("registration_date").alias("registration_date"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
                 F.coalesce(F.sum("_spent").cast("double"), F.lit(0.0)).alias("total_spent")))


_FIRST_KNOWN_SQL = ",\n       ".join(f"arg_min(u.{c}, u.user_id) FILTER (u.{c} IS NOT NULL) AS {c}" for c in FIRST_KNOWN)

UNIFIED_CUSTOMERS_SQL = f"""
WITH k AS (SELECT user_id, cluster_id FROM ({USER_DUPLICATE_CLUSTERS_SQL}) x),
s AS (SELECT user_id, count(*) AS n, sum(total_amount::DECIMAL(18,2)) AS spent FROM shop_orders GROUP BY user_id)
SELECT coalesce(k.cluster_id, u.user_id) AS customer_id, count(*)::BIGINT AS user_records,
       {_FIRST_KNOWN_SQL},
       min(u.registration_date) AS registration_date, coalesce(sum(s.n), 0)::BIGINT AS orders,
       coalesce(sum(s.spent), 0)::DOUBLE AS total_spent
FROM users u LEFT JOIN k ON k.user_id = u.user_id LEFT JOIN s ON s.user_id = u.user_id
GROUP BY 1
"""
