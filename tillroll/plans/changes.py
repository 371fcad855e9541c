"""Change-feed jobs: deduplicate the feed, merge it into the orders replica, point-in-time views,
feed diagnostics and the incremental refresh of the user mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import changes as C
from tillroll.operators import marts as M
from tillroll.plans.common import as_store, load, target_store
from tillroll.session import checkpoint_dir
from tillroll.streaming import buckets as B
from tillroll.streaming.changes import STATE_SCHEMA


def dedup_order_changes(spark: SparkSession, source, target=None) -> DataFrame:
    """Write the feed without repeated deliveries to table ``order_changes_dedup``."""
    (changes,) = load(spark, source, "order_changes")
    store = target_store(spark, target, "order_changes_dedup")
    store.overwrite(C.dedup_order_changes(changes), "order_changes_dedup")
    return store.read(spark, "order_changes_dedup")


def merge_order_changes(spark: SparkSession, source, target=None) -> DataFrame:
    """Apply the whole feed to the orders replica at ``target`` and return the merged orders.

    The merged orders replace table ``shop_orders``; table ``orders_state`` holds
    them with the version that each is in. Rerunning with the same changes
    leaves both as they are, and a run stopped part-way is simply run again.
    Without a target the replica starts from the snapshot ``shop_orders`` of
    ``source``.
    """
    orders, changes = load(spark, source, "shop_orders", "order_changes")
    store = target_store(spark, target, "orders_replica")
    state = store.read(spark, "orders_state", schema=None) if store.exists(spark, "orders_state") \
        else C.orders_state(orders)
    store.overwrite(C.apply_changes(state, changes), "orders_state")
    store.overwrite(C.visible_orders(store.read(spark, "orders_state", schema=None)), "shop_orders")
    return store.read(spark, "shop_orders")


def orders_as_of(spark: SparkSession, source, as_of: str = C.ORDERS_AS_OF_TIME) -> DataFrame:
    orders, changes = load(spark, source, "shop_orders", "order_changes")
    return C.orders_as_of(orders, changes, as_of)


def order_history(spark: SparkSession, source, target=None) -> DataFrame:
    """Write every version of every order to table ``order_history``."""
    orders, changes = load(spark, source, "shop_orders", "order_changes")
    store = target_store(spark, target, "order_history")
    store.overwrite(C.order_history(orders, changes), "order_history")
    return store.read(spark, "order_history")


def replica_drift_report(spark: SparkSession, source) -> DataFrame:
    """Orders in which the stored replica ``shop_orders`` is behind the change feed."""
    orders, changes = load(spark, source, "shop_orders", "order_changes")
    return C.replica_drift_report(orders, changes)


def late_changes_report(spark: SparkSession, source) -> DataFrame:
    (changes,) = load(spark, source, "order_changes")
    return C.late_changes_report(changes)


def order_status_durations(spark: SparkSession, source) -> DataFrame:
    (changes,) = load(spark, source, "order_changes")
    return C.order_status_durations(changes)


USER_MART_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c in ("user_id", "total_orders", "most_purchased_product_count")
                                               else T.DoubleType() if c in ("total_spent", "highest_spent_category", "avg_order_value",
                                                                            "max_order_value") else T.StringType())
                                 for c in M.USER_MART_COLUMNS])


def _replace_users(held: DataFrame, users: DataFrame) -> DataFrame:
    """The mart rows ``held`` with those of ``users`` replaced, or removed where they have none."""
    return held.join(users.select("user_id"), "user_id", "left_anti").unionByName(users.where("_joined").drop("_joined"))


def refresh_user_mart_incrementally(spark: SparkSession, source, folder: str) -> int:
    """Apply the feed's not-yet-applied changes to the replica and refresh the user mart for touched users.

    ``folder`` holds ``orders_state`` (the replica) and ``user_orders_mart``, both
    tables of :mod:`tillroll.streaming.buckets`, and ``applied_changes`` (change
    ids already applied). On the first run the replica and the mart are built
    in full from the snapshot. Only users whose orders a new change touched, as
    old or new buyer, are recomputed, and only their buckets of the mart are
    written. Returns the number of newly applied changes.

    The mart is written before the replica and the record of applied changes
    last, and the replica's versioned upsert ignores changes it already holds,
    so a run stopped at any point is completed by running it again.
    """
    orders, users, lines, products, categories, changes = load(
        spark, source, "shop_orders", "users", "order_details", "products", "product_categories", "order_changes")
    store = as_store(folder)
    state_at, mart_at = f"{folder}/orders_state", f"{folder}/user_orders_mart"
    B.create(C.orders_state(orders), state_at, "order_id")
    B.create(M.user_orders_mart(orders, users, lines, products, categories), mart_at, "user_id")
    checkpoint_dir(spark)
    if store.exists(spark, "applied_changes"):
        changes = changes.join(store.read(spark, "applied_changes", schema=None), "change_id", "left_anti")
    new_changes = changes.dropDuplicates(["change_id"]).checkpoint(eager=True)
    n_new = new_changes.count()
    if n_new == 0:
        return 0

    state = B.read(spark, state_at, STATE_SCHEMA)
    after = C.visible_orders(C.apply_changes(state, new_changes)).checkpoint(eager=True)
    affected = C.touched_users(C.visible_orders(state), after, new_changes).checkpoint(eager=True)
    their_orders = after.join(affected, "user_id", "left_semi")
    their_lines = lines.join(their_orders.select("order_id"), "order_id", "left_semi")
    recomputed = M.user_orders_mart(their_orders, users.join(affected, "user_id", "left_semi"), their_lines,
                                    products, categories).withColumn("_joined", F.lit(True))
    B.update(affected.join(recomputed, "user_id", "left"), mart_at, USER_MART_SCHEMA, "user_id", _replace_users)
    B.update(new_changes, state_at, STATE_SCHEMA, "order_id", C.apply_changes)
    store.append(new_changes.select("change_id"), "applied_changes")
    return n_new


def read_user_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The user mart that :func:`refresh_user_mart_incrementally` keeps in ``folder``."""
    return B.read(spark, f"{folder}/user_orders_mart", USER_MART_SCHEMA)


def incremental_user_orders_mart(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Build the user mart, then refresh it incrementally with the change feed; returns the mart."""
    folder = target_store(spark, target, "incremental_user_mart").root
    refresh_user_mart_incrementally(spark, as_store(source), folder)
    return read_user_mart(spark, folder)


INCREMENTAL_USER_ORDERS_MART_SQL = (
    f"WITH merged AS ({C.MERGE_ORDER_CHANGES_SQL})\n"
    + M.USER_ORDERS_MART_SQL.replace("WITH l AS", ", l AS", 1).replace("FROM shop_orders o", "FROM merged o")
)
