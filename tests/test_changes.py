"""Change-feed merges, point-in-time views, diagnostics and the incremental mart."""

import pytest

from tillroll.operators import changes as C
from tillroll.plans import changes as PC
from tests.oracle import assert_same_rows

CASES = [
    (PC.dedup_order_changes, C.DEDUP_ORDER_CHANGES_SQL),
    (PC.merge_order_changes, C.MERGE_ORDER_CHANGES_SQL),
    (PC.orders_as_of, C.ORDERS_AS_OF_SQL),
    (PC.late_changes_report, C.LATE_CHANGES_REPORT_SQL),
    (PC.order_status_durations, C.ORDER_STATUS_DURATIONS_SQL),
    (PC.order_history, C.ORDER_HISTORY_SQL),
    (PC.replica_drift_report, C.REPLICA_DRIFT_REPORT_SQL),
    (PC.incremental_user_orders_mart, PC.INCREMENTAL_USER_ORDERS_MART_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_changes_match_sql(spark, request, which, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(spark, folder), sql, folder)


def test_merge_in_batches_equals_merge_at_once(spark, sf001):
    """Applying the feed in arrival-ordered slices, one slice twice, equals one merge."""
    from pyspark.sql import functions as F
    from tillroll.plans.common import load
    orders, changes = load(spark, sf001, "shop_orders", "order_changes")
    once = C.merge_order_changes(orders, changes)
    state = C.orders_state(orders)
    top = changes.agg(F.max("change_id")).first()[0]
    bounds = [top // 4, top // 2, 3 * top // 4]
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = changes
        if lo is not None:
            part = part.where(F.col("change_id") > lo)
        if hi is not None:
            part = part.where(F.col("change_id") <= hi)
        state = C.apply_changes(state, part).checkpoint(eager=True)
        state = C.apply_changes(state, part)
    assert sorted(C.visible_orders(state).collect()) == sorted(once.collect())


def test_merge_writes_the_orders_table(spark, sf001, tmp_path):
    from tillroll.sources.store import TableStore
    for _ in range(2):
        PC.merge_order_changes(spark, sf001, str(tmp_path))
        assert_same_rows(TableStore(root=str(tmp_path)).read(spark, "shop_orders"), C.MERGE_ORDER_CHANGES_SQL, sf001)


def test_incremental_mart_writes_only_buckets_of_touched_users(spark, sf001, tmp_path):
    from tillroll.plans.common import load
    from tillroll.sources.store import TableStore
    source, folder = TableStore(root=str(tmp_path / "shop")), str(tmp_path / "inc")
    for name in ("users", "product_categories", "products", "shop_orders", "order_details"):
        source.overwrite(TableStore(root=sf001).read(spark, name), name)
    (changes,) = load(spark, sf001, "order_changes")
    last = changes.where("user_id IS NOT NULL AND op = 'update'").agg({"change_id": "max"}).first()[0]
    source.overwrite(changes.where(f"change_id != {last}"), "order_changes")

    def files():
        return {p.relative_to(tmp_path) for p in (tmp_path / "inc" / "user_orders_mart").rglob("*.parquet")}

    assert PC.refresh_user_mart_incrementally(spark, source, folder) > 0
    before = files()
    assert PC.refresh_user_mart_incrementally(spark, source, folder) == 0 and files() == before
    source.overwrite(changes, "order_changes")
    assert PC.refresh_user_mart_incrementally(spark, source, folder) == 1
    # One change touches two buyers at most, and each lies in one bucket.
    assert 1 <= len({p.parts[-2] for p in files() - before}) <= 2
    assert_same_rows(PC.read_user_mart(spark, folder), PC.INCREMENTAL_USER_ORDERS_MART_SQL, sf001)


@pytest.mark.parametrize("moment", ["2024-06-01 00:00:00", "2025-07-01 00:00:00", "2026-12-31 00:00:00"])
def test_history_shows_the_orders_of_any_moment(spark, sf001, moment):
    from tillroll.plans.common import load
    orders, changes = load(spark, sf001, "shop_orders", "order_changes")
    then = C.order_history(orders, changes).where(
        f"(valid_from IS NULL OR valid_from <= TIMESTAMP_NTZ '{moment}') "
        f"AND (valid_to IS NULL OR valid_to > TIMESTAMP_NTZ '{moment}')").select(C.ORDER_COLUMNS)
    expected = C.orders_as_of(orders, changes, moment)
    assert then.exceptAll(expected).count() == 0 and expected.exceptAll(then).count() == 0
