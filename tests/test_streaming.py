"""Streaming jobs: one pass over the feed, and a feed split into arrival-ordered files processed
in several micro-batches with a stop and restart in the middle."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import changes as C
from tillroll.plans import streams as PS
from tillroll.streaming import buckets as B
from tillroll.streaming import changes as SC
from tillroll.streaming import waits as W
from tests.oracle import assert_same_rows, duckdb_rows, normalize

CASES = [
    (PS.stream_dedup_changes, C.DEDUP_ORDER_CHANGES_SQL),
    (PS.stream_order_changes_upsert, C.MERGE_ORDER_CHANGES_SQL),
    (PS.stream_status_counts, SC.STATUS_COUNTS_SQL),
    (PS.stream_hourly_order_revenue, SC.HOURLY_ORDER_REVENUE_SQL),
    (PS.order_delay_alerts, W.ORDER_DELAY_ALERTS_SQL),
    (PS.stream_order_shipments, W.STREAM_ORDER_SHIPMENTS_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_matches_sql(spark, request, which, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(spark, folder), sql, folder)


def _split_feed(spark, folder, out, parts):
    """Write the feed as ``parts`` files in arrival order, named so they list in that order."""
    changes = spark.read.parquet(os.path.join(folder, "order_changes.parquet"))
    ranked = changes.withColumn("_slice", F.ntile(parts).over(Window.orderBy("captured_at", "change_id")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out, f"slice-{i:03d}")
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_survives_restart_across_batches(spark, sf001, tmp_path, build, sql):
    slices = _split_feed(spark, sf001, str(tmp_path / "slices"), 4)
    feed = tmp_path / "feed"
    feed.mkdir()
    # Only the first two slices have arrived when the job first runs.
    for p in slices[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), feed / f"{os.path.basename(p)}-order_changes.parquet")
    for t in ("shop_orders.parquet",):
        shutil.copy(os.path.join(sf001, t), feed / t)
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")
    name = build.__name__
    run = {
        "stream_dedup_changes": lambda: SC.stream_dedup_changes(
            spark, SC.read_change_stream(spark, str(feed), "*order_changes.parquet", 1), target + "/sink", checkpoint),
        "stream_order_changes_upsert": lambda: SC.stream_order_changes_upsert(
            spark, SC.read_change_stream(spark, str(feed), "*order_changes.parquet", 1),
            spark.read.parquet(str(feed / "shop_orders.parquet")), target, checkpoint),
        "stream_status_counts": lambda: SC.stream_status_counts(
            spark, SC.read_change_stream(spark, str(feed), "*order_changes.parquet", 1), target, checkpoint),
        "stream_hourly_order_revenue": lambda: SC.stream_hourly_order_revenue(
            spark, SC.read_change_stream(spark, str(feed), "*order_changes.parquet", 1), target, checkpoint),
        "order_delay_alerts": lambda: W.order_delay_alerts(
            spark, SC.read_change_stream(spark, str(feed), "*order_changes.parquet", 1),
            spark.read.parquet(str(feed / "shop_orders.parquet")), target + "/sink", checkpoint),
        "stream_order_shipments": lambda: W.stream_order_shipments(
            spark, SC.read_change_stream(spark, str(feed), "*order_changes.parquet", 1),
            spark.read.parquet(str(feed / "shop_orders.parquet")), target + "/sink", checkpoint),
    }[name]
    run()
    # The rest arrives, one slice twice under another name (a repeated delivery), and the job resumes.
    for p in slices[2:] + [slices[1]]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dest = feed / f"{os.path.basename(p)}-again-order_changes.parquet"
                if p != slices[1]:
                    dest = feed / f"{os.path.basename(p)}-order_changes.parquet"
                os.link(os.path.join(p, f), dest)
    result = run()
    cols, expected = duckdb_rows(sql, sf001)
    assert result.columns == cols
    assert normalize([tuple(r) for r in result.collect()]) == normalize(expected)


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_reads_a_feed_kept_as_a_folder(spark, sf001, tmp_path, build, sql):
    spark.read.parquet(os.path.join(sf001, "order_changes.parquet")).repartition(3) \
        .write.parquet(str(tmp_path / "order_changes.parquet"))
    shutil.copy(os.path.join(sf001, "shop_orders.parquet"), tmp_path / "shop_orders.parquet")
    result = build(spark, str(tmp_path))
    assert normalize([tuple(r) for r in result.collect()]) == normalize(duckdb_rows(sql, sf001)[1])


def _saved(folder, name):
    """A copy of ``folder`` beside it."""
    return shutil.copytree(folder, folder.parent / name)


@pytest.mark.parametrize("name,sql", [("orders", C.MERGE_ORDER_CHANGES_SQL), ("statuses", SC.STATUS_COUNTS_SQL),
                                      ("hours", SC.HOURLY_ORDER_REVENUE_SQL)])
def test_a_stop_while_buckets_are_switched_loses_nothing(spark, sf001, tmp_path, name, sql):
    """Rebuild what a stop in the middle of the second batch leaves, and go on from there."""
    slices = _split_feed(spark, sf001, str(tmp_path / "slices"), 2)
    feed, target, checkpoint = (tmp_path / n for n in ("feed", "target", "checkpoint"))
    feed.mkdir()

    def arrive(i):
        for f in os.listdir(slices[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(slices[i], f), feed / f"{i}.parquet")

    def run(to, progress):
        changes = SC.read_change_stream(spark, str(feed), "*.parquet", 1)
        if name == "orders":
            return SC.stream_order_changes_upsert(spark, changes, spark.read.parquet(f"{sf001}/shop_orders.parquet"), str(to), str(progress))
        job = SC.stream_status_counts if name == "statuses" else SC.stream_hourly_order_revenue
        return job(spark, changes, str(to), str(progress))

    arrive(0)
    run(target, checkpoint)
    before, progress = _saved(target, "before"), _saved(checkpoint, "progress")
    arrive(1)
    run(target, checkpoint)
    # In every other bucket the new version has not arrived yet, and the old one it replaces is gone.
    switched = sorted(p.parent.relative_to(target) for p in target.glob("*/buckets-*/_place=*/_bucket=*/*.parquet")
                      if not (before / p.relative_to(target)).exists())
    assert switched
    stopped = shutil.copytree(target, tmp_path / "stopped", ignore=lambda folder, names: [
        n for n in names if os.path.relpath(os.path.join(folder, n), target) in {str(p) for p in switched[::2]}])
    result = run(stopped, progress)
    assert normalize([tuple(r) for r in result.collect()]) == normalize(duckdb_rows(sql, sf001)[1])


def test_a_stop_while_a_table_is_created_leaves_none(spark, tmp_path, monkeypatch):
    rows, path = spark.range(100).withColumnRenamed("id", "n"), str(tmp_path / "table")

    def fail(*_):
        raise OSError("made up for the test")

    write = B._write
    monkeypatch.setattr(B, "_write", lambda part, folder: (write(part.where("n < 50"), folder), fail()))
    with pytest.raises(OSError):
        B.create(rows, path, "n")
    monkeypatch.undo()
    assert not os.path.exists(path)
    B.create(rows, path, "n", 4)
    B.create(rows.limit(1), path, "n", 9)
    for _ in range(3):
        B.update(rows.where("n < 3"), path, rows.schema, "n", lambda held, batch: held.union(batch).distinct())
    assert sorted(r.n for r in B.read(spark, path, rows.schema).collect()) == list(range(100))


def test_an_alert_needs_no_further_change_and_certain_shipments_stay(spark, tmp_path):
    # Made up: order 1 is stored and silent, 2 ships late, 3 ships in time but its insert arrives last, 9 moves the clock.
    orders = spark.sql("SELECT 1L AS order_id, TIMESTAMP_NTZ'2026-01-01' AS order_date, ' PENDING' AS status")
    rows = [(1, 2, "insert", "2026-01-02", "2026-01-02", "Pending"), (2, 2, "update", "2026-01-06", "2026-01-06", "Shipped"),
            (3, 3, "update", "2026-01-05", "2026-01-06", "Shipped"), (4, 3, "insert", "2026-01-04", "2026-01-07", "Pending"),
            (5, 9, "insert", "2026-01-20", "2026-01-20", None), (6, 3, "update", "2026-01-04", "2026-01-21", "Shipped")]
    feed = tmp_path / "feed"
    found = []
    for i, row in enumerate(rows):
        spark.createDataFrame([row], "change_id bigint, order_id bigint, op string, changed_at string, captured_at string, status string") \
            .selectExpr("change_id", "order_id", "op", "CAST(changed_at AS TIMESTAMP_NTZ)", "CAST(captured_at AS TIMESTAMP_NTZ)",
                        "NULL::bigint AS user_id", "NULL::double AS total_amount", "status", "NULL::timestamp_ntz AS delivery_date") \
            .coalesce(1).write.mode("append").parquet(str(feed))
        if i in (3, 5):
            for job, name in ((W.order_delay_alerts, "alerts"), (W.stream_order_shipments, "shipments")):
                changes = SC.read_change_stream(spark, str(feed))
                found.append(sorted(tuple(r) for r in job(
                    spark, changes, orders, str(tmp_path / name), str(tmp_path / f"{name}-progress")).select("order_id").collect()))
    assert found == [[], [(3,)], [(1,), (2,)], [(3,)]]
    log = spark.read.parquet(str(tmp_path / "shipments"))
    assert log.where("certain").count() == 1 and log.count() == 2


@pytest.mark.parametrize("job,sql", [(PS.order_delay_alerts, W.ORDER_DELAY_ALERTS_SQL),
                                     (PS.stream_order_shipments, W.STREAM_ORDER_SHIPMENTS_SQL)])
def test_waits_are_followed_without_a_python_call_per_order(spark, sf001, monkeypatch, job, sql):
    # No Python worker can start, so all work on orders must be Spark's own.
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/python")
    assert_same_rows(job(spark, sf001), sql, sf001)
