"""Table jobs: scans, replacements, replication, reset, validated loads, exports and generation."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import generate as G
from tillroll.operators import quality as Q
from tillroll.plans import generate as PG
from tillroll.plans import tables as PT
from tillroll.sources.store import TableStore
from tests.oracle import assert_same_rows, duckdb_rows, normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_scan_table_keeps_every_row(spark, odd):
    df = PT.scan_table(spark, odd)
    _, expected = duckdb_rows("SELECT * FROM order_details", odd)
    assert df.columns == [f.name for f in S.ORDER_DETAILS.fields]
    assert _rows(df) == normalize(expected)


def test_overwrite_twice_holds_rows_once(spark, odd, tmp_path):
    df = PT.overwrite_table(spark, odd, TableStore(root=str(tmp_path)))
    _, expected = duckdb_rows("SELECT * FROM shop_orders", odd)
    assert _rows(df) == normalize(expected)
    assert dict(df.dtypes)["order_date"] == "timestamp_ntz"


def test_replicate_copies_and_replaces(spark, odd, tmp_path):
    target = TableStore(root=str(tmp_path / "replica"))
    report = {r.table_name: r.rows_copied for r in PT.replicate_tables(spark, odd, target).collect()}
    for name in S.REPORT_ORDER:
        _, expected = duckdb_rows(f"SELECT * FROM {name}", odd)
        assert report[name] == len(expected)
        assert _rows(target.read(spark, name)) == normalize(expected)
    # A second run over a smaller source replaces, so deleted rows disappear.
    small = TableStore(root=str(tmp_path / "small"))
    for name in S.REPORT_ORDER:
        small.overwrite(TableStore(root=odd).read(spark, name).limit(5), name)
    PT.replicate_tables(spark, small, target)
    assert target.read(spark, "users").count() == 5


def test_replicate_refuses_own_source(spark, tmp_path):
    store = TableStore(root=str(tmp_path))
    with pytest.raises(ValueError):
        PT.replicate_tables(spark, store, TableStore(root=str(tmp_path) + "/"))


def test_reset_tables_recreates_empty(spark, sf001, tmp_path):
    target = TableStore(root=str(tmp_path / "store"))
    target.overwrite(TableStore(root=sf001).read(spark, "users"), "users")
    rows = PT.reset_tables(spark, sf001, target).collect()
    assert len(rows) == sum(len(s.fields) for s in S.SHOP_TABLES.values())
    assert all(r.row_count == 0 for r in rows)
    required = {(r.table_name, r.column_name) for r in rows if not r.nullable}
    assert ("users", "email") in required and ("shop_orders", "user_id") not in required
    assert {r.data_type for r in rows if r.column_name == "order_date"} == {"timestamp_ntz"}


def test_reset_tables_in_catalog_database(spark, sf001):
    target = TableStore(database="tillroll_reset_test")
    rows = PT.reset_tables(spark, sf001, target).collect()
    assert all(r.row_count == 0 for r in rows)
    assert spark.catalog.tableExists("tillroll_reset_test.users")


def test_load_rejects_dirty_batch_and_writes_nothing(spark, sf001, tmp_path):
    target = TableStore(root=str(tmp_path / "store"))
    out = {r.table_name: r for r in PT.load_tables(spark, sf001, target).collect()}
    assert sum(r.violations for r in out.values()) > 0
    assert all(r.rows_loaded == 0 for r in out.values())
    assert all(target.read(spark, n).count() == 0 for n in S.SHOP_TABLES)


def _names(spark):
    return spark.createDataFrame([("Lamps",), ("Ropes",), (None,), ("Lamps",)], "name string")


def test_failed_replacement_keeps_the_table(spark, tmp_path, monkeypatch):
    store = TableStore(root=str(tmp_path))
    rows = spark.range(5).withColumnRenamed("id", "n")
    assert store.overwrite(rows, "numbers") == 5
    with pytest.raises(Exception):
        store.overwrite(rows.select(F.raise_error(F.lit("made up for the test")).alias("n")), "numbers")
    assert store.read_stored(spark, "numbers").count() == 5
    assert store.overwrite(rows.where("n < 2"), "numbers") == 2
    assert store.read_stored(spark, "numbers").count() == 2


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_ten_replacements_keep_one_earlier_version(spark, tmp_path, kind):
    if kind == "catalog":
        spark.sql("CREATE DATABASE IF NOT EXISTS tillroll_versions_test")
    store = TableStore(root=str(tmp_path)) if kind == "folder" else TableStore(database="tillroll_versions_test")
    for n in range(1, 11):
        assert store.overwrite(spark.range(n), "numbers") == n
    names = {p.name.removesuffix(".parquet") for p in tmp_path.iterdir()} if kind == "folder" else \
        {t.name for t in spark.catalog.listTables("tillroll_versions_test")}
    assert names == {"numbers", "_previous_numbers"}
    assert store.read_stored(spark, "_previous_numbers").count() == 9
    # Stopped after the table moved away: the old rows come back. Stopped one step later: the new ones stay.
    store._rename(spark, "numbers", "_leaving_numbers")
    assert store.exists(spark, "numbers") and store.read_stored(spark, "numbers").count() == 10
    store._rename(spark, "numbers", "_leaving_numbers")
    store._rename(spark, "_previous_numbers", "numbers")
    assert store.overwrite(spark.range(3), "numbers") == 3
    assert store.read_stored(spark, "_previous_numbers").count() == 9


def test_replication_keeps_extra_columns_and_refuses_itself(spark, tmp_path):
    source = TableStore(root=str(tmp_path / "shop"))
    source.overwrite(spark.createDataFrame([(1, "Lamps", None, "new")],
                                           "category_id bigint, name string, parent_category_id bigint, note string"),
                     "product_categories")
    target = TableStore(root=str(tmp_path / "copy"))
    PT.replicate_tables(spark, source, target, ("product_categories",))
    assert target.read_stored(spark, "product_categories").columns[-1] == "note"
    with pytest.raises(ValueError):
        PT.replicate_tables(spark, source, TableStore(root=f"file://{source.root}"), ("product_categories",))


def test_generated_references_name_existing_rows(spark, tmp_path):
    store = TableStore(root=str(tmp_path))
    for name, schema in S.SHOP_TABLES.items():
        # Made-up tables whose ids have gaps.
        rows = spark.range(12).select(*[
            (F.col("id") * 7 + 3).cast(f.dataType).alias(f.name) if f.name.endswith("_id")
            else F.lit(f"{name}" if f.dataType.simpleString() == "string" else None).cast(f.dataType).alias(f.name)
            for f in schema.fields])
        store.overwrite(rows, name)
    known = {i * 7 + 3 for i in range(12)}
    assert {r.user_id for r in PG.generate_orders(spark, store).collect()} <= known
    lines = PG.generate_order_details(spark, store).collect()
    assert lines and {r.order_id for r in lines} | {r.product_id for r in lines} <= known
    assert {r.name for r in PG.generate_categories(spark, store).collect()} == {"product_categories"}


def test_load_accepts_clean_batch_then_rejects_its_repeat(spark, tmp_path):
    batch = TableStore(root=str(tmp_path / "batch"))
    for name, df in G.generate_shop_tables(spark, _names(spark), scale=0.2, seed=3, as_of="2026-01-01 00:00:00").items():
        batch.overwrite(df, name)
    target = TableStore(root=str(tmp_path / "store"))
    first = {r.table_name: r for r in PT.load_tables(spark, batch, target).collect()}
    assert all(r.violations == 0 for r in first.values())
    assert all(r.rows_loaded == batch.read(spark, n).count() for n, r in first.items())
    again = {r.table_name: r for r in PT.load_tables(spark, batch, target).collect()}
    assert again["users"].violations > 0 and all(r.rows_loaded == 0 for r in again.values())
    assert target.read(spark, "users").count() == batch.read(spark, "users").count()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_valid_rows_are_loaded_and_the_rest_quarantined(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    target = TableStore(root=str(tmp_path / "store"))
    assert_same_rows(PT.load_valid_rows(spark, folder, target), Q.REJECTED_ROWS_SQL, folder)
    loaded = {n: target.read(spark, n) for n in S.SHOP_TABLES}
    assert Q.constraint_violations(loaded).count() == 0
    for name in S.SHOP_TABLES:
        rejected = target.read(spark, f"{name}_quarantine").count()
        assert loaded[name].count() + rejected == TableStore(root=folder).read(spark, name).distinct().count()


def test_a_rejected_category_rejects_all_below_it(spark):
    # Made up: 1 has no name, 2 to 9 hang below it in a chain; 20 and 21 are each other's parents.
    rows = [(1, None, None)] + [(i, "c", i - 1) for i in range(2, 10)] + [(20, "c", 21), (21, "c", 20), (30, "c", 99)]
    tables = {n: spark.createDataFrame([], s) for n, s in S.SHOP_TABLES.items()}
    batch = tables | {"product_categories": spark.createDataFrame(
        rows, "category_id bigint, name string, parent_category_id bigint")}
    found = {r.row_key: r.rule for r in Q.rejected_rows(Q.judge_batch(batch, tables)).collect()}
    assert found == {1: "not_null", **{i: "foreign_key" for i in range(2, 10)}, 30: "foreign_key"}


def test_keys_of_a_first_batch_are_judged_without_a_join(spark):
    # Made up: user 1 comes twice, one has no key, and 3 repeats the e-mail of 2.
    rows = [(1, "a@x"), (1, "a@x"), (2, "b@x"), (3, "b@x"), (None, "c@x"), (4, None)]
    users = spark.createDataFrame([(i, "f", "l", email, None, None, None) for i, email in rows],
                                  ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.SHOP_TABLES["users"].fields))
    empty = {n: spark.createDataFrame([], s) for n, s in S.SHOP_TABLES.items()}
    by_key = Q._reject_repeats(users.withColumn("rule", F.lit(None).cast("string")), users.limit(0), "user_id", "user_id")
    assert "Join" not in by_key._jdf.queryExecution().optimizedPlan().toString()

    def judged(*stored):
        found = Q.judge_batch(empty | {"users": users}, *stored)["users"].select("user_id", "email", "rule").collect()
        return sorted(map(tuple, found), key=str)

    expected = [(1, "a@x", None), (1, "a@x", None), (2, "b@x", None), (3, "b@x", "unique"), (4, None, "not_null"), (None, "c@x", "not_null")]
    assert judged() == judged(empty) == expected
    assert [r[2] for r in judged(empty | {"users": users.where("user_id = 1")})] == ["unique", "unique", None, "unique", "not_null", "not_null"]


def test_failed_append_leaves_every_table(spark, tmp_path, monkeypatch):
    store = TableStore(root=str(tmp_path))
    rows = spark.range(5).withColumnRenamed("id", "n")
    for name in ("a", "b", "c"):
        store.overwrite(rows, name)
    move = TableStore._move_files

    def fail_at_third(self, spark, old, new, files):
        if new == "c":
            raise OSError("made up for the test")
        move(self, spark, old, new, files)

    monkeypatch.setattr(TableStore, "_move_files", fail_at_third)
    with pytest.raises(OSError):
        store.append_together({n: rows for n in ("a", "b", "c")})
    assert [store.read_stored(spark, n).count() for n in ("a", "b", "c")] == [5, 5, 5]
    monkeypatch.undo()
    assert store.append_together({n: rows for n in ("a", "b", "c")}) == {"a": 5, "b": 5, "c": 5}
    assert [store.read_stored(spark, n).count() for n in ("a", "b", "c")] == [10, 10, 10]


def test_load_undoes_one_stopped_between_two_moves(spark, sf001, tmp_path, monkeypatch):
    clean = TableStore(root=str(tmp_path / "clean"))
    for name, df in G.generate_shop_tables(spark, _names(spark), scale=0.1, as_of="2026-01-01 00:00:00").items():
        clean.overwrite(df, name)
    target = TableStore(root=str(tmp_path / "target"))
    move = TableStore._move_files

    def stop_at_products(self, spark, old, new, files):
        if new == "products":
            raise OSError("made up for the test")
        move(self, spark, old, new, files)

    # As when the process is gone: nothing is undone or removed after the stop.
    monkeypatch.setattr(TableStore, "_move_files", stop_at_products)
    monkeypatch.setattr(TableStore, "undo_stopped_append", lambda self, spark: None)
    monkeypatch.setattr(TableStore, "_drop_own", lambda self, spark, name: None)
    with pytest.raises(OSError):
        PT.load_tables(spark, clean, target)
    assert target.read(spark, "users").count() > 0 and target.read(spark, "products").count() == 0
    monkeypatch.undo()
    loaded = {r.table_name: (r.violations, r.rows_loaded) for r in PT.load_tables(spark, clean, target).collect()}
    for name in S.SHOP_TABLES:
        assert loaded[name] == (0, clean.read(spark, name).count()) == (0, target.read(spark, name).count())


def test_generated_users_follow_the_given_tiers(spark, tmp_path):
    # Made-up users: three in four are Gold, none is Silver.
    given = spark.range(1000).select(F.col("id").alias("user_id"), *[F.lit("x").alias(c) for c in (
        "first_name", "last_name", "email", "phone")], F.lit(None).cast("timestamp").alias("registration_date"),
        F.when(F.col("id") % 4 > 0, " gold").otherwise("Bronze").alias("loyalty_status"))
    given.write.parquet(str(tmp_path / "users.parquet"))
    counts = {r.loyalty_status: r["count"] for r in
              PG.generate_users(spark, str(tmp_path)).groupBy("loyalty_status").count().collect()}
    assert set(counts) == {"Gold", "Bronze"} and 0.7 < counts["Gold"] / sum(counts.values()) < 0.8


def test_export_by_month_replaces_only_written_months(spark, odd, tmp_path):
    folder = str(tmp_path / "by_month")
    counts = {r.order_month: r.rows for r in PT.export_orders_by_month(spark, odd, folder).collect()}
    _, expected = duckdb_rows("SELECT strftime(order_date, '%Y-%m') AS m, count(*) FROM shop_orders GROUP BY 1", odd)
    assert counts == dict(expected)
    back = PT.read_orders_by_month(spark, folder).drop("order_month")
    _, rows = duckdb_rows("SELECT * FROM shop_orders", odd)
    assert _rows(back) == normalize(rows)
    # Rewriting one month from a store holding only that month leaves the others.
    one = TableStore(root=str(tmp_path / "one"))
    month = sorted(m for m in counts if m)[0]
    one.overwrite(TableStore(root=odd).read(spark, "shop_orders")
                  .where(F.date_format("order_date", "yyyy-MM") == month).limit(3), "shop_orders")
    PT.export_orders_by_month(spark, one, folder)
    after = {r.order_month: r["count"] for r in PT.read_orders_by_month(spark, folder).groupBy("order_month").count().collect()}
    assert after[month] == 3
    assert all(after[m] == n for m, n in counts.items() if m != month)


def test_generation_is_valid_and_independent_of_partitions(spark):
    a = G.generate_shop_tables(spark, _names(spark), scale=0.5, seed=11, as_of="2026-01-01 00:00:00")
    assert Q.constraint_violations(a).count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = G.generate_shop_tables(spark, _names(spark), scale=0.5, seed=11, as_of="2026-01-01 00:00:00")
        for name in S.SHOP_TABLES:
            assert sorted(a[name].collect()) == sorted(b[name].collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    users = a["users"]
    assert users.count() <= 750 and users.count() > 600
    assert users.agg(F.min("user_id"), F.max("user_id")).first() == (1, users.count())


def test_seed_to_marts_runs_end_to_end(spark, sf001, tmp_path):
    steps = PG.seed_to_marts(spark, sf001, TableStore(root=str(tmp_path / "run"))).collect()
    by = {(s.step, s.name): s.rows for s in steps}
    assert by[("load", "order_details")] == by[("generate", "order_details")] > 0
    assert by[("replicate", "users")] == by[("generate", "users")]
    assert by[("refresh", "product_sales_mart")] > 0 and by[("refresh", "user_orders_mart")] > 0
    assert os.path.isdir(str(tmp_path / "run" / "marts" / "user_orders_mart.parquet"))


def test_larger_tables_give_more_tasks_unless_the_session_says_otherwise(spark, tmp_path):
    session = spark.newSession()
    own, open_ = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(own, "4m")
    spark.range(1).write.parquet(str(tmp_path / "numbers.parquet"))
    assert TableStore(root=str(tmp_path)).read(session, "numbers").count() == 1
    assert (session.conf.get(own), session.conf.get(open_)) == ("4m", "8m")


def test_pieces_of_a_shuffle_do_not_grow_where_a_session_asks_for_few(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    spark.range(200_000).write.parquet(str(tmp_path / "numbers.parquet"))
    shuffled = TableStore(root=str(tmp_path)).read(session, "numbers").repartition("id")
    assert shuffled.rdd.getNumPartitions() > 4


def test_a_best_seller_is_joined_and_counted_in_several_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.range(4_000_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("product_id"),
                                  F.rand(1).alias("total_price")).write.parquet(str(tmp_path / "sales.parquet"))
    sales = TableStore(root=str(tmp_path)).read(session, "sales")
    joined = sales.join(session.range(4_000_000).withColumnRenamed("id", "product_id"), "product_id")
    tasks = joined.groupBy("product_id", F.spark_partition_id()).agg(F.count("total_price").alias("n")).where("product_id = 1").collect()
    assert sum(r.n for r in tasks) == 3_600_000
    assert max(r.n for r in tasks) < 2_000_000


def test_more_generated_rows_give_more_tasks(spark):
    assert G.generate_order_details(spark, orders=10, products=10, scale=3_000).rdd.getNumPartitions() >= 12
