"""Constraint checks, quarantine, profile and load preparation against reference SQL."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import lines as L
from tillroll.operators import prepare as P
from tillroll.operators import quality as Q
from tillroll.plans import quality as PQ
from tests.oracle import assert_same_rows

CASES = [
    (PQ.check_not_null, Q.CHECK_NOT_NULL_SQL),
    (PQ.check_unique, Q.CHECK_UNIQUE_SQL),
    (PQ.check_foreign_keys, Q.CHECK_FOREIGN_KEYS_SQL),
    (PQ.check_max_length, Q.CHECK_MAX_LENGTH_SQL),
    (PQ.constraint_violations, Q.CONSTRAINT_VIOLATIONS_SQL),
    (PQ.quarantine_order_details, Q.QUARANTINE_ORDER_DETAILS_SQL),
    (PQ.table_profile, Q.TABLE_PROFILE_SQL),
    (PQ.dedup_keep_first, P.DEDUP_KEEP_FIRST_SQL),
    (PQ.apply_defaults, P.APPLY_DEFAULTS_SQL),
    (PQ.assign_surrogate_keys, P.ASSIGN_SURROGATE_KEYS_SQL),
    (PQ.duplicate_line_rows, L.DUPLICATE_LINE_ROWS_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quality_matches_sql(spark, request, which, build, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(build(spark, folder), sql, folder)


def test_dense_sequence_independent_of_partitions(spark, sf001):
    from tillroll.plans.common import load
    (changes,) = load(spark, sf001, "order_changes")
    distinct = changes.select("change_id", "captured_at").dropDuplicates(["change_id"])
    a = {r.change_id: r.seq for r in P.dense_sequence(distinct, ["captured_at", "change_id"], partitions=1).collect()}
    b = {r.change_id: r.seq for r in P.dense_sequence(distinct, ["captured_at", "change_id"], partitions=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_lines_of_a_best_seller_are_classified_in_several_tasks(spark):
    session = spark.newSession()
    for key, value in (("autoBroadcastJoinThreshold", "-1"), ("adaptive.advisoryPartitionSizeInBytes", "64k"),
                       ("adaptive.coalescePartitions.minPartitionSize", "16k"),
                       ("adaptive.skewJoin.skewedPartitionThresholdInBytes", "128k"), ("adaptive.forceOptimizeSkewedJoin", "true")):
        session.conf.set(f"spark.sql.{key}", value)
    lines = session.range(100_000).selectExpr(
        "id AS order_detail_id", "id AS order_id", "if(id % 10 = 0, id, 1) AS product_id", "1 AS quantity",
        "rand(1) AS price_per_unit", "rand(2) AS total_price")
    ids = session.range(100_000)
    found = Q.classify_order_details(lines, ids.toDF("order_id"), ids.toDF("product_id").union(ids.toDF("product_id")))
    tasks = found.where("reason IS NULL").groupBy(F.spark_partition_id()).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price")).collect()
    assert sum(r.n for r in tasks) == 100_000
    assert max(r.n for r in tasks) < 50_000
