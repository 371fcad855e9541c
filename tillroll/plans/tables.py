"""Table jobs: scans, replacements, replication, schema reset, validated loads and partitioned exports.

Sources and targets are :class:`~tillroll.sources.store.TableStore` locations
(a Parquet folder, a catalog database or a JDBC database) or plain folder
paths. Without a target, jobs write under a fresh folder in the session's
warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.functions.time import month_start
from tillroll.operators import quality as Q
from tillroll.plans.common import as_store, report, target_store
from tillroll.sources.store import same_table


def scan_table(spark: SparkSession, source, name: str = "order_details") -> DataFrame:
    """Read one stored table whole, in parallel, with its declared schema."""
    return as_store(source).read(spark, name)


SCAN_TABLE_SQL = "SELECT * FROM order_details"


def overwrite_table(spark: SparkSession, source, target=None, name: str = "shop_orders") -> DataFrame:
    """Replace table ``name`` at ``target`` with the source rows, twice, and read it back.

    The first write creates the table, the second replaces it whole, so the
    result holds each source row once.
    """
    rows = as_store(source).read(spark, name)
    store = target_store(spark, target, "overwrite_table")
    store.overwrite(rows, name)
    store.overwrite(rows, name)
    return store.read(spark, name)


OVERWRITE_TABLE_SQL = "SELECT * FROM shop_orders"


def replicate_tables(spark: SparkSession, source, target=None, names=tuple(S.REPORT_ORDER)) -> DataFrame:
    """Copy tables whole from ``source`` to ``target``, replacing each target table.

    Rows are copied as they are, repeats included, so updates and deletes at
    the source carry over. A target naming the same table as its source is
    refused, since replacing a table from a read of itself would empty it.
    Each copy is staged, so a failed copy leaves the previous target intact.
    Returns one row per table with the number of rows copied.
    """
    src = as_store(source)
    dst = target_store(spark, target, "replica")
    for name in names:
        if same_table(spark, src, dst):
            raise ValueError(f"target table {name} is its own source")
    rows = [(name, dst.overwrite(src.read_stored(spark, name), name)) for name in names]
    return report(spark, rows, "table_name string, rows_copied bigint")


def reset_tables(spark: SparkSession, source, target=None, names=tuple(S.REPORT_ORDER)) -> DataFrame:
    """Create the store if missing, then drop and recreate the shop tables empty with declared schemas.

    Returns one row per column: its table, name, position, the Spark type of
    that column in the ``source`` tables, whether it is declared nullable, and
    the table's row count after the reset.
    """
    src = as_store(source)
    dst = target_store(spark, target, "shop_store")
    rows = []
    for name in names:
        declared = S.SHOP_TABLES[name]
        dst.create_empty(spark, name, declared)
        stored = src.read_stored(spark, name).schema
        count = dst.read(spark, name).count()
        for pos, field in enumerate(declared.fields, start=1):
            rows.append((name, field.name, pos, stored[field.name].dataType.simpleString(), field.nullable, count))
    return report(spark, rows, "table_name string, column_name string, position int, data_type string, "
                               "nullable boolean, row_count bigint")


def load_tables(spark: SparkSession, source, target=None, names=tuple(S.SHOP_TABLES)) -> DataFrame:
    """Append the batch at ``source`` to the stored tables at ``target`` only if it passes every constraint.

    The batch is validated together with the rows already stored, by the
    rules of ``constraint_violations``, before anything is written. With any
    violation nothing is written; otherwise tables are appended parents
    before children, all of them or none. A load that was stopped half way is
    undone first. Returns per table the violations found and the rows loaded.
    """
    src = as_store(source)
    dst = target_store(spark, target, "shop_store")
    dst.undo_stopped_append(spark)
    for name in names:
        if not dst.exists(spark, name):
            dst.create_empty(spark, name, S.SHOP_TABLES[name])
    batch = {n: src.read(spark, n) for n in names}
    combined = {n: dst.read(spark, n).unionByName(batch[n]) for n in names}
    found = {r["table_name"]: r["n"] for r in
             Q.constraint_violations(combined).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    loaded = {}
    if not found:
        loaded = dst.append_together({n: batch[n] for n in S.SHOP_TABLES if n in names})
    rows = [(n, int(found.get(n, 0)), loaded.get(n, 0)) for n in S.REPORT_ORDER if n in names]
    return report(spark, rows, "table_name string, violations bigint, rows_loaded bigint")


def load_valid_rows(spark: SparkSession, source, target=None) -> DataFrame:
    """Append the valid rows of the batch at ``source`` to the shop tables at ``target`` and quarantine the rest.

    Rejected rows go, whole and with the rule they broke, to a table
    ``<name>_quarantine`` beside each shop table. All tables change together or
    none does. Returns one row per rejected row.
    """
    src = as_store(source)
    dst = target_store(spark, target, "valid_rows")
    dst.undo_stopped_append(spark)
    for name, schema in S.SHOP_TABLES.items():
        if not dst.exists(spark, name):
            dst.create_empty(spark, name, schema)
    judged = Q.judge_batch({n: src.read(spark, n) for n in S.SHOP_TABLES}, {n: dst.read(spark, n) for n in S.SHOP_TABLES})
    valid = {n: df.where("rule IS NULL").drop("rule") for n, df in judged.items()}
    rejected = {f"{n}_quarantine": df.where("rule IS NOT NULL") for n, df in judged.items()}
    dst.append_together(valid | rejected)
    return Q.rejected_rows(judged)


def export_orders_by_month(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the orders to a folder partitioned by ``order_month`` (``yyyy-MM``), replacing only those months.

    Orders without a date go to the partition whose ``order_month`` is null.
    Partitions of months absent from the input are left as they are (dynamic
    partition overwrite). A busy month is written by as many tasks as its size asks for. Returns one row per partition written with its row count.
    """
    (orders,) = [as_store(source).read(spark, "shop_orders")]
    folder = target or f"{target_store(spark, None, 'orders_by_month').root}/shop_orders_by_month"
    keyed = orders.withColumn("order_month", F.date_format(month_start("order_date"), "yyyy-MM"))
    (keyed.hint("rebalance", "order_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(folder))
    return keyed.groupBy("order_month").agg(F.count(F.lit(1)).alias("rows"))


def read_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Read back an export of :func:`export_orders_by_month`, ``order_month`` as a string."""
    schema = T.StructType(S.SHOP_ORDERS.fields + [T.StructField("order_month", T.StringType())])
    return spark.read.schema(schema).parquet(folder)
