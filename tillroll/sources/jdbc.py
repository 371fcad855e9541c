"""JDBC reads and writes with Spark's built-in data source.

A plain ``spark.read.jdbc`` call reads a table in one task. Reads here split
the table on its numeric key into ``num_partitions`` ranges; the bounds only
set the stride, so rows outside them are still read. Writes use batched
inserts and ``truncate`` on overwrite, which keeps the target's definition
(keys, column types) where the database allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _props(properties: dict, **extra) -> dict:
    out = {k: str(v) for k, v in (properties or {}).items()}
    out.update({k: str(v) for k, v in extra.items()})
    return out


def read_partitioned(spark: SparkSession, url: str, table: str, properties: dict,
                     key: str | None, num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in parallel, split into ranges of its numeric ``key``."""
    props = _props(properties, fetchsize=fetch_size)
    if key is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=num_partitions, properties=props)


def write(df: DataFrame, url: str, table: str, properties: dict, mode: str, batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table`` with batched inserts; overwrite truncates instead of dropping."""
    extra = {"batchsize": batch_size}
    if mode == "overwrite":
        extra["truncate"] = "true"
    df.write.jdbc(url, table, mode=mode, properties=_props(properties, **extra))


def _execute(spark: SparkSession, url: str, properties: dict, statement: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in _props(properties).items():
        props.setProperty(k, v)
    driver = (properties or {}).get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    try:
        spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) probe", properties=_props(properties)).schema
        return True
    except Exception:
        return False


def drop_table(spark: SparkSession, url: str, table: str, properties: dict) -> None:
    """Drop a table created by the caller in the same run."""
    if table_exists(spark, url, table, properties):
        _execute(spark, url, properties, f"DROP TABLE {table}")
