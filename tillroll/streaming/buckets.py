"""Keyed tables that a stream updates bucket by bucket and that survive a stop at any point.

Rows lie in buckets by the hash of their key, so a micro-batch rewrites only
the buckets it touches. A bucket has two places. Its new version is written to
the place that is free and arrives there by one rename of a finished folder;
of the two, the one with the higher version counts. A job stopped before the
rename leaves the old version in force, and running the batch again completes
it. The next update reuses the other place, so there are never more than two
versions, and a reader has until then to finish with the one it sees.

This relies on a file system that renames a folder as a whole, and on one
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.store import hadoop_path

ROWS_PER_BUCKET = 1_000_000
_PLACES = T.StructType([T.StructField("_version", T.LongType()), T.StructField("_place", T.IntegerType()),
                        T.StructField("_bucket", T.IntegerType())])


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, folder: str) -> None:
    """Write whole buckets, each to its place, with no more files than their size asks for."""
    (rows.hint("rebalance", "_place", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_place", "_bucket").parquet(folder))


def create(rows: DataFrame, path: str, key: str, buckets: int | None = None) -> None:
    """Create the table at ``path`` from ``rows``, unless it exists.

    Without ``buckets`` their number follows from the number of rows. It is part
    of the name of the folder that holds them. The table appears when it is complete.
    """
    fs, table = hadoop_path(rows.sparkSession, path)
    if fs.exists(table):
        return
    buckets = buckets or max(16, -(-rows.count() // ROWS_PER_BUCKET))
    unfinished = f"{path}-unfinished-{uuid.uuid4().hex[:12]}"
    _write(rows.withColumn("_version", F.lit(0).cast("bigint")).withColumn("_place", F.lit(0))
           .withColumn("_bucket", _bucket(key, buckets)), f"{unfinished}/buckets-{buckets}")
    if not fs.rename(hadoop_path(rows.sparkSession, unfinished)[1], table):
        raise OSError(f"{unfinished} could not be renamed to {path}")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> tuple[str, int, DataFrame, dict[int, tuple[int, int]]]:
    """Folder and number of the buckets, their rows in both places, and version and place of each bucket in force."""
    fs, pattern = hadoop_path(spark, f"{path}/buckets-*")
    folder = fs.globStatus(pattern)[0].getPath()
    rows = spark.read.schema(T.StructType(schema.fields + _PLACES.fields)).parquet(folder.toString())
    newest = rows.groupBy("_bucket").agg(F.max(F.struct("_version", "_place")).alias("v")).collect()
    return folder.toString(), int(folder.getName().split("-")[1]), rows, {r[0]: tuple(r.v) for r in newest}


def _in_force(rows: DataFrame, versions: dict[int, tuple[int, int]]) -> DataFrame:
    return rows.where((F.col("_bucket") * 2 + F.col("_place")).isin([2 * b + place for b, (_, place) in versions.items()])) \
        .drop(*_PLACES.fieldNames())


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows in force."""
    _, _, rows, versions = _stored(spark, path, schema)
    return _in_force(rows, versions)


def update(batch: DataFrame, path: str, schema: T.StructType, key: str,
           change: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the buckets that hold keys of ``batch`` by ``change(their rows, batch)``.

    ``change`` must give the same result when its result is changed by the same
    batch again, since a stopped batch is run again.
    """
    spark = batch.sparkSession
    saved = f"{path}-batch-{uuid.uuid4().hex[:12]}"
    # A micro-batch may differ when it is computed twice; its written copy doesn't.
    batch.write.parquet(saved)
    batch = spark.read.schema(batch.schema).parquet(saved)
    folder, buckets, rows, versions = _stored(spark, path, schema)
    touched = [r[0] for r in batch.select(_bucket(key, buckets)).distinct().collect()]
    if touched:
        current = _in_force(rows, {b: versions[b] for b in touched if b in versions})
        taken = [b for b in touched if b in versions and versions[b][1] == 0]
        version = 1 + max((v for v, _ in versions.values()), default=0)
        _write(change(current, batch).select(schema.fieldNames()).withColumn("_version", F.lit(version).cast("bigint"))
               .withColumn("_bucket", _bucket(key, buckets))
               .withColumn("_place", F.col("_bucket").isin(taken).cast("int")), folder)
    fs, made = hadoop_path(spark, saved)
    fs.delete(made, True)
