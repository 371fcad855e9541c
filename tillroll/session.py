"""Session settings and shared locations.

A job never invents storage of its own: the checkpoint folder comes from the
session's ``spark.checkpoint.dir`` and output tables from the locations the
caller passes, or the session's warehouse when a caller gives none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for; a cluster deployment sets them in its defaults.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# How much of a table or a shuffle one task reads. Spark's own defaults deal the rows to as many tasks as there
# are cores, so that a task's memory grows with the tables. A shuffle is cut into many pieces first, since pieces are
# only ever put together: with few of them, each would grow with the tables. Rows of one key can't be cut that way, so
# a join deals those of a best seller or heavy buyer to several tasks as soon as they are more than two tasks' share.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # Also where an aggregation on the same key would otherwise do without a shuffle of its own.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(app_name: str = "tillroll", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def bound_tasks(spark: SparkSession) -> None:
    """Have larger tables give more tasks instead of larger ones; what the session sets itself stays."""
    for key, value in TASK_SIZE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Registers it with the Spark context so that ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from a new folder under the shared checkpoint folder.

    Unlike after ``checkpoint()``, Spark then plans with the size of the files.
    In a loop of joins, estimates carried over from turn to turn grow so large
    that planning takes longer than the work.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output tables, under the session's warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/tillroll_runs/{name}/{uuid.uuid4().hex}"


def kept_location(spark: SparkSession, name: str) -> str:
    """The folder under the session's warehouse in which all runs of a job keep what outlives a run."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillroll/{name}"


def streaming_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh streaming checkpoint folder under the shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/tillroll_streams/{name}/{uuid.uuid4().hex}"
