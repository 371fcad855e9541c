"""Shared plumbing of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_location
from tillroll.sources.store import TableStore


def as_store(location) -> TableStore:
    """A store from a folder path or an existing store."""
    if isinstance(location, TableStore):
        return location
    return TableStore(root=str(location))


def target_store(spark: SparkSession, target, name: str) -> TableStore:
    """The caller's target store, or a fresh folder in the warehouse named after the job."""
    if target is None:
        return TableStore(root=run_location(spark, name))
    return as_store(target)


def load(spark: SparkSession, source, *names: str) -> list[DataFrame]:
    """Read tables of a store with their declared schemas."""
    store = as_store(source)
    return [store.read(spark, n) for n in names]


def report(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small job report (one row per table or mart processed) as a DataFrame."""
    return spark.createDataFrame(rows, ddl)
