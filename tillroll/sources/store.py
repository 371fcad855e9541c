"""Named tables in a folder of Parquet tables, a Spark catalog database or a JDBC database.

A :class:`TableStore` says where a set of named tables lives. Every read
applies the table's declared schema. A replacement is written in full beside the
table and then renamed into place, so a failure leaves the table intact.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.session import bound_tasks
from tillroll.sources import jdbc


@dataclass(frozen=True)
class TableStore:
    """Location of a set of named tables.

    Exactly one of ``root`` (a folder; table ``t`` is the Parquet folder ``root/t.parquet``),
    ``database`` (a database of the session catalog) or ``url`` (a JDBC database) is set.
    """

    root: str | None = None
    database: str | None = None
    url: str | None = None
    properties: dict = field(default_factory=dict)
    # JDBC tuning: parallel read partitions, rows per fetch and per insert batch.
    read_partitions: int = 8
    fetch_size: int = 10_000
    batch_size: int = 10_000

    def __post_init__(self):
        if sum(x is not None for x in (self.root, self.database, self.url)) != 1:
            raise ValueError("give exactly one of root, database or url")

    @property
    def kind(self) -> str:
        return "folder" if self.root is not None else "catalog" if self.database is not None else "jdbc"

    def location(self, name: str) -> str:
        """A string naming the table, unique across stores."""
        if self.root is not None:
            return f"{self.root.rstrip('/')}/{name}.parquet"
        if self.database is not None:
            return f"catalog:{self.database}.{name}"
        return f"{self.url}#{name}"

    # ---------------------------------------------------------------- reads
    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table whole, in parallel, cast onto its declared schema."""
        bound_tasks(spark)
        schema = schema or S.ALL_TABLES.get(name)
        if self.root is not None:
            reader = spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self.location(name))
        if self.database is not None:
            df = spark.table(f"{self.database}.{name}")
        else:
            key = schema.fields[0].name if schema is not None else None
            df = jdbc.read_partitioned(spark, self.url, name, self.properties, key,
                                       self.read_partitions, self.fetch_size)
        return conform(df, schema) if schema is not None else df

    def read_stored(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table with the columns and types it is stored with."""
        if self.root is not None:
            return spark.read.parquet(self.location(name))
        if self.database is not None:
            return spark.table(f"{self.database}.{name}")
        return jdbc.read_partitioned(spark, self.url, name, self.properties, None,
                                     self.read_partitions, self.fetch_size)

    def exists(self, spark: SparkSession, name: str) -> bool:
        if self.url is None:
            self._settle(spark, name)
            return self._present(spark, name)
        return jdbc.table_exists(spark, self.url, name, self.properties)

    # --------------------------------------------------------------- writes
    def overwrite(self, df: DataFrame, name: str) -> int:
        """Replace table ``name`` with the rows of ``df``, creating it if absent; returns the number of rows.

        The rows are written once, to table ``_previous_<name>``, whose own rows
        are older than the table's. When they are complete, the two tables trade
        names, so at most one earlier version is ever kept. A failure leaves the
        table as it was, and a stop between two renames is put right at the next
        call. One writer at a time may replace a table. In a JDBC database, which
        can't rename through Spark, the rows are copied from a staging table, which
        stays if the copy fails.
        """
        spark = df.sparkSession
        if self.url is not None:
            staging = f"_staging_{name}_{uuid.uuid4().hex[:12]}"
            self._write(df, staging, "errorifexists")
            rows = self.read_stored(spark, staging).count()
            self._write(self.read_stored(spark, staging), name, "overwrite")
            self._drop_own(spark, staging)
            return rows
        self._settle(spark, name)
        previous, leaving = f"_previous_{name}", f"_leaving_{name}"
        self._write(df, previous, "overwrite")
        rows = self.read_stored(spark, previous).count()
        if self._present(spark, name):
            self._rename(spark, name, leaving)
            self._rename(spark, previous, name)
            self._rename(spark, leaving, previous)
        else:
            self._rename(spark, previous, name)
        return rows

    def _present(self, spark: SparkSession, name: str) -> bool:
        if self.root is not None:
            return _fs_exists(spark, self.location(name))
        return spark.catalog.tableExists(f"{self.database}.{name}")

    def _settle(self, spark: SparkSession, name: str) -> None:
        """Finish or undo a replacement that was stopped between two renames."""
        leaving = f"_leaving_{name}"
        if self._present(spark, leaving):
            self._rename(spark, leaving, f"_previous_{name}" if self._present(spark, name) else name)

    def _rename(self, spark: SparkSession, old: str, new: str) -> None:
        if self.root is None:
            spark.sql(f"ALTER TABLE `{self.database}`.`{old}` RENAME TO `{self.database}`.`{new}`")
            return
        fs, path = hadoop_path(spark, self.location(old))
        if not fs.rename(path, hadoop_path(spark, self.location(new))[1]):
            raise OSError(f"{self.location(old)} could not be renamed to {self.location(new)}")
        spark.catalog.refreshByPath(self.location(new))

    def append(self, df: DataFrame, name: str) -> None:
        """Append the rows of ``df`` to table ``name``, creating it if absent."""
        self._write(df, name, "append")

    def append_together(self, batches: dict[str, DataFrame]) -> dict[str, int]:
        """Append rows to several tables, or to none if one of them fails; returns the rows added to each.

        Every batch is written in full beside its table before the first table
        changes. In a folder the finished files are then moved into the tables
        in the order given. Table ``_appending`` lists them while that lasts, so
        that :meth:`undo_stopped_append` can take them back. Catalog and JDBC
        tables are appended from the finished copies one after another; Spark
        can't undo such an append. One writer at a time may append.
        """
        spark = next(iter(batches.values())).sparkSession
        self.undo_stopped_append(spark)
        mark = uuid.uuid4().hex[:12]
        staged, rows = {}, {}
        try:
            for name, df in batches.items():
                staged[name] = f"_staging_{name}_{mark}"
                self._write(df, staged[name], "errorifexists")
                rows[name] = self.read_stored(spark, staged[name]).count()
            if self.root is None:
                for name, staging in staged.items():
                    self.append(self.read_stored(spark, staging), name)
            else:
                files = [(n, staging, file) for n, staging in staged.items() for file in self._data_files(spark, staging)]
                self._write(spark.createDataFrame(files, "name string, staging string, file string"),
                            "_append_plan", "overwrite")
                self._rename(spark, "_append_plan", "_appending")
                for name, staging in staged.items():
                    self._move_files(spark, staging, name, [f for n, _, f in files if n == name])
                self._rename(spark, "_appending", "_append_plan")
        except Exception:
            self.undo_stopped_append(spark)
            raise
        finally:
            for staging in staged.values():
                self._drop_own(spark, staging)
        return rows

    def undo_stopped_append(self, spark: SparkSession) -> None:
        """Take back the files of an append to several tables that was stopped before its end.

        The tables then hold what they held before it, and the same batch can be
        appended again. Does nothing where no append was stopped.
        """
        if self.root is None or not self._present(spark, "_appending"):
            return
        for staging, moved in groupby(sorted(self.read_stored(spark, "_appending").collect(), key=lambda r: r["staging"]),
                                      key=lambda r: r["staging"]):
            moved = list(moved)
            fs, table = hadoop_path(spark, self.location(moved[0]["name"]))
            there = {f.getPath().getName() for f in fs.listStatus(table)} if fs.exists(table) else set()
            self._move_files(spark, moved[0]["name"], staging, [r["file"] for r in moved if r["file"] in there])
        self._rename(spark, "_appending", "_append_plan")

    def _data_files(self, spark: SparkSession, name: str) -> list[str]:
        fs, files = hadoop_path(spark, f"{self.location(name)}/part-*")
        return [f.getPath().getName() for f in fs.globStatus(files)]

    def _move_files(self, spark: SparkSession, old: str, new: str, files: list[str]) -> None:
        """Move data files from the folder of table ``old`` to that of table ``new``."""
        fs, folder = hadoop_path(spark, self.location(new))
        fs.mkdirs(folder)
        for file in files:
            source, target = (hadoop_path(spark, f"{self.location(t)}/{file}")[1] for t in (old, new))
            if not fs.rename(source, target):
                raise OSError(f"{source} could not be moved to {target}")
        spark.catalog.refreshByPath(self.location(old))
        spark.catalog.refreshByPath(self.location(new))

    def create_empty(self, spark: SparkSession, name: str, schema: T.StructType) -> None:
        """Drop table ``name`` if present and recreate it empty with ``schema``."""
        if self.database is not None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
            spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{name}`")
        empty = spark.createDataFrame([], schema)
        self._write(empty, name, "overwrite")

    def _write(self, df: DataFrame, name: str, mode: str) -> None:
        if self.root is not None:
            df.write.mode(mode).parquet(self.location(name))
        elif self.database is not None:
            df.write.mode(mode).format("parquet").saveAsTable(f"`{self.database}`.`{name}`")
        else:
            jdbc.write(df, self.url, name, self.properties, mode, self.batch_size)

    def _drop_own(self, spark: SparkSession, name: str) -> None:
        """Remove a staging table this store created during the current call."""
        if self.root is not None:
            _fs_delete(spark, self.location(name))
        elif self.database is not None:
            spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{name}`")
        else:
            jdbc.drop_table(spark, self.url, name, self.properties)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, store: TableStore, names) -> dict[str, DataFrame]:
    """Read several tables of one store, each with its declared schema."""
    return {name: store.read(spark, name) for name in names}


def same_table(spark: SparkSession, a: TableStore, b: TableStore) -> bool:
    """Whether equally named tables of two stores are the same physical table."""
    if a.kind != b.kind:
        return False
    if a.root is not None:
        return _qualified(spark, a.root) == _qualified(spark, b.root)
    if a.database is not None:
        return a.database.lower() == b.database.lower()
    return a.url == b.url


def _qualified(spark: SparkSession, path: str) -> str:
    fs, hpath = hadoop_path(spark, path)
    return fs.makeQualified(hpath).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _fs_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def _fs_delete(spark: SparkSession, path: str) -> None:
    fs, hpath = hadoop_path(spark, path)
    fs.delete(hpath, True)
