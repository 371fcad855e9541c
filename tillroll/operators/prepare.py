"""Preparing rows for a load: first-wins deduplication, defaults and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.session import checkpoint_dir
from tillroll.sources.store import conform


def dedup_keep_first(df: DataFrame, keys: list[str], order_by: str, keep_null_keys: bool = True) -> DataFrame:
    """Keep, among rows with equal non-null ``keys``, only the one with the smallest ``order_by``.

    ``order_by`` must be unique (a key in insertion order). The first row of
    each key group is found by a map-side-combined ``min`` aggregate, then
    selected with a semi join on ``order_by``; no group is ever collected in
    one task. Rows with a null key are kept when ``keep_null_keys``.
    """
    has_key = reduce_and([F.col(k).isNotNull() for k in keys])
    firsts = df.where(has_key).groupBy(*keys).agg(F.min(order_by).alias(order_by)).select(order_by)
    kept = df.join(firsts, order_by, "left_semi")
    if keep_null_keys:
        kept = kept.unionByName(df.where(~has_key))
    return kept.select(df.columns)


def reduce_and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


DEDUP_KEEP_FIRST_SQL = """
SELECT * FROM users u
WHERE u.email IS NULL
   OR u.user_id = (SELECT min(v.user_id) FROM users v WHERE v.email = u.email)
"""


def timestamp_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a string or datetime; None means the current wall clock."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast(T.TimestampNTZType())
    return F.lit(str(value)).cast(T.TimestampNTZType())


def apply_defaults(df: DataFrame, table: str, as_of=None, columns: list[str] | None = None) -> DataFrame:
    """Fill omitted creation timestamps with ``as_of`` and cast rows onto the declared schema.

    ``columns`` defaults to the table's declared creation timestamps; other
    omitted values stay null.
    """
    schema = S.ALL_TABLES[table]
    fill = columns if columns is not None else S.CREATION_TIMESTAMPS.get(table, [])
    present = set(df.columns)
    now = timestamp_literal(as_of)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        if f.name in fill:
            c = F.coalesce(c.cast(f.dataType), now)
        cols.append(c.cast(f.dataType).alias(f.name))
    return conform(df.select(cols), schema)


APPLY_DEFAULTS_SQL = """
SELECT user_id, first_name, last_name, email, phone,
       coalesce(registration_date, TIMESTAMP '2027-01-01 00:00:00') AS registration_date, loyalty_status
FROM users
"""


def dense_sequence(df: DataFrame, order_cols: list[str], name: str = "seq", start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Number rows densely from ``start`` in the order of ``order_cols`` (which must be unique).

    The rows are range-partitioned on the ordering columns and sorted within
    each partition, so each partition holds a contiguous run of the order.
    A row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits, row
    index in the lower 33). The numbered rows are checkpointed to the shared
    checkpoint folder so the partition sizes and the final numbers come from
    the same materialisation; only the small table of per-partition sizes
    gets a global running total, and it is broadcast back.
    """
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def assign_surrogate_keys(changes: DataFrame) -> DataFrame:
    """Dense arrival numbers of the distinct changes of the order feed: ``(change_id, seq)``."""
    distinct = changes.select("change_id", "captured_at").dropDuplicates(["change_id"])
    return dense_sequence(distinct, ["captured_at", "change_id"]).select("change_id", "seq")


ASSIGN_SURROGATE_KEYS_SQL = """
SELECT change_id, row_number() OVER (ORDER BY captured_at, change_id)::BIGINT AS seq
FROM (SELECT DISTINCT change_id, captured_at FROM order_changes)
"""
