"""Ordered computations within groups that stay balanced when one group is huge.

``Window.partitionBy(group)`` sends every row of a group to one task, so a
buyer with a third of all orders, or a month holding a twelfth of them,
becomes one long task. The functions here instead range-partition rows on
``(group, *order)``: a large group is spread over several consecutive
partitions. Each partition is processed locally with windows keyed by
``(partition, group)``, and what crosses a partition boundary (running
totals, the previous row) is carried over through a table with a couple of
rows per partition, which is broadcast back.

The range-partitioned rows are checkpointed to the shared checkpoint folder
before anything else reads them, so every branch sees the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def _layout(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def running_totals(df: DataFrame, group: str, order: list[str], value: Column | str,
                   sum_name: str, count_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add the running sum of ``value`` (and running row count) within ``group`` in ``order``.

    ``order`` must make rows unique within a group. Sums keep the type of
    ``value``; pass a decimal for exact money sums.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("_v", v)
    r = _layout(base, [group, *order], partitions)
    w = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r.withColumn("_lsum", F.sum("_v").over(w)).withColumn("_lcnt", F.count(F.lit(1)).over(w))

    ends = r.groupBy("_part").agg(F.min(group).alias("_first"), F.max(group).alias("_last"))
    edge_keys = ends.select("_part", F.col("_first").alias(group)) \
        .union(ends.select("_part", F.col("_last").alias(group))).distinct()
    totals = (
        r.join(F.broadcast(edge_keys), ["_part", group], "left_semi")
        .groupBy("_part", group).agg(F.sum("_v").alias("_t"), F.count(F.lit(1)).alias("_c"))
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_part", group, F.sum("_t").over(before).alias("_carry_sum"),
                          F.sum("_c").over(before).alias("_carry_cnt"))
    out = local.join(F.broadcast(carry), ["_part", group], "left")
    zero = F.lit(0).cast(out.schema["_lsum"].dataType)
    out = out.withColumn(sum_name, F.col("_lsum") + F.coalesce(F.col("_carry_sum"), zero))
    if count_name:
        out = out.withColumn(count_name, (F.col("_lcnt") + F.coalesce(F.col("_carry_cnt"), F.lit(0))).cast("int"))
    return out.drop("_v", "_part", "_lsum", "_lcnt", "_carry_sum", "_carry_cnt")


def previous_in_group(df: DataFrame, group: str, order: list[str], carry: list[str],
                      prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Add, for each row, the ``carry`` columns of the previous row of its group in ``order``.

    The first row of a group gets nulls. ``order`` must make rows unique within a group.
    """
    r = _layout(df, [group, *order], partitions)
    w = Window.partitionBy("_part", group).orderBy(*order)
    local = r.select("*", F.row_number().over(w).alias("_rn"),
                     *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    last = r.groupBy("_part").agg(
        F.max_by(F.struct(F.col(group).alias("_g"), *[F.col(c).alias(f"_last_{c}") for c in carry]),
                 F.struct(group, *order)).alias("_l")
    ).select("_part", "_l.*")
    following = last.select(
        F.lead("_part").over(Window.orderBy("_part")).alias("_part"), "_g",
        *[f"_last_{c}" for c in carry],
    ).where(F.col("_part").isNotNull())
    out = local.join(F.broadcast(following), "_part", "left")
    continues = (F.col("_rn") == 1) & (F.col("_g") == F.col(group))
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.when(continues, F.col(f"_last_{c}")).otherwise(F.col(f"_lag_{c}")))
    return out.drop("_part", "_rn", "_g", *[f"_lag_{c}" for c in carry], *[f"_last_{c}" for c in carry])


def latest_known(df: DataFrame, group: str, order: list[str], value: str, name: str,
                 partitions: int | None = None) -> DataFrame:
    """Add, as ``name``, the last ``value`` that isn't null in the row or those before it in its group.

    With the moments asked about and the values known over time in one table,
    this is an as-of join that sorts both sides once.
    """
    r = _layout(df, [group, *order], partitions)
    w = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r.withColumn("_local", F.last(value, ignorenulls=True).over(w))
    # Only the first and last group of a partition can go on in another one.
    ends = r.groupBy("_part").agg(F.array(F.min(group), F.max(group)).alias("_ends")) \
        .select("_part", F.explode(F.array_distinct("_ends")).alias(group))
    known = r.where(F.col(value).isNotNull()).join(F.broadcast(ends), ["_part", group], "left_semi") \
        .groupBy("_part", group).agg(F.max_by(value, F.struct(*order)).alias("_known"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.join(known, ["_part", group], "left") \
        .select("_part", group, F.last("_known", ignorenulls=True).over(before).alias("_carry"))
    return local.join(F.broadcast(carry), ["_part", group], "left") \
        .withColumn(name, F.coalesce("_local", "_carry")).drop("_part", "_local", "_carry")


def count_below(df: DataFrame, value: str, descending: bool = False, partitions: int | None = None) -> DataFrame:
    """``(value, below)``: for each distinct ``value``, the number of rows with a strictly smaller one.

    With ``descending``, ``below`` counts rows with a strictly larger value.
    Rows are first reduced to one per distinct value with its count.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    sort_key = (-F.col(value)) if descending else F.col(value)
    keyed = counts.withColumn("_g", F.lit(0)).withColumn("_k", sort_key)
    run = running_totals(keyed, "_g", ["_k"], "_n", "_upto", partitions=partitions)
    return run.select(value, (F.col("_upto") - F.col("_n")).alias("below"))


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """Per group, for each named quantile q, the stored value at position ceil(q * n) of the sorted values.

    Values are first reduced to distinct ``(group, value)`` pairs with counts,
    then cumulative counts are taken in value order; a quantile is the
    smallest value whose cumulative count reaches its position. No group is
    ever gathered in one task. Returns ``group``, ``n`` and one column per quantile.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    run = running_totals(counts, group, [value], "_n", "_cum", partitions=partitions)
    sizes = counts.groupBy(group).agg(F.sum("_n").alias("n"))
    joined = run.join(sizes, group)
    aggs = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(str(q)).cast("decimal(12,6)") * F.col("n")), F.col(value)))
        .alias(name)
        for name, q in quantiles.items()
    ]
    return joined.groupBy(group).agg(F.first("n").alias("n"), *aggs)
