"""Checks of the declared constraints over whole tables.

The store the tables come from does not enforce the declared constraints,
so each is a query that returns the violating rows as
``(table_name, column_name, rule, row_key)``, where ``row_key`` is the
row's key value. Row-local rules (required columns, length limits) are
evaluated in one projection per table; uniqueness aggregates by the value
with map-side combining, and references are anti joins against the
referenced keys, so a hot value never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators.lines import distinct_lines
from tillroll.session import checkpoint_dir, written

VIOLATION_DDL = "table_name string, column_name string, rule string, row_key bigint"
VIOLATION_COLUMNS = ["table_name", "column_name", "rule", "row_key"]


def _row_local(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame | None:
    """Flag every (column, rule) whose condition holds, in one pass over ``df``."""
    if not checks:
        return None
    flags = F.array(*[
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for col, rule, cond in checks
    ])
    key = S.key_of(table)
    return (
        df.select(F.col(key).cast("bigint").alias("row_key"),
                  F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("v"))
        .select(F.lit(table).alias("table_name"), F.col("v.column_name"), F.col("v.rule"), "row_key")
    )


def _not_null_checks(table: str) -> list[tuple[str, str, Column]]:
    return [(c, "not_null", F.col(c).isNull()) for c in S.required_columns(table)]


def _max_length_checks(table: str) -> list[tuple[str, str, Column]]:
    return [(c, "max_length", F.char_length(F.col(c)) > n) for c, n in S.MAX_LENGTHS.get(table, {}).items()]


def _union(parts: list[DataFrame | None]) -> DataFrame:
    parts = [p for p in parts if p is not None]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a null in a required column (keys included)."""
    return _union([_row_local(tables[t], t, _not_null_checks(t)) for t in S.REPORT_ORDER]).distinct()


def check_max_length(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose text is longer, in code points, than its column's limit."""
    return _union([
        _row_local(tables[t], t, _max_length_checks(t)) for t in S.REPORT_ORDER if t in S.MAX_LENGTHS
    ]).distinct()


def _unique_one(df: DataFrame, table: str, col: str) -> DataFrame:
    key = S.key_of(table)
    repeated = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(col)
    )
    if col == key:
        keys = repeated.select(F.col(col).cast("bigint").alias("row_key"))
    else:
        keys = df.join(repeated, col, "left_semi") \
            .select(F.col(key).cast("bigint").alias("row_key"))
    return keys.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                       F.lit("unique").alias("rule"), "row_key")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key or unique column holds a value that occurs more than once."""
    return _union([
        _unique_one(tables[t], t, c) for t in S.REPORT_ORDER for c in S.UNIQUE_COLUMNS[t]
    ]).distinct()


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null reference names no row of the referenced table."""
    parts = []
    for table, col, parent, parent_col in S.REFERENCES:
        key = S.key_of(table)
        parent_keys = tables[parent].select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull())
        parts.append(
            tables[table].where(F.col(col).isNotNull())
            .join(parent_keys, col, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    F.lit("foreign_key").alias("rule"), F.col(key).cast("bigint").alias("row_key"))
        )
    return _union(parts).distinct()


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared-constraint violation of the five shop tables in one report.

    Required columns and length limits share one pass per table.
    """
    row_local = _union([
        _row_local(tables[t], t, _not_null_checks(t) + _max_length_checks(t)) for t in S.REPORT_ORDER
    ])
    return _union([
        row_local,
        check_unique(tables),
        check_foreign_keys(tables),
    ]).distinct()


# -------------------------------------------------------------------- reference SQL

def _sql_row_local(rule: str, table_cols: dict[str, list[tuple[str, str]]]) -> str:
    parts = []
    for table, items in table_cols.items():
        key = S.key_of(table)
        for col, cond in items:
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
                         f"{key}::BIGINT AS row_key FROM {table} WHERE {cond}")
    return "\nUNION\n".join(parts)


CHECK_NOT_NULL_SQL = _sql_row_local("not_null", {
    t: [(c, f"{c} IS NULL") for c in S.required_columns(t)] for t in S.REPORT_ORDER})

CHECK_MAX_LENGTH_SQL = _sql_row_local("max_length", {
    t: [(c, f"length({c}) > {n}") for c, n in S.MAX_LENGTHS[t].items()] for t in S.REPORT_ORDER
    if t in S.MAX_LENGTHS})

CHECK_UNIQUE_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS rule, {S.key_of(t)}::BIGINT AS row_key "
    f"FROM {t} WHERE {c} IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for t in S.REPORT_ORDER for c in S.UNIQUE_COLUMNS[t])

CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'foreign_key' AS rule, {S.key_of(t)}::BIGINT AS row_key "
    f"FROM {t} x WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{c})"
    for t, c, p, pc in S.REFERENCES)

CONSTRAINT_VIOLATIONS_SQL = "\nUNION\n".join(
    [CHECK_NOT_NULL_SQL, CHECK_MAX_LENGTH_SQL, CHECK_UNIQUE_SQL, CHECK_FOREIGN_KEYS_SQL])


# ------------------------------------------------------------------ valid rows of a dirty batch

def _first_row_fault(table: str) -> Column:
    """``not_null`` or ``max_length``, the first that a row breaks by itself, else null."""
    def broken(checks):
        return reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, _, cond in checks], F.lit(False))
    return F.when(broken(_not_null_checks(table)), "not_null").when(broken(_max_length_checks(table)), "max_length")


def _reject_repeats(df: DataFrame, stored: DataFrame, key: str, col: str) -> DataFrame:
    """Mark ``unique`` where ``col`` repeats a stored value or that of a smaller key that is still valid."""
    taken = stored.where(F.col(col).isNotNull()).select(col, F.lit(True).alias("_taken")).distinct()
    repeated = F.col("_taken").isNotNull()
    if col != key:  # Equal keys are never smaller than each other.
        valid = F.when(F.col("rule").isNull(), F.col(key))
        taken = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(valid).alias("_first")).join(taken, col, "left")
        repeated |= F.col(key) > F.col("_first")
    return (df.join(taken, col, "left")
            .withColumn("rule", F.coalesce("rule", F.when(repeated, "unique"))).drop("_first", "_taken"))


def _reject_orphans(df: DataFrame, col: str, parents: DataFrame) -> DataFrame:
    """Mark ``foreign_key`` where ``col`` names none of the ``parents``, a table of one column of keys."""
    known = parents.toDF(col).distinct().withColumn("_known", F.lit(True))
    orphan = F.col(col).isNotNull() & F.col("_known").isNull()
    return (df.join(known, col, "left")
            .withColumn("rule", F.coalesce("rule", F.when(orphan, "foreign_key"))).drop("_known"))


def _reject_below_rejected(categories: DataFrame, stored: DataFrame) -> DataFrame:
    """Mark ``foreign_key`` on every category that has a rejected or missing one anywhere above it.

    Each round looks twice as far up the tree as the one before it, so the
    number of rounds grows with the logarithm of the depth.
    """
    checkpoint_dir(categories.sparkSession)
    keys = categories.select("category_id").unionByName(stored.select("category_id"))
    marked = _reject_orphans(categories, "parent_category_id", keys).checkpoint(eager=True)
    climb = marked.select("category_id", F.col("parent_category_id").alias("_up"),
                          F.col("rule").isNotNull().alias("_bad"))
    bad = climb.where("_bad").count()
    while bad:
        above = climb.select(F.col("category_id").alias("_up"), F.col("_up").alias("_next"), F.col("_bad").alias("_b"))
        climb = (climb.join(above, "_up", "left")
                 .select("category_id", F.col("_next").alias("_up"),
                         (F.col("_bad") | F.coalesce("_b", F.lit(False))).alias("_bad")).checkpoint(eager=True))
        before, bad = bad, climb.where("_bad").count()
        if bad == before:
            break
    return (marked.join(climb.select("category_id", "_bad"), "category_id", "left")
            .withColumn("rule", F.coalesce("rule", F.when(F.col("_bad"), "foreign_key"))).drop("_bad"))


def judge_batch(batch: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The rows of a batch of the shop tables with the ``rule`` for which each is rejected, or null.

    The first rule that applies counts: ``not_null``, ``max_length``,
    ``unique`` (a key or e-mail already stored, or an e-mail of a smaller
    user id that passes the first two), ``foreign_key`` (a reference to a row
    that is neither stored nor valid). So a rejected parent takes its children
    with it. Copies of an order line count once. Without ``stored``, no row is
    stored yet.
    """
    # Spark leaves out joins with a table that it knows to be empty, and with them a shuffle of the batch.
    stored = stored or {table: rows.limit(0) for table, rows in batch.items()}
    judged: dict[str, DataFrame] = {}
    for table, schema in S.SHOP_TABLES.items():
        df = distinct_lines(batch[table]) if table == "order_details" else batch[table]
        df = df.withColumn("rule", _first_row_fault(table))
        for col in S.UNIQUE_COLUMNS[table]:
            df = _reject_repeats(df, stored[table], S.key_of(table), col)
        for child, col, parent, parent_col in S.REFERENCES:
            if child != table:
                continue
            if parent == table:
                df = _reject_below_rejected(df, stored[table])
                continue
            valid = judged[parent].where("rule IS NULL").select(parent_col)
            df = _reject_orphans(df, col, valid.unionByName(stored[parent].select(parent_col)))
        judged[table] = written(df.select(*schema.fieldNames(), "rule"), f"judged_{table}")
    return judged


def rejected_rows(judged: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_key, rule)`` of every rejected row."""
    return _union([df.where("rule IS NOT NULL").select(F.lit(t).alias("table_name"),
                                                       F.col(S.key_of(t)).alias("row_key"), "rule")
                   for t, df in judged.items()])


def _row_fault_sql(table: str) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in S.required_columns(table))
    longer = " OR ".join(f"length({c}) > {n}" for c, n in S.MAX_LENGTHS.get(table, {}).items()) or "false"
    return f"CASE WHEN {nulls} THEN 'not_null' WHEN {longer} THEN 'max_length' END"


REJECTED_ROWS_SQL = f"""
WITH RECURSIVE
u0 AS (SELECT *, {_row_fault_sql("users")} AS r FROM users),
u AS (SELECT user_id, coalesce(r, CASE WHEN EXISTS (SELECT 1 FROM u0 v WHERE v.email = u0.email AND v.r IS NULL
        AND v.user_id < u0.user_id) THEN 'unique' END) AS rule FROM u0),
c0 AS (SELECT *, {_row_fault_sql("product_categories")} AS r FROM product_categories),
bad(category_id) AS (
  SELECT category_id FROM c0 WHERE r IS NOT NULL OR (parent_category_id IS NOT NULL
    AND parent_category_id NOT IN (SELECT category_id FROM c0 WHERE category_id IS NOT NULL))
  UNION SELECT c0.category_id FROM c0 JOIN bad ON bad.category_id = c0.parent_category_id),
c AS (SELECT category_id, coalesce(r, CASE WHEN category_id IN (SELECT category_id FROM bad) THEN 'foreign_key' END)
        AS rule FROM c0),
p AS (SELECT product_id, coalesce({_row_fault_sql("products")}, CASE WHEN category_id IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM c WHERE c.category_id = x.category_id AND c.rule IS NULL) THEN 'foreign_key' END) AS rule
      FROM products x),
o AS (SELECT order_id, coalesce({_row_fault_sql("shop_orders")}, CASE WHEN user_id IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM u WHERE u.user_id = x.user_id AND u.rule IS NULL) THEN 'foreign_key' END) AS rule
      FROM shop_orders x),
l AS (SELECT order_detail_id, coalesce({_row_fault_sql("order_details")}, CASE
        WHEN order_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM o WHERE o.order_id = x.order_id AND o.rule IS NULL) THEN 'foreign_key'
        WHEN product_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM p WHERE p.product_id = x.product_id AND p.rule IS NULL) THEN 'foreign_key' END) AS rule
      FROM (SELECT DISTINCT * FROM order_details) x)
SELECT 'product_categories' AS table_name, category_id AS row_key, rule FROM c WHERE rule IS NOT NULL
UNION ALL SELECT 'users', user_id, rule FROM u WHERE rule IS NOT NULL
UNION ALL SELECT 'products', product_id, rule FROM p WHERE rule IS NOT NULL
UNION ALL SELECT 'shop_orders', order_id, rule FROM o WHERE rule IS NOT NULL
UNION ALL SELECT 'order_details', order_detail_id, rule FROM l WHERE rule IS NOT NULL
"""


# ------------------------------------------------------------------ quarantine

QUARANTINE_REASONS = ["null_order", "unknown_order", "null_product", "unknown_product", "bad_quantity", "null_total"]


def classify_order_details(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct line with the first reason it must be quarantined, or null when it is clean."""
    order_keys = (orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
        .withColumn("_order_known", F.lit(True)))
    # Read back, the keys take no aggregation right before the join, so it can deal a best seller's lines to several tasks.
    product_keys = (written(products.select("product_id").where(F.col("product_id").isNotNull()).distinct(), "product_keys")
        .withColumn("_product_known", F.lit(True)))
    # Lines without an order all have the same key, so they are kept out of the join on it.
    ordered = distinct_lines(lines.where("order_id IS NOT NULL"), cluster_by="order_id") \
        .join(order_keys, "order_id", "left").join(product_keys, "product_id", "left")
    loose = distinct_lines(lines.where("order_id IS NULL"))
    rows = ordered.unionByName(loose, allowMissingColumns=True)
    reason = (
        F.when(F.col("order_id").isNull(), "null_order")
        .when(F.col("_order_known").isNull(), "unknown_order")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("_product_known").isNull(), "unknown_product")
        .when(F.col("quantity") < 1, "bad_quantity")
        .when(F.col("total_price").isNull(), "null_total")
    )
    return rows.select(*[f.name for f in S.ORDER_DETAILS.fields], reason.alias("reason"))


QUARANTINE_ORDER_DETAILS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT l.*,
  CASE WHEN l.order_id IS NULL THEN 'null_order'
       WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) THEN 'unknown_order'
       WHEN l.product_id IS NULL THEN 'null_product'
       WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
       WHEN l.quantity < 1 THEN 'bad_quantity'
       WHEN l.total_price IS NULL THEN 'null_total' END AS reason
FROM l
"""


# -------------------------------------------------------------------- profile

def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: row count, null count and exact distinct non-null values."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_distinct(F.col(c)).alias(f"_d{i}")]
        stats = df.agg(*aggs)
        per_col = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
                     F.col(f"_d{i}").alias("distinct_values"))
            for i, c in enumerate(cols)
        ])).alias("p")
        parts.append(stats.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), per_col)
                     .select("table_name", "p.column_name", "rows", "p.nulls", "p.distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def table_profile_sql(tables: dict[str, list[str]]) -> str:
    """Reference SQL of :func:`table_profile` for the given table columns."""
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
        f"(count(*) - count({c}))::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values FROM {t}"
        for t, cols in tables.items() for c in cols)


TABLE_PROFILE_SQL = table_profile_sql({t: [f.name for f in s.fields] for t, s in S.ALL_TABLES.items()})
