"""Order lines as stored: repeated deliveries of a line are exact copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_lines(lines: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """One row per ``order_detail_id``.

    Rows sharing an ``order_detail_id`` are copies, so any one may be kept.
    With ``cluster_by`` (a column equal on all copies, such as ``order_id``) the
    lines are hash-partitioned on that column first and copies removed within
    each partition, so a following join or aggregation on the same column
    needs no second shuffle.
    """
    if cluster_by is None:
        return lines.dropDuplicates(["order_detail_id"])
    return lines.repartition(cluster_by).dropDuplicates([cluster_by, "order_detail_id"])


def duplicate_line_rows(lines: DataFrame) -> DataFrame:
    """``order_detail_id`` values carried by more than one row, with their number of copies."""
    return (
        lines.groupBy("order_detail_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_LINE_ROWS_SQL = """
SELECT order_detail_id, count(*)::BIGINT AS copies
FROM order_details GROUP BY order_detail_id HAVING count(*) > 1
"""
