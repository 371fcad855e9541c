"""Exact money arithmetic.

Amounts are stored as doubles holding whole cents. Summing doubles gives
results that depend on row order, so sums go through a fixed-point decimal
and are cast back to double only at the end. The cast of a whole-cent double
to ``DECIMAL(18, 2)`` loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(col: str | Column) -> Column:
    """The amount as a fixed-point decimal with two places."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def exact_sum(col: str | Column) -> Column:
    """Sum of amounts, exact in cents; null when every amount is null."""
    return F.sum(cents(col)).cast("double")


def exact_sum_or_zero(col: str | Column) -> Column:
    """Exact sum of amounts with 0 for a group whose amounts are all null."""
    return F.coalesce(exact_sum(col), F.lit(0.0))


def exact_mean(col: str | Column) -> Column:
    """Exact sum divided by the number of non-null amounts."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.count(c)


def round_cents(c: Column) -> Column:
    """Round a double to cents, half up, as a double."""
    return F.round(c.cast("decimal(38,10)"), 2).cast("double")
