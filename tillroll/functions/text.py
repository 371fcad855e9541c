"""Text normalisation used by matching and reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space: space, tab, newline, carriage return,
# vertical tab, form feed.
_WHITESPACE = " \t\n\r\u000b\u000c"


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs and line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_WHITESPACE))


def normalized_email(col: str | Column = "email") -> Column:
    """E-mail with surrounding white space removed, lower-cased by Unicode rules."""
    return F.lower(strip_ws(col))


def phone_digits(col: str | Column = "phone", min_digits: int = 7) -> Column:
    """Only the digits of a phone number, extension included; null below ``min_digits``."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def canonical_label(col: str | Column, labels: list[str], null_label: str) -> Column:
    """Trim and match case-insensitively onto ``labels``; null becomes ``null_label``.

    Values matching none of the labels are kept trimmed as they are.
    """
    trimmed = strip_ws(col)
    out = F.when(trimmed.isNull(), F.lit(null_label))
    for label in labels:
        out = out.when(F.lower(trimmed) == label.lower(), F.lit(label))
    return out.otherwise(trimmed)
