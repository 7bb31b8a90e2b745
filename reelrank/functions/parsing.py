"""Text-to-number parsing with explicit reasons instead of exceptions.

ANSI mode is on in Spark 4, so a plain ``cast`` of bad text throws.  These
helpers validate text with a regular expression first and convert with
``try_cast``; a value that does not match yields NULL, and the caller turns
that into a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters Python's ``str.strip()`` removes: the Unicode white space set.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

#: An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
#: A decimal number: optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Largest id the model accepts (ids are 32-bit signed integers).
MAX_ID = 2147483647


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once.

    Catalyst inlines column aliases into every place that references them
    (and into filters pushed below them); binding through a one-element
    array keeps a costly value, such as a regular-expression result, from
    being recomputed for each reference.
    """
    return F.get(F.transform(F.array(value), body), 0)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def parse_id(text: Column) -> Column:
    """BIGINT id in 0..2^31-1 from already stripped text, else NULL.

    Accepts ASCII digits with an optional sign; leading zeros are fine.
    Digit strings too long for BIGINT are out of range and give NULL.
    """
    value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    return let(value, lambda v: F.when((v >= 0) & (v <= MAX_ID), v))


def parse_rating(text: Column) -> Column:
    """Finite DOUBLE from already stripped decimal text, else NULL."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return let(value, lambda v: F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v))


def id_in_range(c: Column) -> Column:
    """True when a numeric id fits the model's 32-bit non-negative range."""
    return (c >= 0) & (c <= MAX_ID)


def is_finite(c: Column) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
