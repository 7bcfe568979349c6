"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of keys and fields: space, tab, LF, VT, FF, CR.
_SPACE_CHARS = " \t\n\u000b\f\r"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove surrounding white space, including CR and LF."""
    return F.trim(col_of(c), F.lit(_SPACE_CHARS))


def normalize_symbol(c: str | Column) -> Column:
    """Ticker as a key: surrounding white space removed, upper case."""
    return F.upper(strip_text(c))


def parse_ymd(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-M-d`` text into a date; null when it does not parse.

    A length and dash check keeps other shapes out (the cast would also accept ``yyyy``
    or ``yyyy-MM`` alone); the text is then cast with Spark's built-in date parser, which
    accepts one- or two-digit months and days, is much cheaper than a pattern-based
    formatter, and turns impossible dates such as February 30 into null.
    """
    c = col_of(c)
    shaped = F.length(c).between(8, 10) & (F.substring(c, 5, 1) == "-")
    return F.when(shaped, c.try_cast("date"))


def parse_short_us_date(c: str | Column) -> Column:
    """Parse ``M/d/yy`` text; two-digit years mean 20yy."""
    return F.try_to_date(col_of(c), "M/d/yy")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL, so that comparisons behave as in NumPy (NaN is never above)."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def to_cents(c: str | Column) -> Column:
    """Round a double half-up to two decimals as DECIMAL(18,2); null where it does not fit."""
    return col_of(c).try_cast("decimal(18,2)")


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false, null when it is unknown."""
    return condition.cast("int")


def majority(signal: str | Column) -> Column:
    """Aggregate: 1 if more than half of the non-null signals are 1, else 0.

    Nulls are left out of both the numerator and the denominator; exactly half is 0,
    and a group without any non-null signal is 0.
    """
    s = col_of(signal)
    return F.when(F.sum(s) * 2 > F.count(s), 1).otherwise(0).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def file_stem(path: str | Column) -> Column:
    """Last path segment without its extension."""
    last = F.element_at(F.split(col_of(path), "/"), -1)
    return F.regexp_replace(last, r"\.[^.]*$", "")
