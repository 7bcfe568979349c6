"""Archived training-set lines: ``yr,qtr,up_day,p_over_20,p_over_10_ema,p_mom_1,v_mom_1,target``.

A line is an example when, after removing surrounding white space, it has exactly eight
comma-separated base-ten integers. Header lines, blank lines and lines with another
field count are set aside with a reason. Lines are parsed where they lie, so parsing is
a narrow transformation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.functions.columns import strip_text

_INT_FIELD = r"[+-]?[0-9]+"


def _all_int(fields: Column, n: int) -> Column:
    return (F.size(fields) == n) & F.forall(fields, lambda f: f.rlike(f"^{_INT_FIELD}$"))


def with_line_fields(lines: DataFrame) -> DataFrame:
    text = strip_text("line")
    return lines.withColumn("__text", text).withColumn("__fields", F.split(text, ","))


def line_kind(fields: Column, text: Column) -> Column:
    """``example``, ``unlabelled`` (seven integers) or a set-aside reason."""
    n = len(settings.EXAMPLE_COLUMNS)
    return (
        F.when(F.length(text) == 0, "blank")
        .when(_all_int(fields, n), "example")
        .when(_all_int(fields, n - 1), "unlabelled")
        .when(F.size(fields) == n, "not_integer")
        .otherwise("field_count")
    )


def _typed(fields: Column, names) -> list[Column]:
    return [F.element_at(fields, i + 1).try_cast("int").alias(c) for i, c in enumerate(names)]


def parse_training_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(examples, set-aside lines). Each example keeps its file_name and line_no."""
    staged = with_line_fields(lines).withColumn("__kind", line_kind(F.col("__fields"), F.col("__text")))
    examples = staged.where(F.col("__kind") == "example").select(
        "file_name", "line_no", *_typed(F.col("__fields"), settings.EXAMPLE_COLUMNS)
    )
    aside = staged.where(F.col("__kind") != "example").select(
        "file_name", "line_no", "line",
        F.when(F.col("__kind") == "unlabelled", "field_count").otherwise(F.col("__kind")).alias("reason"),
    )
    return examples, aside


def scoring_lines(lines: DataFrame) -> DataFrame:
    """Lines that can be scored: examples, and seven-integer lines without a target."""
    staged = with_line_fields(lines).withColumn("__kind", line_kind(F.col("__fields"), F.col("__text")))
    scored = staged.where(F.col("__kind").isin("example", "unlabelled"))
    return scored.select(
        "file_name", "line_no",
        *_typed(F.col("__fields"), settings.EXAMPLE_COLUMNS[:-1]),
        F.when(F.col("__kind") == "example", F.element_at("__fields", 8).try_cast("int")).alias("target"),
    )
