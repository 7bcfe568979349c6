"""Forward as-of join of daily bars to earnings releases.

Each bar is attached to the same ticker's release with the smallest date on or after the
bar's date, however far away (``strict=True``: strictly after, so a release-day bar goes
to the next release). When two releases share that date, the earlier fiscal period wins.
Bars with no such release are dropped, and releases with no bars leave no trace.

Spark has no public as-of join, and an inequality join would pair every bar with every
release of its ticker. Instead, releases and bars are unioned and scanned once per ticker
in descending date order: ``last(release, ignorenulls)`` over the rows seen so far is the
nearest release on or after the bar. That is a single hash exchange on the ticker and a
linear scan; one window partition holds one ticker's bars and releases, which is bounded
by the trading days in the data span. The exchange gets partitions in proportion to the
input, so the sorts of this scan and of the indicators after it stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatcast.functions.partitions import spread
from beatcast.operators.prices import BAR_COLUMNS, usable_bars

LABEL_COLUMNS = ("fiscal_year", "fiscal_quarter", "beat")


def attach_next_release(
    bars: DataFrame,
    labelled_releases: DataFrame,
    strict: bool = False,
    release_columns: tuple[str, ...] = LABEL_COLUMNS,
) -> DataFrame:
    """Labelled bars: usable bars plus the columns of their next release."""
    release_type = "struct<" + ",".join(f"{c}:{t}" for c, t in _types(labelled_releases, release_columns)) + ">"
    bar_side = usable_bars(bars).select(
        *BAR_COLUMNS,
        F.lit(None).cast(release_type).alias("__rel"),
        F.lit(1).alias("__is_bar"),
    )
    rel_side = labelled_releases.where(
        F.col("ticker").isNotNull() & F.col("date").isNotNull()
    ).select(
        "ticker", "date",
        *[F.lit(None).cast(t).alias(c) for c, t in _types(bars, BAR_COLUMNS[2:])],
        F.struct(*release_columns).alias("__rel"),
        F.lit(0).alias("__is_bar"),
    )
    # On equal dates a release is seen before the bar (on-or-after) or after it
    # (strictly after); among releases of one date the earlier fiscal period comes last,
    # so it is the one ``last`` returns.
    bar_rank = F.col("__is_bar").desc() if strict else F.col("__is_bar").asc()
    w = Window.partitionBy("ticker").orderBy(
        F.col("date").desc(), bar_rank,
        F.col("__rel.fiscal_year").desc(), F.col("__rel.fiscal_quarter").desc(),
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = spread(bar_side.unionByName(rel_side), "ticker", source=bars).withColumn(
        "__next", F.last("__rel", ignorenulls=True).over(w)
    )
    return scanned.where((F.col("__is_bar") == 1) & F.col("__next").isNotNull()).select(
        *BAR_COLUMNS, *[F.col(f"__next.{c}").alias(c) for c in release_columns]
    )


def _types(df: DataFrame, cols) -> list[tuple[str, str]]:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(c, fields[c]) for c in cols]
