"""Which prices must be downloaded again, as stretches of trading days per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatcast.functions.partitions import spread
from beatcast.operators.prices import PRICE_COLUMNS


def market_days(bars: DataFrame) -> DataFrame:
    """The days on which any ticker has a bar, numbered from 1 (a few thousand rows at most)."""
    return bars.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))


def refetch_stretches(bars: DataFrame, tickers: DataFrame, days: DataFrame, last_day: int) -> DataFrame:
    """One row per ticker and unbroken stretch of market days without a sound bar.

    A bar is unsound with a null price or volume (``null_bar``) or with a high or low that
    another of its prices exceeds (``inconsistent_bar``). ``last_day`` is the last number in
    ``days``.

    Missing days are never listed: a stretch is the gap between two neighbouring sound bars,
    where day 0 and the day after the last one count as sound, and the days in it that have
    no unsound bar have none at all.
    """
    missing = F.lit(False)
    for column in (*PRICE_COLUMNS, "volume"):
        missing = missing | F.col(column).isNull()
    crossed = (F.col("high") < F.greatest(*PRICE_COLUMNS)) | (F.col("low") > F.least(*PRICE_COLUMNS))
    fault = F.when(missing, "null_bar").when(crossed, "inconsistent_bar")
    watched = bars.join(tickers, "ticker", "left_semi").join(days, "date").select("ticker", "day", fault.alias("fault"))
    ends = tickers.select("ticker", F.lit(last_day + 1).alias("day"), F.lit(None).cast("string").alias("fault"))
    earlier = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sound = F.when(F.col("fault").isNull(), F.col("day"))
    gaps = (
        spread(watched.unionByName(ends), "ticker", source=bars)
        .withColumn("after", F.coalesce(F.max(sound).over(earlier), F.lit(0)))
        .groupBy("ticker", "after")
        .agg(F.max(sound).alias("before"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("null_bar", "inconsistent_bar")])
        .withColumn("days", (F.col("before") - F.col("after") - 1).cast("bigint"))
        .where("days > 0")
    )
    first = days.select((F.col("day") - 1).alias("after"), F.col("date").alias("from_date"))
    last = days.select((F.col("day") + 1).alias("before"), F.col("date").alias("to_date"))
    return gaps.join(first, "after").join(last, "before").select(
        F.col("ticker").alias("symbol"), "from_date", "to_date", "days",
        (F.col("days") - F.col("null_bar") - F.col("inconsistent_bar")).alias("no_bar"), "null_bar", "inconsistent_bar",
    )
