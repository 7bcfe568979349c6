"""The watch list: symbols to track, typed by hand into screen lists.

Symbols are normalized (surrounding white space removed, upper case) before any use, so
case, spaces and stray CR never matter, and a symbol listed under several screens or
spellings counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatcast.functions.columns import normalize_symbol


def watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """One row per distinct normalized symbol: screens, line count and first addition."""
    norm = watchlist.select(
        normalize_symbol("symbol").alias("symbol"), "screen", "added_at"
    ).where(F.length("symbol") > 0)
    return norm.groupBy("symbol").agg(
        F.array_sort(F.collect_set("screen")).alias("screens"),
        F.count(F.lit(1)).alias("lines"),
        F.min("added_at").alias("first_added_at"),
    )


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """Distinct normalized symbols as a one-column ``ticker`` table."""
    return (
        watchlist.select(normalize_symbol("symbol").alias("ticker"))
        .where(F.length("ticker") > 0)
        .distinct()
    )
