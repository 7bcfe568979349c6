"""Additional per-quarter features over the labelled bar series.

All of them follow the same pattern as the built-in features: a per-bar signal from
window functions over the ticker's whole series (no restart at quarters), folded per
``(ticker, fiscal_year, fiscal_quarter)`` with one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatcast.functions.columns import flag, majority
from beatcast.operators.features import QUARTER_KEYS
from beatcast.operators.indicators import (
    BAR_INDEX,
    series_window,
    sma_sum,
    with_bar_index,
    with_emas,
)


def _per_quarter(signals: DataFrame, *aggs: Column) -> DataFrame:
    grouped = signals.groupBy(*QUARTER_KEYS).agg(*aggs)
    return grouped.withColumnRenamed("fiscal_year", "yr").withColumnRenamed("fiscal_quarter", "qtr")


def three_day_rise(labelled_bars: DataFrame) -> DataFrame:
    """``p_mom_3``: majority of bars that end three straight daily rises (from bar 4 on)."""
    w = series_window()
    c = [F.col("close")] + [F.lag("close", k).over(w) for k in (1, 2, 3)]
    rise3 = F.when(c[3].isNotNull(), flag((c[0] > c[1]) & (c[1] > c[2]) & (c[2] > c[3])))
    return _per_quarter(labelled_bars.withColumn("__r3", rise3), majority("__r3").alias("p_mom_3"))


def price_volume_rise_days(labelled_bars: DataFrame) -> DataFrame:
    """``pv_up_days``: bars on which both close and volume rose from the previous bar."""
    w = series_window()
    both = (F.col("close") > F.lag("close").over(w)) & (F.col("volume") > F.lag("volume").over(w))
    return _per_quarter(
        labelled_bars.withColumn("__pv", F.coalesce(both, F.lit(False))),
        F.count_if("__pv").cast("bigint").alias("pv_up_days"),
    )


def obv_up_days(labelled_bars: DataFrame) -> DataFrame:
    """``obv_up_days``: bars on which on-balance volume rose.

    On-balance volume is the running sum of ``volume * sign(close - previous close)``,
    so it rises exactly when that bar's term is positive; the count needs the term only,
    not the running sum. The first bar adds 0 and never counts.
    """
    w = series_window()
    term = F.col("volume") * F.signum(F.col("close") - F.lag("close").over(w))
    return _per_quarter(
        labelled_bars.withColumn("__up", F.coalesce(term > 0, F.lit(False))),
        F.count_if("__up").cast("bigint").alias("obv_up_days"),
    )


DEFAULT_GRID_PERIODS = (5, 10, 20, 50)
DEFAULT_GRID_INDICATORS = ("sma", "ema", "mom")


def feature_grid(
    labelled_bars: DataFrame,
    indicators: Iterable[str] = DEFAULT_GRID_INDICATORS,
    periods: Iterable[int] = DEFAULT_GRID_PERIODS,
) -> DataFrame:
    """Majority flags for every (indicator, period) of a grid, one column each.

    ``sma``: close above the n-bar simple average (``p_over_sma_<n>``); ``ema``: close
    above the n-bar exponential average in exact difference form (``p_over_ema_<n>``);
    ``mom``: close above the close n bars back (``p_mom_<n>``, absent where there is no
    such bar). Moving-average warm-up bars count as "not above".
    """
    indicators, periods = list(indicators), list(periods)
    df = with_bar_index(labelled_bars)
    if "ema" in indicators:
        df = with_emas(df, {p: (None, f"__ema_{p}") for p in periods})
    n = F.col(BAR_INDEX)
    signals: dict[str, Column] = {}
    for p in periods:
        if "sma" in indicators:
            signals[f"p_over_sma_{p}"] = F.when(n >= p, flag(F.col("close") * p > sma_sum(p))).otherwise(0)
        if "ema" in indicators:
            signals[f"p_over_ema_{p}"] = F.when(n >= p - 1, flag(F.col(f"__ema_{p}") > 0)).otherwise(0)
        if "mom" in indicators:
            signals[f"p_mom_{p}"] = flag(F.col("close") - F.lag("close", p).over(series_window()) > 0)
    staged = df.select(*labelled_bars.columns, *[e.alias(f"__s_{k}") for k, e in signals.items()])
    return _per_quarter(
        staged,
        *[majority(f"__s_{k}").alias(k) for k in signals],
        F.max("beat").cast("int").alias("target"),
    )
