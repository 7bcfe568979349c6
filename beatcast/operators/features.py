"""Quarterly features: majority-of-days flags per ticker and fiscal quarter.

Per labelled bar, five 0/1 signals are computed over the ticker's whole series:

* ``up``:  close above the same bar's open;
* ``sma``: close above the 20-bar simple moving average (0 on the first 19 bars);
* ``ema``: close above the 10-bar exponential moving average in the exact difference
  form (0 on the first 8 bars);
* ``pm``:  close above the previous close (absent on the ticker's first bar);
* ``vm``:  volume above the previous volume (absent on the ticker's first bar).

A quarterly flag is 1 when more than half of the quarter's bars on which its signal
exists have it. The target is the quarter's beat. Warm-up rows of the moving averages
count as "not above", while missing momentum rows are left out of the count.

Callers can add their own per-bar signals (``extra_signals``): any 0/1 column expression
over the bar columns and the built-in signal columns, turned into a majority flag the
same way. The whole table is one window pass per ticker plus one aggregation, and the
aggregation reuses the ticker partitioning of the windows, so there is no further shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.functions.columns import flag, majority
from beatcast.operators.indicators import (
    BAR_INDEX,
    momentum,
    sma_sum,
    with_bar_index,
    with_ema,
)

FEATURE_COLUMNS = ("ticker", "yr", "qtr") + settings.FEATURE_FLAGS + ("target",)
QUARTER_KEYS = ("ticker", "fiscal_year", "fiscal_quarter")


def with_daily_signals(
    labelled_bars: DataFrame,
    sma_period: int = settings.SMA_PERIOD,
    ema_period: int = settings.EMA_PERIOD,
) -> DataFrame:
    """Labelled bars plus the five per-bar signals ``up, sma, ema, pm, vm``."""
    indexed = with_bar_index(labelled_bars)
    with_sig = with_ema(indexed, ema_period, signal_col="__ema_s")
    n = F.col(BAR_INDEX)
    sma_total = sma_sum(sma_period)
    return with_sig.select(
        *labelled_bars.columns,
        BAR_INDEX,
        flag(F.col("close") > F.col("open")).alias("up"),
        F.when(n >= sma_period, flag(F.col("close") * sma_period > sma_total)).otherwise(0).alias("sma"),
        F.when(n >= ema_period - 1, flag(F.col("__ema_s") > 0)).otherwise(0).alias("ema"),
        flag(momentum("close", 1) > 0).alias("pm"),
        flag(momentum("volume", 1) > 0).alias("vm"),
    )


BUILT_IN_FLAGS = {
    "up_day": "up",
    "p_over_20": "sma",
    "p_over_10_ema": "ema",
    "p_mom_1": "pm",
    "v_mom_1": "vm",
}


def quarterly_features(
    labelled_bars: DataFrame,
    extra_signals: Mapping[str, Column] | None = None,
    sma_period: int = settings.SMA_PERIOD,
    ema_period: int = settings.EMA_PERIOD,
) -> DataFrame:
    """One feature row per ``(ticker, fiscal_year, fiscal_quarter)`` with bars."""
    signals = with_daily_signals(labelled_bars, sma_period, ema_period)
    extra = dict(extra_signals or {})
    for name, expr in extra.items():
        signals = signals.withColumn(f"__x_{name}", expr.cast("int"))
    aggs = [majority(sig).alias(name) for name, sig in BUILT_IN_FLAGS.items()]
    aggs += [majority(f"__x_{name}").alias(name) for name in extra]
    aggs.append(F.max("beat").cast("int").alias("target"))
    grouped = signals.groupBy(*QUARTER_KEYS).agg(*aggs)
    return grouped.select(
        "ticker",
        F.col("fiscal_year").alias("yr"),
        F.col("fiscal_quarter").alias("qtr"),
        *settings.FEATURE_FLAGS,
        *extra.keys(),
        "target",
    )
