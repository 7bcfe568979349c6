"""Technical indicators over each ticker's labelled bars.

Each ticker's bars in date order form one series that does not restart at fiscal
quarters. Periods count bars, not calendar days. All indicators are window expressions
over one ``partitionBy('ticker').orderBy('date')`` specification, so they share the
ticker exchange of the as-of join.

* ``sma_<n>``: mean of the last n closes including the current one; null on the first
  n - 1 bars.
* ``ema_<n>``: sum of d**i * close_(t-i) over all bars so far divided by sum of d**i,
  d = (n - 1) / (n + 1); null on the first n - 2 bars.
* ``momentum_<k>``: close minus the close k bars back; ``v_momentum_<k>`` the same for
  volume; null where there is no such bar.

Signals compare exactly: the SMA test is ``close * n > sum(last n closes)`` in decimals,
and the EMA test is ``sum_(i>=1) d**i * (close_t - close_(t-i)) > 0``, evaluated through
the recurrence ``S_t = d * (S_(t-1) + (close_t - close_(t-1)) * (1 + W_(t-1)))`` with
``W_t = sum_(i=1..t) d**i``. While the close does not move the sum only shrinks, so its
sign is that of the last bar on which the close moved, however long ago; a series that
never moved gives exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.functions.series import ema_decay, geometric_weight_total, with_decayed_sums

BAR_INDEX = "bar_index"
SMALLEST_SUM = 1e-9


def series_window(partition: tuple[str, ...] = ("ticker",)):
    return Window.partitionBy(*partition).orderBy("date")


def with_bar_index(df: DataFrame, partition: tuple[str, ...] = ("ticker",)) -> DataFrame:
    return df.withColumn(BAR_INDEX, F.row_number().over(series_window(partition)))


def sma_sum(period: int, partition: tuple[str, ...] = ("ticker",)) -> Column:
    """Exact decimal sum of the last ``period`` closes (null before ``period`` bars)."""
    w = series_window(partition).rowsBetween(1 - period, 0)
    return F.when(F.col(BAR_INDEX) >= period, F.sum("close").over(w))


def sma(period: int, partition: tuple[str, ...] = ("ticker",)) -> Column:
    w = series_window(partition).rowsBetween(1 - period, 0)
    return F.when(F.col(BAR_INDEX) >= period, F.avg(F.col("close").cast("double")).over(w))


def momentum(column: str, lag: int, partition: tuple[str, ...] = ("ticker",)) -> Column:
    return F.col(column) - F.lag(column, lag).over(series_window(partition))


def with_ema(
    df: DataFrame,
    period: int,
    value_col: str | None = None,
    signal_col: str | None = None,
    partition: tuple[str, ...] = ("ticker",),
) -> DataFrame:
    """Add the EMA value and/or the exact above-EMA signal sum for one period.

    Needs ``bar_index``. The value is null on the first ``period - 2`` bars; the signal
    sum, as of the last bar on which the close moved, is defined on every bar (callers
    apply their own warm-up).
    """
    return with_emas(df, {period: (value_col, signal_col)}, partition)


def with_emas(
    df: DataFrame,
    outputs: dict[int, tuple[str | None, str | None]],
    partition: tuple[str, ...] = ("ticker",),
) -> DataFrame:
    """``with_ema`` for several periods at once, sharing window passes where possible.

    ``outputs`` maps a period to ``(value column or None, signal column or None)``.
    """
    n = F.col(BAR_INDEX)
    step = F.coalesce(
        (F.col("close") - F.lag("close", 1).over(series_window(partition))).cast("double"), F.lit(0.0)
    )
    df = df.withColumn("__step", step)
    specs: dict[str, tuple[Column, float]] = {}
    for period, (value_col, signal_col) in outputs.items():
        d = ema_decay(period)
        if value_col:
            specs[f"__ema_num_{period}"] = (F.col("close"), d)
        if signal_col:
            # 1 + W_(t-1) where t = bar_index - 1 counts earlier bars.
            specs[f"__ema_sig_{period}"] = (F.col("__step") * geometric_weight_total(d, n - 1), d)
    out = with_decayed_sums(df, specs, list(partition), BAR_INDEX)
    for period, (value_col, signal_col) in outputs.items():
        d = ema_decay(period)
        if value_col:
            den = geometric_weight_total(d, n)
            out = out.withColumn(
                value_col, F.when(n >= period - 1, F.col(f"__ema_num_{period}") / den)
            ).drop(f"__ema_num_{period}")
        if signal_col:
            so_far = series_window(partition).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            total = F.col(f"__ema_sig_{period}") * F.lit(d)
            # A true sum of zero differs from it by rounding alone.
            moved = F.when(F.col("__step") != 0, F.when(F.abs(total) < SMALLEST_SUM, 0.0).otherwise(total))
            out = out.withColumn(signal_col, F.coalesce(F.last(moved, ignorenulls=True).over(so_far), F.lit(0.0)))
            out = out.drop(f"__ema_sig_{period}")
    return out.drop("__step")


def daily_indicators(
    labelled_bars: DataFrame,
    sma_period: int = settings.SMA_PERIOD,
    ema_period: int = settings.EMA_PERIOD,
    momentum_period: int = settings.MOMENTUM_PERIOD,
) -> DataFrame:
    """Per labelled bar: SMA and EMA of close, price and volume momentum."""
    k = momentum_period
    indexed = with_bar_index(labelled_bars)
    with_avg = with_ema(indexed, ema_period, value_col=f"ema_{ema_period}")
    return with_avg.select(
        "ticker", "date",
        sma(sma_period).alias(f"sma_{sma_period}"),
        F.col(f"ema_{ema_period}"),
        momentum("close", k).alias(f"momentum_{k}"),
        momentum("volume", k).cast("bigint").alias(f"v_momentum_{k}"),
    )
