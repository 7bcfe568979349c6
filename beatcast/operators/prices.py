"""Daily price ingest: normalize, de-duplicate, adjust and account for every raw row.

A raw price row becomes a bar keyed by ``(ticker, date)``:

* the ticker is upper-cased with surrounding white space removed;
* ``trade_date`` is parsed as year-month-day, with or without leading zeros, and must
  fall inside the price span;
* among the rows of one ticker-day, the latest download wins (later ``fetched_at``,
  then larger ``fetch_id``);
* NaN counts as null; when ``adj_close`` differs from ``close``, the four prices are
  scaled by ``adj_close / close`` (null when either is null or ``close`` is 0), then
  rounded half-up to cents. Volume is not adjusted.

The de-duplication is one aggregation on ``(ticker, date)``, never on ticker alone, so
a symbol that is downloaded over and over does not funnel into one task: each column of
the winner is ``max_by(column, struct(fetched_at, fetch_id))``, or a field of the greatest
row where the download is kept as well. Few rows repeat a
ticker-day, so the rows are exchanged first, into partitions in proportion to the input,
and sorted and combined only there. One aggregate per column lets Spark drop the columns a
query does not use from the scan. (Rows of one download and trading day are copies, so the download key
identifies one row.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.functions.columns import nan_to_null, normalize_symbol, parse_ymd, to_cents
from beatcast.functions.partitions import spread

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("ticker", "date") + PRICE_COLUMNS + ("volume",)
RAW_COLUMNS = (
    "fetch_id", "ticker", "trade_date", "open", "high", "low", "close", "volume",
    "adj_close", "fetched_at",
)

# Reasons a raw price row gets, in the order they are tested.
REASONS = ("bad_date", "out_of_range", "repeat", "superseded", "unusable", "kept")


def with_bar_keys(price_rows: DataFrame) -> DataFrame:
    """Add ``bar_ticker`` and ``bar_date``, the normalized key of a raw row."""
    return price_rows.withColumn("bar_ticker", normalize_symbol("ticker")).withColumn(
        "bar_date", parse_ymd("trade_date")
    )


def in_span(date: Column, start: str = settings.PRICE_SPAN_START, end: str = settings.PRICE_SPAN_END) -> Column:
    return date.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def adjusted_prices(df: DataFrame) -> DataFrame:
    """Replace the four raw prices with adjusted, cent-rounded DECIMAL(18,2) prices."""
    close = nan_to_null("close")
    adj = nan_to_null("adj_close")
    same = close == adj
    factor = F.when(close != 0, adj / close)
    out = df
    for p in PRICE_COLUMNS:
        raw = nan_to_null(p)
        adjusted = F.when(same, raw).otherwise(raw * factor)
        out = out.withColumn(p, to_cents(adjusted))
    return out


def download_key() -> Column:
    """Download recency: later ``fetched_at`` first, then the larger ``fetch_id``."""
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def ingest_prices(
    price_rows: DataFrame,
    start: str = settings.PRICE_SPAN_START,
    end: str = settings.PRICE_SPAN_END,
    keep_download: bool = False,
) -> DataFrame:
    """One adjusted bar per ``(ticker, date)`` from raw price rows.

    With ``keep_download`` the winning row's ``fetched_at`` and ``fetch_id`` are kept,
    which is what an incremental merge needs to decide later replacements.
    """
    keyed = with_bar_keys(price_rows).where(F.col("bar_date").isNotNull() & in_span(F.col("bar_date"), start, end))
    carried = ["open", "high", "low", "close", "volume", "adj_close"]
    days = spread(keyed, "bar_ticker", "bar_date").groupBy("bar_ticker", "bar_date")
    if keep_download:  # for tables that store every column: comparing whole rows once is faster
        newest = days.agg(F.max(F.struct("fetched_at", "fetch_id", *carried)).alias("__w"))
        latest = newest.select("bar_ticker", "bar_date", "__w.*")
    else:
        latest = days.agg(*[F.max_by(c, download_key()).alias(c) for c in carried])
    bars = adjusted_prices(latest).select(
        F.col("bar_ticker").alias("ticker"),
        F.col("bar_date").alias("date"),
        *PRICE_COLUMNS,
        F.col("volume").cast("bigint").alias("volume"),
        *([F.col("fetched_at"), F.col("fetch_id")] if keep_download else []),
    )
    return bars


def usable_bars(bars: DataFrame) -> DataFrame:
    """Bars with all four prices and the volume present."""
    cond = F.lit(True)
    for c in PRICE_COLUMNS + ("volume",):
        cond = cond & F.col(c).isNotNull()
    return bars.where(cond)


def classify_price_rows(
    price_rows: DataFrame,
    start: str = settings.PRICE_SPAN_START,
    end: str = settings.PRICE_SPAN_END,
) -> DataFrame:
    """Every raw row with the first reason that applies to it.

    ``bad_date``: the date does not parse; ``out_of_range``: outside the span;
    ``repeat``: identical in all columns to a row that goes on; ``superseded``: another
    row of the same ticker-day wins; ``unusable``: the winning bar has a null price or
    volume after adjustment; ``kept``: the winning, usable bar.

    Identical rows are counted first, with partial counts before the exchange, and the
    winner of a ticker-day is found by an aggregation and joined back, so no task needs to
    hold all rows of a ticker-day, however often it is downloaded.
    """
    keyed = with_bar_keys(price_rows)
    dated = keyed.where(F.col("bar_date").isNotNull() & in_span(F.col("bar_date"), start, end))
    distinct = dated.groupBy(*RAW_COLUMNS, "bar_ticker", "bar_date").agg(F.count(F.lit(1)).cast("int").alias("__copies"))
    row = F.struct(*RAW_COLUMNS)
    winners = dated.groupBy(F.col("bar_ticker").alias("__ticker"), F.col("bar_date").alias("__date")).agg(
        F.max(F.struct(download_key().alias("download"), row.alias("row")))["row"].alias("__winner")
    )
    ranked = distinct.join(winners, (F.col("bar_ticker") == F.col("__ticker")) & (F.col("bar_date") == F.col("__date")))
    adjusted = adjusted_prices(ranked.select(
        *RAW_COLUMNS, "bar_ticker", "bar_date", "__copies", row.eqNullSafe(F.col("__winner")).alias("__wins"),
        *[F.col(p).alias(f"raw_{p}") for p in PRICE_COLUMNS],
    ))
    usable = F.lit(True)
    for c in PRICE_COLUMNS + ("volume",):
        usable = usable & F.col(c).isNotNull()
    reason = F.when(~F.col("__wins"), "superseded").when(~usable, "unusable").otherwise("kept")
    repeats = F.array_repeat(F.lit("repeat"), F.col("__copies") - 1)
    classified = adjusted.select(
        "fetch_id", F.col("ticker"), "trade_date",
        *[F.col(f"raw_{p}").alias(p) for p in PRICE_COLUMNS],
        "volume", "adj_close", "fetched_at", "bar_ticker", "bar_date",
        F.explode(F.concat(F.array(reason), repeats)).alias("reason"),
    )
    dropped = keyed.where(F.col("bar_date").isNull() | ~in_span(F.col("bar_date"), start, end)).select(
        *RAW_COLUMNS, "bar_ticker", "bar_date",
        F.when(F.col("bar_date").isNull(), "bad_date").otherwise("out_of_range").alias("reason"),
    )
    return classified.unionByName(dropped)


def date_rejects(
    price_rows: DataFrame,
    start: str = settings.PRICE_SPAN_START,
    end: str = settings.PRICE_SPAN_END,
) -> DataFrame:
    """Raw rows whose date does not parse (``bad_date``) or lies outside the span."""
    keyed = with_bar_keys(price_rows)
    return keyed.where(F.col("bar_date").isNull() | ~in_span(F.col("bar_date"), start, end)).select(
        *RAW_COLUMNS,
        F.when(F.col("bar_date").isNull(), "bad_date").otherwise("out_of_range").alias("reason"),
    )
