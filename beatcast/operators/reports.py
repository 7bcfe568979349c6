"""Data-quality, coverage and summary reports over the pipeline's stages.

Each report is a grouping of one or more stages. Joins are between already-aggregated
tables (one row per ticker, release or date) or on the full key of both sides, and
adaptive execution decides at run time whether a side is small enough to broadcast, so
no side is broadcast on assumption.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.functions.columns import nan_to_null, safe_ratio
from beatcast.functions.partitions import spread
from beatcast.operators.prices import download_key, in_span, usable_bars, with_bar_keys


def beat_rate_by_ticker(labelled: DataFrame) -> DataFrame:
    eps, ws = F.col("eps"), F.col("wallstreet_estimates")
    return labelled.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_if(eps > ws).cast("bigint").alias("beats"),
        F.count_if(eps == ws).cast("bigint").alias("ties"),
        F.count_if(eps < ws).cast("bigint").alias("misses"),
        F.count_if(ws == 0).cast("bigint").alias("zero_estimates"),
    ).withColumn("beat_rate", safe_ratio(F.col("beats"), F.col("releases")))


def beat_rate_by_period(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("fiscal_year", "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_if(F.col("beat") == 1).cast("bigint").alias("beats"),
        F.count_distinct("ticker").alias("tickers"),
    ).select(
        "fiscal_year", "fiscal_quarter", "releases", "beats",
        safe_ratio(F.col("beats"), F.col("releases")).alias("beat_rate"), "tickers",
    )


def release_recency(releases: DataFrame) -> DataFrame:
    """Rank 1 for each ticker's latest fiscal period, 2 for the next, and so on."""
    w = Window.partitionBy("ticker").orderBy(F.col("fiscal_year").desc(), F.col("fiscal_quarter").desc())
    return releases.select(
        "ticker", "fiscal_year", "fiscal_quarter", "date",
        F.row_number().over(w).cast("int").alias("recency"),
    )


def periodless_releases(releases: DataFrame) -> DataFrame:
    """Releases whose fiscal quarter is not 1 to 4, with the reason for which they are set aside."""
    odd = ~F.coalesce(F.col("fiscal_quarter").between(1, 4), F.lit(False))
    return releases.where(odd).withColumn("reason", F.lit("fiscal_quarter"))


def release_gaps(releases: DataFrame) -> DataFrame:
    """Fiscal quarters missing strictly between a ticker's first and last release.

    Releases outside quarters 1 to 4 have no place in the order of periods; see ``periodless_releases``.
    """
    period = F.col("fiscal_year") * 4 + (F.col("fiscal_quarter") - 1)
    w = Window.partitionBy("ticker").orderBy("__p")
    staged = releases.where(F.col("fiscal_quarter").between(1, 4)).withColumn("__p", period).select(
        "ticker", "__p",
        F.lead("__p").over(w).alias("__next"),
        F.lead("date").over(w).alias("next_release_date"),
    ).where(F.col("__next") - F.col("__p") > 1)
    missing = staged.select(
        "ticker", "next_release_date",
        F.explode(F.sequence(F.col("__p") + 1, F.col("__next") - 1)).alias("__q"),
    )
    return missing.select(
        "ticker",
        F.floor(F.col("__q") / 4).cast("int").alias("fiscal_year"),
        (F.col("__q") % 4 + 1).cast("int").alias("fiscal_quarter"),
        "next_release_date",
    )


def estimate_comparison(releases: DataFrame) -> DataFrame:
    """Per fiscal year, how close both estimates came to the reported earnings.

    Only releases with all three values count; errors that differ by less than 1e-10 are equal.
    """
    wallstreet, crowd = (F.abs(F.col("eps") - F.col(c)) for c in ("wallstreet_estimates", "estimize_estimates"))
    equal = F.abs(wallstreet - crowd) < 1e-10
    count = lambda condition, name: F.count_if(condition).cast("bigint").alias(name)
    return releases.dropna(subset=["eps", "wallstreet_estimates", "estimize_estimates"]).groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("releases"),
        count(~equal & (wallstreet < crowd), "wallstreet_closer"),
        count(~equal & (crowd < wallstreet), "crowd_closer"),
        count(equal, "equally_close"),
        F.avg(wallstreet).alias("wallstreet_error"),
        F.avg(crowd).alias("crowd_error"),
        count(F.col("eps") > F.col("wallstreet_estimates"), "wallstreet_beats"),
        count(F.col("eps") > F.col("estimize_estimates"), "crowd_beats"),
    )


def release_date_quality(releases: DataFrame, bars: DataFrame) -> DataFrame:
    spans = bars.groupBy("ticker").agg(F.min("date").alias("__first"), F.max("date").alias("__last"))
    bar_days = bars.select("ticker", "date", F.lit(True).alias("__has_bar"))
    rel = releases.select("ticker", "date").join(bar_days, ["ticker", "date"], "left").join(
        spans, "ticker", "left"
    )
    d = F.col("date")
    inside = d.between(F.col("__first"), F.col("__last"))
    return rel.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("releases"),
        F.count_if(F.dayofmonth(d) == 1).cast("bigint").alias("first_of_month"),
        F.count_if(F.dayofweek(d).isin(1, 7)).cast("bigint").alias("weekend"),
        F.count_if(inside & F.col("__has_bar").isNull()).cast("bigint").alias("no_bar_that_day"),
        F.count_if(F.col("__last").isNull() | (d > F.col("__last"))).cast("bigint").alias("after_last_bar"),
    )


def asof_coverage(labelled_releases: DataFrame, labelled_bars: DataFrame) -> DataFrame:
    keys = ["ticker", "fiscal_year", "fiscal_quarter"]
    per_release = labelled_bars.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_bar_date"),
        F.max("date").alias("last_bar_date"),
    )
    return labelled_releases.select(*keys, F.col("date").alias("release_date")).join(
        per_release, keys, "left"
    ).select(
        *keys, "release_date", F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        "first_bar_date", "last_bar_date",
    )


def excluded_release_impact(
    releases: DataFrame,
    bars: DataFrame,
    labelled_bars: DataFrame,
    excluded_years: Iterable[int] = settings.EXCLUDED_FISCAL_YEARS,
) -> DataFrame:
    years = list(excluded_years)
    rel = releases.groupBy("ticker").agg(
        F.count_if(F.col("fiscal_year").isin(years)).cast("bigint").alias("excluded_releases")
    )
    usable = usable_bars(bars).groupBy("ticker").agg(F.count(F.lit(1)).alias("__usable"))
    matched = labelled_bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("__matched"))
    joined = rel.join(usable, "ticker", "left").join(matched, "ticker", "left")
    m = F.coalesce("__matched", F.lit(0))
    return joined.select(
        "ticker", "excluded_releases",
        (F.coalesce("__usable", F.lit(0)) - m).cast("bigint").alias("unmatched_bars"),
        m.cast("bigint").alias("matched_bars"),
    )


def stage_counts(
    stages: Mapping[str, DataFrame], labelled_bars: DataFrame, labelled_names: Mapping[str, str], key: str = "ticker"
) -> DataFrame:
    """Row counts of several tables per key, 0 where a key is absent, in one grouping.

    Each table is counted per key first; the small per-key counts are then unioned and
    folded into one row per key, so no table is joined to another. One grouping of the
    labelled bars gives both their number and that of the feature rows they lead to;
    ``labelled_names`` names the columns for ``bars`` and ``features``, where wanted.
    """
    parts = [df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).withColumn("__stage", F.lit(name))
             for name, df in stages.items()]
    quarters = labelled_bars.groupBy(key, "fiscal_year", "fiscal_quarter").agg(F.count(F.lit(1)).alias("bars"))
    totals = quarters.groupBy(key).agg(F.sum("bars").alias("bars"), F.count(F.lit(1)).alias("features"))
    parts.append(totals.select(key, F.explode(F.array(*[
        F.struct(F.col(total).alias("__n"), F.lit(name).alias("__stage")) for total, name in labelled_names.items()
    ])).alias("__total")).select(key, "__total.*"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(key).agg(*[
        F.coalesce(F.sum(F.when(F.col("__stage") == name, F.col("__n"))), F.lit(0)).cast("bigint").alias(name)
        for name in [*stages, *labelled_names.values()]
    ])


def download_overlap(price_rows: DataFrame) -> DataFrame:
    """Ticker-days delivered by two or more downloads, and whether they disagree.

    One exchange on the ticker-day serves everything. Most ticker-days have one download and
    leave first; a distinct value of the others is then counted at one of its rows, so no
    buffer holds a key's downloads.
    """
    keyed = with_bar_keys(price_rows).where(F.col("bar_date").isNotNull() & in_span(F.col("bar_date")))
    day = ["bar_ticker", "bar_date"]
    of_day = Window.partitionBy(*day)
    contested = spread(keyed, *day).select(
        *day, "fetch_id", "fetched_at", nan_to_null("close").alias("close"), nan_to_null("adj_close").alias("adj_close"),
        (F.min("fetch_id").over(of_day) < F.max("fetch_id").over(of_day)).alias("__contested"),
    ).where("__contested")
    counted = {"fetch_id": "downloads", "close": "close_values", "adj_close": "adj_close_values"}
    for value, name in counted.items():
        first = F.row_number().over(Window.partitionBy(*day, value).orderBy("fetched_at")) == 1
        contested = contested.withColumn(name, first & F.col(value).isNotNull())
    grouped = contested.groupBy(*day).agg(
        *[F.count_if(name).alias(name) for name in counted.values()],
        F.max(download_key()).getField("fetch_id").alias("latest_fetch_id"),
    )
    return grouped.select(
        F.col("bar_ticker").alias("ticker"), F.col("bar_date").alias("date"),
        "downloads", "close_values", "adj_close_values", "latest_fetch_id",
    )


def flag_rates_by_year(features: DataFrame) -> DataFrame:
    cols = list(settings.FEATURE_FLAGS) + ["target"]
    return features.groupBy("yr").agg(
        F.count(F.lit(1)).alias("feature_rows"),
        *[F.avg((F.col(c) == 1).cast("double")).alias(f"{c}_rate") for c in cols],
    )


def approx_daily_tickers(price_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers per trading day, from HyperLogLog++ sketches.

    The set of (ticker, date) keys of the bar table equals that of the dated raw rows,
    so the sketch runs on raw rows directly: per-task partial sketches are merged after
    the exchange and the de-duplication shuffle of price ingest is not needed.
    """
    keyed = with_bar_keys(price_rows).where(F.col("bar_date").isNotNull() & in_span(F.col("bar_date")))
    return keyed.groupBy(F.col("bar_date").alias("date")).agg(
        F.approx_count_distinct("bar_ticker", rsd).cast("bigint").alias("tickers")
    )


def volume_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily volume per ticker."""
    with_volume = bars.where(F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    return with_volume.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"), q.alias("__q")).select(
        "ticker", "bars",
        F.col("__q")[0].cast("bigint").alias("p50_volume"),
        F.col("__q")[1].cast("bigint").alias("p90_volume"),
    )


def surprise_quantiles(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of eps minus the Wall Street estimate per fiscal year."""
    surprise = (F.col("eps") - F.col("wallstreet_estimates")).alias("__s")
    q = F.percentile_approx("__s", [0.25, 0.5, 0.75], accuracy)
    return labelled.select("fiscal_year", surprise).groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("releases"), q.alias("__q")
    ).select(
        "fiscal_year", "releases",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
    )


def reconcile_releases(api: DataFrame, legacy: DataFrame) -> DataFrame:
    """Compare two labelled release tables on (ticker, fiscal_year, fiscal_quarter)."""
    keys = ["ticker", "fiscal_year", "fiscal_quarter"]
    a = api.select(*keys, F.col("eps").alias("a_eps"), F.col("beat").alias("a_beat"),
                   F.col("date").alias("a_date"), F.lit(1).alias("in_api"))
    b = legacy.select(*keys, F.col("eps").alias("b_eps"), F.col("beat").alias("b_beat"),
                      F.col("date").alias("b_date"), F.lit(1).alias("in_legacy"))
    both = a.join(b, keys, "full")
    present = F.col("in_api").isNotNull() & F.col("in_legacy").isNotNull()

    def match(x: str, y: str):
        return F.when(present, F.col(x).eqNullSafe(F.col(y)).cast("int"))

    return both.select(
        *keys,
        F.coalesce("in_api", F.lit(0)).alias("in_api"),
        F.coalesce("in_legacy", F.lit(0)).alias("in_legacy"),
        match("a_eps", "b_eps").alias("eps_match"),
        match("a_beat", "b_beat").alias("beat_match"),
        match("a_date", "b_date").alias("date_match"),
    )
