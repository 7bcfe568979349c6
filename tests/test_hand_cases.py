"""Hand-checkable cases: a small two-ticker pipeline, indicator warm-up, adjustment, metrics.

All prices, releases and scores below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from beatcast.operators.asof import attach_next_release
from beatcast.operators.features import quarterly_features, with_daily_signals
from beatcast.operators.indicators import daily_indicators, with_bar_index, with_emas
from beatcast.operators.metrics import area_summary, classification_report, confusion_table
from beatcast.operators.prices import adjusted_prices
from beatcast.operators.releases import ingest_releases, label_releases

BAR_SCHEMA = (
    "ticker string, date date, open decimal(18,2), high decimal(18,2), low decimal(18,2), "
    "close decimal(18,2), volume bigint"
)
RELEASE_SCHEMA = (
    "ticker string, date date, eps double, wallstreet_estimates double, estimize_estimates double, "
    "fiscal_year int, fiscal_quarter int"
)


def bar(ticker, day, open_, close, volume):
    o, c = Decimal(str(open_)), Decimal(str(close))
    return (ticker, dt.date.fromisoformat(day), o, max(o, c), min(o, c), c, volume)


def small_pipeline(spark):
    releases = spark.createDataFrame([
        ("AAA", dt.date(2014, 1, 6), 0.50, 0.40, None, 2013, 4),
        ("AAA", dt.date(2014, 1, 10), 0.30, 0.30, None, 2014, 1),
        ("BBB", dt.date(2014, 1, 2), -0.10, -0.20, None, 2013, 4),
        ("BBB", dt.date(2014, 1, 5), 0.10, None, None, 2014, 1),
        ("BBB", dt.date(2014, 1, 31), 0.10, 0.20, None, 2015, 1),
    ], RELEASE_SCHEMA)
    bars = spark.createDataFrame([
        bar("AAA", "2014-01-02", 10, 11, 100),
        bar("AAA", "2014-01-03", 11, 12, 200),
        bar("AAA", "2014-01-06", 12, 12, 300),
        bar("AAA", "2014-01-07", 12, 13, 200),
        bar("AAA", "2014-01-08", 13, 14, 300),
        bar("AAA", "2014-01-09", 16, 15, 300),
        bar("AAA", "2014-01-10", 15, 14, 400),
        bar("AAA", "2014-01-13", 14, 15, 500),
        bar("BBB", "2014-01-02", 5, 6, 10),
        bar("BBB", "2014-01-03", 8, 7, 5),
        bar("BBB", "2014-01-06", 7, 8, 20),
        bar("CCC", "2014-01-02", 1, 2, 1),
    ], BAR_SCHEMA)
    return bars, releases


def test_small_pipeline_features(spark):
    bars, releases = small_pipeline(spark)
    labelled = label_releases(releases, excluded_years=[2015])
    got = {tuple(r) for r in quarterly_features(attach_next_release(bars, labelled)).collect()}
    assert got == {
        ("AAA", 2013, 4, 1, 0, 0, 0, 1, 1),
        ("AAA", 2014, 1, 0, 0, 0, 1, 0, 0),
        ("BBB", 2013, 4, 1, 0, 0, 0, 0, 1),
        ("BBB", 2014, 1, 0, 0, 0, 1, 0, 1),
    }


def test_labels_fill_ties_and_exclusion(spark):
    _, releases = small_pipeline(spark)
    got = {(r.ticker, r.fiscal_year): r.beat for r in label_releases(releases, [2015]).collect()}
    assert got == {("AAA", 2013): 1, ("AAA", 2014): 0, ("BBB", 2013): 1, ("BBB", 2014): 1}


def test_release_day_bar_and_unmatched_bars(spark):
    bars, releases = small_pipeline(spark)
    labelled = attach_next_release(bars, label_releases(releases, [2015]))
    rows = {(r.ticker, r.date.isoformat()): (r.fiscal_year, r.fiscal_quarter) for r in labelled.collect()}
    assert rows[("AAA", "2014-01-06")] == (2013, 4)
    assert rows[("AAA", "2014-01-10")] == (2014, 1)
    assert ("AAA", "2014-01-13") not in rows
    assert ("BBB", "2014-01-06") not in rows
    assert not any(t == "CCC" for t, _ in rows)
    strict = attach_next_release(bars, label_releases(releases, [2015]), strict=True)
    srows = {(r.ticker, r.date.isoformat()): (r.fiscal_year, r.fiscal_quarter) for r in strict.collect()}
    assert srows[("AAA", "2014-01-06")] == (2014, 1)
    assert ("AAA", "2014-01-10") not in srows


def test_equal_release_dates_take_the_earlier_period(spark):
    bars = spark.createDataFrame([bar("AAA", "2014-01-02", 1, 2, 1)], BAR_SCHEMA)
    releases = spark.createDataFrame([
        ("AAA", dt.date(2014, 1, 3), 1.0, 0.0, 0.0, 2014, 1),
        ("AAA", dt.date(2014, 1, 3), 1.0, 0.0, 0.0, 2013, 4),
    ], RELEASE_SCHEMA)
    row = attach_next_release(bars, label_releases(releases, [])).collect()[0]
    assert (row.fiscal_year, row.fiscal_quarter) == (2013, 4)


def one_quarter(spark, closes):
    start = dt.date(2014, 1, 1)
    rows = [
        ("RMP", start + dt.timedelta(days=i), Decimal(str(c)), Decimal(str(c)), Decimal(str(c)),
         Decimal(str(c)), 100 + i, 2014, 1, 1)
        for i, c in enumerate(closes)
    ]
    schema = BAR_SCHEMA + ", fiscal_year int, fiscal_quarter int, beat int"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    "closes, expected",
    [
        (list(range(1, 3)), (0, 0, 1)),
        (list(range(1, 17)), (0, 0, 1)),
        (list(range(1, 18)), (0, 1, 1)),
        (list(range(1, 39)), (0, 1, 1)),
        (list(range(1, 40)), (1, 1, 1)),
        ([10.01] * 60, (0, 0, 0)),
    ],
)
def test_warm_up_denominators(spark, closes, expected):
    row = quarterly_features(one_quarter(spark, closes)).collect()[0]
    assert (row.p_over_20, row.p_over_10_ema, row.p_mom_1) == expected


def test_indicator_values(spark):
    closes = [float(c) for c in range(1, 31)]
    ind = {r.date: r for r in daily_indicators(one_quarter(spark, closes)).collect()}
    days = sorted(ind)
    d = 9 / 11
    for t, day in enumerate(days):
        r = ind[day]
        if t < 19:
            assert r.sma_20 is None
        else:
            assert r.sma_20 == pytest.approx(sum(closes[t - 19:t + 1]) / 20)
        if t < 8:
            assert r.ema_10 is None
        else:
            num = sum(d ** i * closes[t - i] for i in range(t + 1))
            den = sum(d ** i for i in range(t + 1))
            assert r.ema_10 == pytest.approx(num / den, rel=1e-12)
        assert (r.momentum_1 is None) == (t == 0)


def test_ema_over_long_series_matches_direct_sum(spark):
    import random

    rnd = random.Random(7)
    closes = [round(50 + rnd.uniform(-5, 5), 2) for _ in range(700)]
    ind = daily_indicators(one_quarter(spark, closes)).orderBy("date").collect()
    d = 9 / 11
    for t in (8, 150, 300, 699):
        num = sum(d ** i * closes[t - i] for i in range(t + 1))
        den = sum(d ** i for i in range(t + 1))
        assert ind[t].ema_10 == pytest.approx(num / den, rel=1e-12)


def test_price_adjustment(spark):
    raw = spark.createDataFrame([
        (100.0, 110.0, 90.0, 104.0, 1000, 52.0),
        (10.0, 11.0, 9.0, 10.5, 7, 10.5),
        (1.0, 1.0, 0.0, 0.0, 5, 1.0),
        (float("nan"), 2.0, 1.0, 1.5, 3, 1.5),
    ], "open double, high double, low double, close double, volume bigint, adj_close double")
    got = [tuple(r) for r in adjusted_prices(raw).select("open", "high", "low", "close", "volume").collect()]
    assert got[0] == (Decimal("50.00"), Decimal("55.00"), Decimal("45.00"), Decimal("52.00"), 1000)
    assert got[1] == (Decimal("10.00"), Decimal("11.00"), Decimal("9.00"), Decimal("10.50"), 7)
    assert got[2] == (None, None, None, None, 5)
    assert got[3] == (None, Decimal("2.00"), Decimal("1.00"), Decimal("1.50"), 3)


def scored(spark):
    rows = [(1, 1)] * 5 + [(1, 0)] + [(0, 1)] * 3 + [(0, 0)]
    return spark.createDataFrame(rows, "label int, prediction int")


def test_metrics_from_confusion(spark):
    df = scored(spark)
    report = {r.class_name: r for r in classification_report(df).collect()}
    assert report["not-beat:0"].precision == pytest.approx(0.5)
    assert report["not-beat:0"].recall == pytest.approx(0.25)
    assert report["not-beat:0"].f1 == pytest.approx(1 / 3)
    assert report["beat:1"].precision == pytest.approx(0.625)
    assert report["beat:1"].recall == pytest.approx(5 / 6)
    assert report["beat:1"].f1 == pytest.approx(0.7142857, rel=1e-6)
    assert report["weighted"].precision == pytest.approx(0.575)
    assert report["weighted"].recall == pytest.approx(0.6)
    assert report["weighted"].f1 == pytest.approx(0.5619048, rel=1e-6)
    assert report["weighted"].support == 10
    areas = area_summary(df).collect()[0]
    assert areas.roc_area == pytest.approx(0.541667, abs=1e-6)
    assert areas.pr_area == pytest.approx(0.622917, abs=1e-6)
    swapped = area_summary(df.select(F.col("prediction").alias("label"), F.col("label").alias("prediction")))
    assert swapped.collect()[0].roc_area == pytest.approx(0.5625)


def test_confusion_always_has_four_cells(spark):
    only_ones = spark.createDataFrame([(1, 1)], "label int, prediction int")
    cells = {(r.label, r.prediction): r.examples for r in confusion_table(only_ones).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 1}


def test_shared_blocks_keep_every_period_exact(spark):
    import random

    from beatcast.operators.indicators import with_bar_index, with_emas

    rnd = random.Random(11)
    closes = [round(20 + rnd.uniform(-3, 3), 2) for _ in range(900)]
    df = with_emas(with_bar_index(one_quarter(spark, closes)), {5: ("e5", None), 50: ("e50", None)})
    rows = df.orderBy("date").collect()
    for period, col in ((5, "e5"), (50, "e50")):
        d = (period - 1) / (period + 1)
        for t in (period, 400, 899):
            num = sum(d ** i * closes[t - i] for i in range(t + 1))
            den = sum(d ** i for i in range(t + 1))
            assert rows[t][col] == pytest.approx(num / den, rel=1e-12)


def test_average_signal_outlasts_a_long_flat_run(spark):
    days = [dt.date(2010, 1, 1) + dt.timedelta(days=i) for i in range(350)]
    closes = [10.0] * 20 + [11.0] * 330
    bars = spark.createDataFrame([bar("AAA", d.isoformat(), c, c, 1) for d, c in zip(days, closes)], BAR_SCHEMA)
    labelled = bars.selectExpr("*", "2010 AS fiscal_year", "1 AS fiscal_quarter", "1 AS beat")
    signals = with_daily_signals(labelled).sort("date").collect()
    assert [r.ema for r in signals] == [0] * 20 + [1] * 330
    both = with_emas(with_bar_index(labelled), {10: (None, "alone")})
    both = with_emas(both, {10: (None, "ten"), 50: (None, "fifty")})
    assert both.where("(alone > 0) != (ten > 0)").count() == 0


def test_releases_are_parsed_one_by_one(spark):
    good = '{"release_date": "2014-02-01T00:00:00Z", "eps": 1.25, "fiscal_year": 2013, "fiscal_quarter": 4}'
    files = spark.createDataFrame(
        [("a/AAA.json", dt.datetime(2016, 1, 1), 200, f'[{good}, 5, null, "x", [1], {{"eps": 2}}]')],
        "file_path string, fetched_at timestamp, http_status int, payload string",
    )
    assert [(r.ticker, r.date, r.eps) for r in ingest_releases(files).collect()] == [("AAA", dt.date(2014, 2, 1), 1.25)]


def test_prices_that_do_not_fit_become_null(spark):
    raw = spark.createDataFrame([(1.0, 1.0, 1.0, 1e-15, 100.0)], "open double, high double, low double, close double, adj_close double")
    got = adjusted_prices(raw).first()
    assert got.open is None and got.close == Decimal("100.00")
