"""Incremental loads, restartable refresh and streaming reach the batch results."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from beatcast.operators.merge_tables import BATCH
from beatcast.plans import refresh, stages, upsert_jobs
from beatcast.sources.tables import SCHEMAS, read_table
from beatcast.sources.watchlist import watched_tickers
from compare import mismatches


def test_price_batches_in_any_order_with_repeats(spark, mid_dir, scratch):
    rows = read_table(spark, mid_dir, "price_rows").withColumn(BATCH, F.date_format("fetched_at", "yyyy-MM"))
    ids = sorted(r[0] for r in rows.select(BATCH).distinct().collect())
    random.Random(3).shuffle(ids)
    path = os.path.join(scratch, "bars")
    for i in ids + ids[:2]:
        upsert_jobs.merge_price_rows(spark, path, rows.where(F.col(BATCH) == i))
    got = upsert_jobs.bar_table(spark, path).current().drop("fetched_at", "fetch_id")
    assert mismatches(got, stages.bars(spark, mid_dir).toPandas(), ["ticker", "date"]) == []


def test_release_batches_in_any_order(spark, mid_dir, scratch):
    files = read_table(spark, mid_dir, "release_files").withColumn(BATCH, F.date_format("fetched_at", "yyyy-MM-dd"))
    ids = sorted((r[0] for r in files.select(BATCH).distinct().collect()), reverse=True)
    path = os.path.join(scratch, "releases")
    for i in ids:
        upsert_jobs.merge_release_files(spark, path, files.where(F.col(BATCH) == i))
    got = upsert_jobs.release_table(spark, path).current().select(
        "ticker", "date", "eps", "wallstreet_estimates", "estimize_estimates", "fiscal_year", "fiscal_quarter"
    )
    expected = stages.releases(spark, mid_dir).toPandas()
    assert mismatches(got, expected, ["ticker", "fiscal_year", "fiscal_quarter"]) == []


def watched_features(spark, data_dir):
    watched = watched_tickers(read_table(spark, data_dir, "watchlist"))
    return stages.features(spark, data_dir).join(watched, "ticker", "left_semi").toPandas()


def split_copy(spark, src, dst, cutoff):
    """Copy the tables, with price rows and release files split into an early and a late file."""
    for name in ("watchlist", "legacy_release_files", "training_lines"):
        read_table(spark, src, name).write.parquet(os.path.join(dst, f"{name}.parquet"))
    for name in ("price_rows", "release_files"):
        df = read_table(spark, src, name)
        early = df.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp"))
        early.coalesce(1).write.parquet(os.path.join(dst, f"{name}.parquet"))
    return {
        name: read_table(spark, src, name).where(F.col("fetched_at") >= F.lit(cutoff).cast("timestamp"))
        for name in ("price_rows", "release_files")
    }


def test_refresh_is_incremental_restartable_and_idempotent(spark, mid_dir, scratch):
    data = os.path.join(scratch, "data")
    state = os.path.join(scratch, "state")
    late = split_copy(spark, mid_dir, data, "2016-03-01")
    first = refresh.refresh_features(spark, data, state).toPandas()
    assert len(first) > 0
    # New downloads land as additional files.
    for name, df in late.items():
        df.coalesce(1).write.mode("append").parquet(os.path.join(data, f"{name}.parquet"))
    # A run that stops after its first stage, then a restart.
    original = refresh.attach_next_release

    def broken(*args, **kwargs):
        raise RuntimeError("stopped")

    refresh.attach_next_release = broken
    try:
        with pytest.raises(Exception):
            refresh.refresh_features(spark, data, state)
    finally:
        refresh.attach_next_release = original
    resumed = refresh.refresh_features(spark, data, state)
    assert mismatches(resumed, watched_features(spark, mid_dir), ["ticker", "yr", "qtr"]) == []
    again = refresh.refresh_features(spark, data, state)
    assert mismatches(again, watched_features(spark, mid_dir), ["ticker", "yr", "qtr"]) == []


def test_compaction_keeps_the_table_and_later_merges(spark, mid_dir, scratch):
    rows = read_table(spark, mid_dir, "price_rows").withColumn(BATCH, F.date_format("fetched_at", "yyyy-MM"))
    ids = sorted(r[0] for r in rows.select(BATCH).distinct().collect())
    path = os.path.join(scratch, "bars")
    table = upsert_jobs.bar_table(spark, path)
    half = len(ids) // 2
    for i in ids[:half]:
        upsert_jobs.merge_price_rows(spark, path, rows.where(F.col(BATCH) == i))
    assert table.compact() == 1
    for i in ids[half:]:
        upsert_jobs.merge_price_rows(spark, path, rows.where(F.col(BATCH) == i))
    expected = stages.bars(spark, mid_dir).toPandas()
    got = table.current().drop("fetched_at", "fetch_id")
    assert mismatches(got, expected, ["ticker", "date"]) == []
    assert table.compact() == 2
    got = table.current().drop("fetched_at", "fetch_id")
    assert mismatches(got, expected, ["ticker", "date"]) == []


def test_replace_hides_everything_stored_before(spark, mid_dir, scratch):
    rows = read_table(spark, mid_dir, "price_rows").withColumn(BATCH, F.date_format("fetched_at", "yyyy-MM"))
    path = os.path.join(scratch, "bars")
    table = upsert_jobs.bar_table(spark, path)
    # Rows of an invented ticker that a later full rebuild no longer contains.
    stale = rows.limit(50).withColumn("ticker", F.lit("GONE"))
    upsert_jobs.merge_price_rows(spark, path, stale)
    table.compact()
    table.replace(upsert_jobs.price_versions(rows))
    got = table.current().drop("fetched_at", "fetch_id")
    assert mismatches(got, stages.bars(spark, mid_dir).toPandas(), ["ticker", "date"]) == []


def delivery(spark, ticker, day, close, fetched, fetch_id):
    """One made-up downloaded price row."""
    row = (fetch_id, ticker, day, close, close, close, close, 100, close, dt.datetime.fromisoformat(fetched))
    return spark.createDataFrame([row], SCHEMAS["price_rows"])


@pytest.mark.parametrize("compact", [False, True])
def test_deliveries_of_one_month_all_survive(spark, scratch, compact):
    path = os.path.join(scratch, "bars")
    first = delivery(spark, "AAA", "2014-01-02", 10.0, "2016-03-02", 1)
    for rows in (first, delivery(spark, "BBB", "2014-01-02", 20.0, "2016-03-09", 2), first):
        table = upsert_jobs.merge_price_rows(spark, path, rows)
        if compact:
            table.compact()
    assert sorted((r.ticker, float(r.close)) for r in table.current().collect()) == [("AAA", 10.0), ("BBB", 20.0)]


def made_up_versions(spark, rows):
    """Bars of made-up downloads: (ticker, close, fetch_id), all of one trading day."""
    day = dt.date(2014, 1, 2)
    full = [(t, day, Decimal(c), Decimal(c), Decimal(c), Decimal(c), 100, dt.datetime(2016, 1, 1), f) for t, c, f in rows]
    return spark.createDataFrame(full, upsert_jobs.STORED_BAR_SCHEMA)


def closes(table, among=None):
    return {r.ticker: int(r.close) for r in table.current(among).select("ticker", "close").collect()}


def test_many_deliveries_are_read_from_few_folders(spark, scratch):
    table = upsert_jobs.bar_table(spark, os.path.join(scratch, "bars"))
    expected = {}
    for number in range(20):
        ticker = f"T{number % 7}"
        table.merge(made_up_versions(spark, [(ticker, number, number)]).coalesce(1))
        table.compact_if_needed(max_uncovered=6)
        expected[ticker] = number
    assert closes(table) == expected
    assert table.uncovered_batches() < 6 and table.generations() == (3, 3)
    read = {f.split("bars/")[1].rsplit("/", 2)[0] for f in table.current().inputFiles()}
    assert read and read <= {"snapshots/3", "deliveries/3"}
    assert f"{table.path}/deliveries/2" in table.superseded_folders()


def test_a_delivery_that_a_compaction_missed_is_added_again(spark, scratch, monkeypatch):
    table = upsert_jobs.bar_table(spark, os.path.join(scratch, "bars"))
    table.merge(made_up_versions(spark, [("AAA", 1, 1)]))
    add = table._add

    def slow_add(rows, delivery, generation):
        if generation == 0:
            table.compact()  # ends before this delivery is written
        add(rows, delivery, generation)

    monkeypatch.setattr(table, "_add", slow_add)
    table.merge(made_up_versions(spark, [("BBB", 2, 2)]))
    assert closes(table) == {"AAA": 1, "BBB": 2}


def test_a_compaction_that_stops_half_way_loses_nothing(spark, scratch, monkeypatch):
    table = upsert_jobs.bar_table(spark, os.path.join(scratch, "bars"))
    table.merge(made_up_versions(spark, [("AAA", 1, 1)]))
    with monkeypatch.context() as broken:
        broken.setattr(table, "_write_snapshot", lambda rows, generation: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact()
    table.merge(made_up_versions(spark, [("AAA", 3, 3), ("BBB", 2, 2)]))
    assert closes(table) == {"AAA": 3, "BBB": 2}
    assert table.compact() == 2
    assert closes(table) == {"AAA": 3, "BBB": 2}


def test_a_few_tickers_are_read_from_their_buckets_alone(spark, scratch):
    table = upsert_jobs.bar_table(spark, os.path.join(scratch, "bars"))
    table.merge(made_up_versions(spark, [(f"T{n}", n, n) for n in range(200)]))
    table.compact()
    wanted = spark.createDataFrame([("T5",), ("T6",), ("T6",), ("none",)], "ticker string")
    assert closes(table, wanted) == {"T5": 5, "T6": 6}
    plan = table.current(wanted)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan.split("PartitionFilters")[1].split("]")[0]


def test_dates_out_of_range_are_set_aside(spark, scratch):
    path = os.path.join(scratch, "bars")
    bad = delivery(spark, "AAA", "soon", 1.0, "2016-03-02", 1).unionByName(delivery(spark, "AAA", "1999-12-31", 1.0, "2016-03-02", 1))
    for _ in range(2):
        upsert_jobs.merge_price_rows(spark, path, bad)
    set_aside = upsert_jobs.price_rejects(spark, f"{path}/quarantine").current()
    assert sorted((r.trade_date, r.reason) for r in set_aside.collect()) == [("1999-12-31", "out_of_range"), ("soon", "bad_date")]


def test_refresh_equals_a_full_run_when_inputs_return(spark, mid_dir, scratch):
    data, state = os.path.join(scratch, "data"), os.path.join(scratch, "state")
    for name in ("price_rows", "release_files"):
        read_table(spark, mid_dir, name).coalesce(1).write.parquet(os.path.join(data, f"{name}.parquet"))
    tickers = sorted(r[0] for r in stages.features(spark, mid_dir).select("ticker").distinct().collect())[:2]
    lists = []
    for number, ticker in enumerate(tickers):
        path = os.path.join(scratch, f"list-{number}")
        spark.createDataFrame([(ticker, "made up", dt.datetime(2016, 1, 1))], SCHEMAS["watchlist"]).coalesce(1).write.parquet(path)
        lists.append(path)
    watchlist = os.path.join(data, "watchlist.parquet")
    for turn in (0, 1, 0, 1):
        if os.path.islink(watchlist):
            os.unlink(watchlist)
        os.symlink(lists[turn], watchlist)
        got = refresh.refresh_features(spark, data, state)
        assert [r[0] for r in got.select("ticker").distinct().collect()] == [tickers[turn]]


def test_refresh_drops_a_ticker_left_without_bars(spark, mid_dir, scratch):
    data, state = os.path.join(scratch, "data"), os.path.join(scratch, "state")
    for name in ("watchlist", "price_rows", "release_files"):
        read_table(spark, mid_dir, name).coalesce(1).write.parquet(os.path.join(data, f"{name}.parquet"))
    before = refresh.refresh_features(spark, data, state)
    ticker = before.first().ticker
    others = before.where(F.col("ticker") != ticker).count()
    # A newer download of every day of that ticker has no volume.
    newer = read_table(spark, mid_dir, "price_rows").where(F.upper(F.trim("ticker")) == ticker)
    newer = newer.withColumns({"volume": F.lit(None).cast("bigint"), "fetched_at": F.lit("2018-01-01").cast("timestamp")})
    newer.coalesce(1).write.mode("append").parquet(os.path.join(data, "price_rows.parquet"))
    after = refresh.refresh_features(spark, data, state)
    assert after.where(F.col("ticker") == ticker).count() == 0 and after.count() == others
