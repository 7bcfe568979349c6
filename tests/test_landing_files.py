"""Download files converted back into tables give the same features as the tables."""

from __future__ import annotations

import os

from beatcast.plans import stages
from beatcast.sources.landing_files import write_landed_tables
from beatcast.sources.tables import read_table
from compare import mismatches


def _touch(path, ts):
    stamp = ts.timestamp()
    os.utime(path, (stamp, stamp))


def write_download_files(spark, data_dir, root):
    prices = read_table(spark, data_dir, "price_rows").toPandas()
    for fetch_id, group in prices.groupby("fetch_id"):
        ticker = group.ticker.iloc[0].strip().upper()
        folder = os.path.join(root, "prices", f"fetch-{fetch_id}")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"{ticker}.csv")
        out = group.rename(columns={
            "trade_date": "Date", "open": "Open", "high": "High", "low": "Low",
            "close": "Close", "volume": "Volume", "adj_close": "Adj Close",
        })[["Date", "Open", "High", "Low", "Close", "Volume", "Adj Close"]]
        out["Volume"] = out["Volume"].astype("Int64")
        out.to_csv(path, index=False)
        _touch(path, group.fetched_at.iloc[0])
    files = read_table(spark, data_dir, "release_files").toPandas()
    for row in files[files.http_status == 200].itertuples():
        path = os.path.join(root, "releases", *row.file_path.split("/")[-2:])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(row.payload)
        _touch(path, row.fetched_at)


def test_download_files_round_trip(spark, small_dir, scratch):
    root = os.path.join(scratch, "downloads")
    write_download_files(spark, small_dir, root)
    out = os.path.join(scratch, "tables")
    write_landed_tables(spark, out, prices=os.path.join(root, "prices"), releases=os.path.join(root, "releases"))
    assert mismatches(stages.bars(spark, out), stages.bars(spark, small_dir).toPandas(), ["ticker", "date"]) == []
    expected = stages.releases(spark, small_dir).toPandas()
    got = stages.releases(spark, out)
    assert mismatches(got, expected, ["ticker", "fiscal_year", "fiscal_quarter"]) == []
    assert mismatches(stages.features(spark, out), stages.features(spark, small_dir).toPandas(),
                      ["ticker", "yr", "qtr"]) == []


def test_text_files_become_lines_and_symbols(spark, scratch):
    folder = os.path.join(scratch, "archive")
    os.makedirs(folder)
    # Made-up archive lines, including a header, a blank line and CR line ends.
    with open(os.path.join(folder, "combined.csv"), "w", newline="") as fh:
        fh.write("yr,qtr,up_day,p_over_20,p_over_10_ema,p_mom_1,v_mom_1,target\r\n2010,1,1,0,0,1,0,1\r\n\r\n2011,2,0,0,1,1,1,0 \r\n")
    symbols = os.path.join(scratch, "symbols")
    os.makedirs(symbols)
    with open(os.path.join(symbols, "tech.csv"), "w", newline="") as fh:
        fh.write("AAA\rbbb \rCCC,extra\r")
    out = os.path.join(scratch, "tables")
    write_landed_tables(spark, out, training=folder, symbols=symbols)
    lines = {(r.line_no, r.line) for r in read_table(spark, out, "training_lines").collect()}
    assert lines == {
        (1, "yr,qtr,up_day,p_over_20,p_over_10_ema,p_mom_1,v_mom_1,target"),
        (2, "2010,1,1,0,0,1,0,1"), (3, ""), (4, "2011,2,0,0,1,1,1,0 "),
    }
    examples = stages.examples(spark, out).collect()
    assert sorted((r.yr, r.target) for r in examples) == [(2010, 1), (2011, 0)]
    watch = {(r.symbol, r.screen) for r in read_table(spark, out, "watchlist").collect()}
    assert watch == {("AAA", "tech"), ("bbb ", "tech"), ("CCC", "tech")}
