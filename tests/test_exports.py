"""Export formats checked against plain Python renderings of the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from beatcast.plans import export_jobs, ingest_jobs, stages
from beatcast.sources.csv_files import plain_decimal
from beatcast.sources.tables import read_table


def python_plain(x):
    """Shortest round-trip text without exponent, at least one digit after the point."""
    if x is None:
        return "None"
    text = repr(float(x))
    if "e" in text or "E" in text:
        from decimal import Decimal

        text = format(Decimal(text), "f")
    if "." not in text:
        text += ".0"
    return text


def test_plain_decimal_matches_python(spark):
    values = [0.063283587, 1.25, 0.0, -0.5, 1e-7, 123456789.0, 0.1 + 0.2, 2.675, -0.0005,
              None, 100.0, 1.5e-5, 12345.678901234]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal(F.col("x"))).collect()]
    assert got == [python_plain(v) for v in values]


def test_release_files_are_newest_first_with_none(spark, small_dir):
    lines = export_jobs.release_csv_export(spark, small_dir).toPandas()
    releases = stages.releases(spark, small_dir).toPandas()
    for ticker, group in lines.groupby("ticker"):
        group = group.sort_values("line_no")
        assert group.line.iloc[0] == (
            "ticker,date,eps,wallstreet_estimates,estimize_estimates,fiscal_year,fiscal_quarter"
        )
        rel = releases[releases.ticker == ticker].sort_values(
            ["fiscal_year", "fiscal_quarter"], ascending=False
        )
        expected = [
            ",".join([
                r.ticker, r.date.isoformat(),
                *[python_plain(None if v != v else v) for v in (r.eps, r.wallstreet_estimates, r.estimize_estimates)],
                str(r.fiscal_year), str(r.fiscal_quarter),
            ])
            for r in rel.itertuples()
        ]
        assert list(group.line.iloc[1:]) == expected


def test_training_set_append_only_on_request(spark, small_dir):
    target = export_jobs.training_set_location(spark, small_dir, "append_check")
    first = export_jobs.export_training_set(spark, small_dir, "append_check").count()
    export_jobs.export_training_set(spark, small_dir, "append_check", mode="append")
    assert spark.read.text(target).count() == 2 * first
    export_jobs.export_training_set(spark, small_dir, "append_check")
    assert spark.read.text(target).count() == first


def test_quarantine_tables_are_written(spark, small_dir):
    from beatcast.plans.workspace import table_location

    ingest_jobs.price_ingest(spark, small_dir)
    ingest_jobs.release_ingest(spark, small_dir)
    prices = spark.read.parquet(table_location(spark, small_dir, "price_ingest", "quarantine"))
    payloads = spark.read.parquet(table_location(spark, small_dir, "release_ingest", "quarantine"))
    dates = [r.trade_date for r in read_table(spark, small_dir, "price_rows").select("trade_date").collect()]
    expected_reasons = {"out_of_range"} if any(d < "2000" for d in dates) else set()
    assert prices.count() == sum(d < "2000" or d >= "2015" for d in dates)
    assert set(r.reason for r in prices.select("reason").distinct().collect()) == expected_reasons
    files = read_table(spark, small_dir, "release_files")
    bad = files.where("http_status != 200 OR payload NOT LIKE '[%]'")
    assert {r.file_path for r in payloads.collect()} == {r.file_path for r in bad.collect()}


def test_quote_files_stay_in_date_order_at_larger_sizes(spark, data_root):
    lines = export_jobs.quote_export(spark, os.path.join(data_root, "sf0.1")).toPandas()
    for ticker, group in lines.groupby("ticker"):
        group = group.sort_values("line_no")
        assert list(group.line_no) == list(range(1, len(group) + 1))
        assert group.line.iloc[0].startswith("ticker,date,")
        dates = [line.split(",")[1] for line in group.line.iloc[1:]]
        assert dates == sorted(dates), ticker


def test_releases_without_a_fiscal_quarter_are_set_aside(spark, scratch):
    from beatcast.plans import report_jobs
    from beatcast.plans.workspace import table_location

    # A made-up download with a fifth quarter.
    quarters = [(2010, 1), (2010, 3), (2010, 5)]
    objects = ",".join(
        f'{{"fiscal_year": {y}, "fiscal_quarter": {q}, "release_date": "{y}-0{q}-20T00:00:00Z", "eps": 1.0}}' for y, q in quarters
    )
    rows = spark.createDataFrame([("landing/releases/f/ABC.json", 200, f"[{objects}]")], "file_path string, http_status int, payload string")
    rows.withColumn("fetched_at", F.current_timestamp()).write.parquet(f"{scratch}/release_files.parquet")
    gaps = report_jobs.release_gap_report(spark, scratch).collect()
    assert [(r.ticker, r.fiscal_year, r.fiscal_quarter) for r in gaps] == [("ABC", 2010, 2)]
    aside = spark.read.parquet(table_location(spark, scratch, "release_gap_report", "set_aside")).collect()
    assert [(r.ticker, r.fiscal_quarter, r.reason) for r in aside] == [("ABC", 5, "fiscal_quarter")]


def test_release_versions(spark, scratch, mid_dir):
    from beatcast.plans import report_jobs

    # Made-up downloads of one quarter: first values, the same again, a revision, and back.
    downloads = [(1, "a", 1.0), (2, "b", 1.0), (3, "d", 1.5), (3, "c", 9.9), (4, "e", None), (5, "f", 1.0)]
    body = '[{"fiscal_year": 2010, "fiscal_quarter": 2, "release_date": "2010-05-01T00:00:00Z", "eps": %s}]'
    rows = [(f"landing/{name}/ABC.json", day, 200, body % ("null" if eps is None else eps)) for day, name, eps in downloads]
    rows += [("landing/g/ABC.json", 6, 429, "{}"), ("landing/h/ABC.json", 7, 200, "[]")]
    files = spark.createDataFrame(rows, "file_path string, day int, http_status int, payload string")
    files.selectExpr("file_path", "timestamp_seconds(day * 86400) AS fetched_at", "http_status", "payload").write.parquet(f"{scratch}/release_files.parquet")
    got = report_jobs.release_revision_history(spark, scratch).orderBy("version").selectExpr("version", "day(valid_from)", "day(valid_to)", "eps")
    assert [tuple(r) for r in got.collect()] == [(1, 2, 4, 1.0), (2, 4, 5, 1.5), (3, 5, 6, None), (4, 6, None, 1.0)]
    history = report_jobs.release_revision_history(spark, mid_dir)
    current = stages.releases(spark, mid_dir)
    newest = history.where("valid_to IS NULL").select(*current.columns)
    assert newest.exceptAll(current).isEmpty() and current.exceptAll(newest).isEmpty()
