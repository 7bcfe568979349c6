"""The feature plan keeps to three shuffles and stays inside the JVM."""

from __future__ import annotations

import re

from beatcast.operators.features import quarterly_features
from beatcast.plans import stages
from beatcast.plans.upsert_jobs import price_versions
from beatcast.sources.tables import PRICE_ROWS, read_table


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_plan_has_three_exchanges(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(quarterly_features(stages.labelled_bars(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line.strip() for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 3, exchanges
    # One exchange on the ticker alone serves the as-of scan, every indicator window and
    # the quarterly aggregation.
    keys = [re.findall(r"(\w+)#\d+", e.split("hashpartitioning(")[1].split(")")[0]) for e in exchanges]
    assert sum(k == ["ticker"] for k in keys) == 1, keys
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_price_scan_reads_only_needed_columns(spark, small_dir):
    bars = stages.bars(spark, small_dir).select("ticker", "date", "close")
    plan = physical_plan(bars)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "fetched_at" in scan and "adj_close" in scan
    assert "open" not in scan.split("ReadSchema")[1]


def test_stored_versions_compare_each_row_once(spark, small_dir):
    plan = physical_plan(price_versions(read_table(spark, small_dir, PRICE_ROWS)))
    assert "max_by(" not in plan and "max(struct(" in plan
