"""Quarterly features (and beat predictions) kept current while downloads land.

One streaming query reads prices and release payloads together (a union of the two file
streams), so each micro-batch is handled on its own and refreshes never race. Per
micro-batch:

1. the price rows and payloads are merged into the bar and release merge tables;
2. for just the tickers they touch, the current bars and releases are resolved, labelled,
   joined as-of and aggregated into feature rows, which replace the tickers' earlier ones
   (and are optionally scored by a model loaded once, before the query).

A late bar or release changes its own quarter and, through the moving windows, later
quarters of the same ticker; recomputing the whole ticker covers both. Quarters that no
longer exist disappear, even when a ticker ends up with none.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.operators.asof import attach_next_release
from beatcast.operators.features import quarterly_features
from beatcast.operators.merge_tables import MergeTable
from beatcast.operators.models import predict
from beatcast.operators.prices import BAR_COLUMNS, normalize_symbol
from beatcast.operators.releases import RELEASE_COLUMNS, label_releases, release_file_status
from beatcast.plans.upsert_jobs import bar_table, merge_price_rows, merge_release_files, release_table
from beatcast.sources.tables import PRICE_ROWS, RELEASE_FILES
from beatcast.streaming.ingest import landed_stream, run_available

FEATURE_QUARTER = (
    "yr: int, qtr: int, up_day: int, p_over_20: int, p_over_10_ema: int, p_mom_1: int, v_mom_1: int, target: int"
)
PREDICTION_QUARTER = "yr: int, qtr: int, target: int, prediction: double"


def landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and release payloads as one stream of ``(kind, price, release)`` rows."""
    prices = landed_stream(spark, data_dir, PRICE_ROWS)
    releases = landed_stream(spark, data_dir, RELEASE_FILES)
    price_type = F.struct(*prices.columns)
    release_type = F.struct(*releases.columns)
    p = prices.select(
        F.lit("price").alias("kind"), price_type.alias("price"),
        F.lit(None).cast(releases.select(release_type.alias("r")).schema["r"].dataType).alias("release"),
    )
    r = releases.select(
        F.lit("release").alias("kind"),
        F.lit(None).cast(prices.select(price_type.alias("p")).schema["p"].dataType).alias("price"),
        release_type.alias("release"),
    )
    return p.unionByName(r)


class FeatureState:
    """The tables of a feature stream under ``root``.

    Features and predictions are kept as one row per ticker that holds all its quarters, so
    the newest refresh of a ticker replaces them together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bars = bar_table(spark, f"{self.root}/bars")
        self.releases = release_table(spark, f"{self.root}/releases")
        self.features = quarters_table(spark, f"{self.root}/features", FEATURE_QUARTER)
        self.predictions = quarters_table(spark, f"{self.root}/predictions", PREDICTION_QUARTER)


def quarters_table(spark: SparkSession, path: str, quarter: str) -> MergeTable:
    """One row per ticker: its quarters as of the newest micro-batch that touched it."""
    schema = f"ticker string, epoch bigint, quarters array<struct<{quarter}>>"
    return MergeTable(spark, path, ["ticker"], [F.col("epoch").desc()], schema)


def quarter_rows(table: MergeTable, among: DataFrame | None = None) -> DataFrame:
    """One row per ticker and quarter of the current table, or of the tickers in ``among``."""
    return table.current(among).select("ticker", F.inline("quarters"))


def merge_quarters(table: MergeTable, rows: DataFrame, touched: DataFrame, epoch_id: int) -> None:
    """Replace the quarters of all touched tickers, also of those left without any."""
    quarters = rows.groupBy("ticker").agg(
        F.collect_list(F.struct(*[c for c in rows.columns if c != "ticker"])).alias("quarters")
    )
    table.merge(touched.join(quarters, "ticker", "left").select(
        "ticker", F.lit(epoch_id).cast("bigint").alias("epoch"), F.coalesce("quarters", F.array()).alias("quarters")
    ))
    table.compact_if_needed()


def refresh_batch(state: FeatureState, batch: DataFrame, epoch_id: int,
                  model: PipelineModel | None = None) -> None:
    """Merge one micro-batch and recompute the features of the tickers it touches."""
    spark = state.spark
    batch = batch.persist()
    prices = batch.where(F.col("kind") == "price").select("price.*")
    files = batch.where(F.col("kind") == "release").select("release.*")
    merge_price_rows(spark, state.bars.path, prices).compact_if_needed()
    merge_release_files(spark, state.releases.path, files).compact_if_needed()
    touched = (
        prices.select("ticker").distinct().select(normalize_symbol("ticker").alias("ticker"))
        .unionByName(release_file_status(files).select("ticker"))
        .distinct()
    ).persist()
    bars = state.bars.current(touched).select(*BAR_COLUMNS)
    releases = state.releases.current(touched).select(*RELEASE_COLUMNS)
    features = quarterly_features(attach_next_release(bars, label_releases(releases)))
    merge_quarters(state.features, features, touched, epoch_id)
    if model is not None:
        scored = predict(model, quarter_rows(state.features, touched))
        merge_quarters(state.predictions, scored.select("ticker", "yr", "qtr", "target", "prediction"), touched, epoch_id)
    touched.unpersist()
    batch.unpersist()


def run_feature_stream(spark: SparkSession, data_dir: str, root: str, checkpoint: str,
                       model: PipelineModel | None = None) -> FeatureState:
    """Process everything landed so far and leave the feature tables current."""
    state = FeatureState(spark, root)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        refresh_batch(state, batch, epoch_id, model)

    run_available(landing_stream(spark, data_dir), handle, checkpoint, "feature_refresh")
    return state
