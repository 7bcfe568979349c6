"""The whole feature job for watch-listed tickers, restartable and incremental.

``refresh_features`` runs price ingest, release ingest and labelling, the as-of join
and the feature aggregation for the tickers on the watch list, writing every stage as a
table under a state folder, split into a fixed number of buckets of tickers:

    <state>/bars, <state>/labelled_releases, <state>/labelled_bars, <state>/features,
    <state>/quarantine/prices, <state>/quarantine/payloads

Landed rows are kept in two merge tables (``<state>/price_store``, ``<state>/release_store``)
with their download keys, so an incremental run reads only the newly landed files, merges
them (the newest download of a key wins) and resolves just the buckets of touched tickers.

Progress is recorded with small marker tables, all written through Spark so any shared
file system works:

* ``manifest``: the input files (path, size, modification time) the tables reflect, and
  the run that brought the tables there;
* ``runs/<run>/<stage>``: a stage finished in that run. A run is named after the run
  before it and its own input files, so inputs that return to an earlier state start a
  new run, while a restart after a stop continues the old one.

A run first compares the listing of the input files with the manifest. If they are equal,
nothing is done (an idempotent re-run). Otherwise it merges the new files, works out which
buckets of tickers they touch, rebuilds every stage for just those and replaces only their
partitions (dynamic partition overwrite), so all other rows stay as they were. A touched
bucket also gets one row without values, which readers skip, so that its old rows go even
where it has no new ones. A stage whose marker exists for the current run is skipped, so a run
stopped at any point resumes where it stopped. When files were removed or rewritten rather
than added, or there is no manifest yet, all tickers are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from beatcast.operators.asof import attach_next_release
from beatcast.functions.partitions import spread
from beatcast.operators.features import quarterly_features
from beatcast.operators.merge_tables import BATCH, BUCKET, bucket_of, buckets_of, by_bucket
from beatcast.operators.prices import BAR_COLUMNS, date_rejects, with_bar_keys
from beatcast.operators.releases import (
    RELEASE_COLUMNS,
    label_releases,
    rejected_release_files,
    release_file_status,
)
from beatcast.plans.upsert_jobs import bar_table, price_versions, release_table, release_versions
from beatcast.plans.workspace import table_location
from beatcast.sources.tables import PRICE_ROWS, RELEASE_FILES, SCHEMAS, WATCHLIST, table_path
from beatcast.sources.watchlist import watched_tickers

INPUTS = (WATCHLIST, PRICE_ROWS, RELEASE_FILES)
FILE_COLUMNS = ("path", "length", "modificationTime")
FILE_SCHEMA = "path string, length bigint, modificationTime timestamp, run string"


def list_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, size and modification time of every input file (file contents are not read)."""
    parts = []
    for name in INPUTS:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.parquet")
            .load(table_path(data_dir, name))
            .select(*FILE_COLUMNS)
        )
        parts.append(listing)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _run_name(previous_run: str, files: DataFrame) -> str:
    """Names a run after the one before it and its input files, in any order."""
    file = F.xxhash64(F.lit(previous_run), *FILE_COLUMNS)
    return files.agg(F.lower(F.hex(F.bit_xor(file)))).first()[0]


def _marker_exists(spark: SparkSession, path: str) -> bool:
    return _read_or_none(spark, path, "done string") is not None


def _write_marker(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([("done",)], "done string").write.mode("overwrite").parquet(path)


def _write_buckets(df: DataFrame, path: str, buckets: list[int] | None) -> None:
    """Replace the rows of the given buckets of tickers, or the whole table if None are given."""
    rows = by_bucket(df, "ticker")
    if buckets is not None:
        emptied = df.sparkSession.createDataFrame([(b,) for b in buckets], f"{BUCKET} int")
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    writer = rows.write.mode("overwrite").partitionBy(BUCKET)
    writer.option("partitionOverwriteMode", "static" if buckets is None else "dynamic").parquet(path)


def _write_run(df: DataFrame, path: str, run: str, full: bool) -> None:
    """Write this run's rows as their own partition; a full rebuild replaces all runs."""
    writer = df.withColumn(BATCH, F.lit(run)).write.mode("overwrite").partitionBy(BATCH)
    writer.option("partitionOverwriteMode", "static" if full else "dynamic").parquet(path)


STAGE_SCHEMAS = {
    "bars": (
        "date date, open decimal(18,2), high decimal(18,2), low decimal(18,2), "
        "close decimal(18,2), volume bigint, ticker string"
    ),
    "labelled_releases": (
        "date date, eps double, wallstreet_estimates double, estimize_estimates double, "
        "fiscal_year int, fiscal_quarter int, beat int, ticker string"
    ),
    "labelled_bars": (
        "date date, open decimal(18,2), high decimal(18,2), low decimal(18,2), "
        "close decimal(18,2), volume bigint, fiscal_year int, fiscal_quarter int, beat int, "
        "ticker string"
    ),
    "features": (
        "yr int, qtr int, up_day int, p_over_20 int, p_over_10_ema int, p_mom_1 int, "
        "v_mom_1 int, target int, ticker string"
    ),
}
FEATURE_COLUMNS = (
    "ticker", "yr", "qtr", "up_day", "p_over_20", "p_over_10_ema", "p_mom_1", "v_mom_1", "target",
)


def _read_stage(spark: SparkSession, state_dir: str, name: str, buckets: list[int] | None = None) -> DataFrame:
    rows = spark.read.schema(f"{STAGE_SCHEMAS[name]}, {BUCKET} int").parquet(f"{state_dir}/{name}")
    if buckets is not None:
        rows = rows.where(F.col(BUCKET).isin(buckets))
    return rows.where(F.col("ticker").isNotNull()).drop(BUCKET)


def _added_files(files: DataFrame, manifest: DataFrame | None) -> list[str] | None:
    """Paths of the files that landed since the manifest; None if everything must be rebuilt."""
    if manifest is None or not manifest.join(files, list(FILE_COLUMNS), "left_anti").isEmpty():
        return None
    added = [r[0] for r in files.join(manifest, "path", "left_anti").select("path").collect()]
    return None if any(f"/{WATCHLIST}.parquet" in p for p in added) else added


def refresh_features(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Bring the feature tables under ``state_dir`` up to date with ``data_dir``."""
    files = list_input_files(spark, data_dir)
    manifest_path = f"{state_dir}/manifest"
    manifest = _read_or_none(spark, manifest_path, FILE_SCHEMA)
    features_done = _read_or_none(spark, f"{state_dir}/features", STAGE_SCHEMAS["features"]) is not None
    added = _added_files(files, manifest) if features_done else None
    if added == []:
        return _read_stage(spark, state_dir, "features").select(*FEATURE_COLUMNS)

    full = added is None
    last_run = manifest.first() if manifest is not None else None
    run = _run_name(last_run["run"] if last_run else "", files)
    run_dir = f"{state_dir}/runs/{run}"
    new_prices, new_files = (
        _read_paths(spark, name, [table_path(data_dir, name)] if full else [p for p in added if f"/{name}.parquet" in p])
        for name in (PRICE_ROWS, RELEASE_FILES)
    )
    watched = watched_tickers(spark.read.schema(SCHEMAS[WATCHLIST]).parquet(table_path(data_dir, WATCHLIST)))
    price_store = bar_table(spark, f"{state_dir}/price_store")
    release_store = release_table(spark, f"{state_dir}/release_store")
    scope_path = f"{run_dir}/scope"

    def merge_new() -> None:
        write = (lambda table, rows: table.replace(rows)) if full else (lambda table, rows: table.merge(rows))
        write(price_store, price_versions(new_prices))
        write(release_store, release_versions(new_files))
        price_store.compact_if_needed()
        release_store.compact_if_needed()
        rejects = date_rejects(new_prices)
        keyed = with_bar_keys(rejects).select(
            *[F.col(c) for c in rejects.columns if c != "ticker"],
            F.col("ticker").alias("raw_ticker"), F.col("bar_ticker").alias("ticker"),
        )
        _write_run(keyed.join(watched, "ticker", "left_semi"), f"{state_dir}/quarantine/prices", run, full)
        rejected = rejected_release_files(new_files)
        _write_run(rejected.join(watched, "ticker", "left_semi"), f"{state_dir}/quarantine/payloads", run, full)
        scope = watched
        if not full:
            touched = watched.join(_touched_tickers(new_prices, new_files), "ticker", "left_semi")
            scope = watched.where(bucket_of("ticker").isin(buckets_of(touched, "ticker")))
        scope.write.mode("overwrite").parquet(scope_path)

    def in_scope() -> tuple[DataFrame, list[int] | None]:
        """The tickers to rebuild and their buckets (None: all)."""
        scope = spark.read.schema("ticker string").parquet(scope_path)
        return scope, None if full else buckets_of(scope, "ticker")

    def build_bars() -> None:
        scope, buckets = in_scope()
        bars = price_store.current(scope).select(*BAR_COLUMNS)
        _write_buckets(bars, f"{state_dir}/bars", buckets)
        releases = release_store.current(scope).select(*RELEASE_COLUMNS)
        _write_buckets(label_releases(releases), f"{state_dir}/labelled_releases", buckets)

    def build_labelled_bars() -> None:
        _, buckets = in_scope()
        bars = _read_stage(spark, state_dir, "bars", buckets)
        labelled = _read_stage(spark, state_dir, "labelled_releases", buckets)
        _write_buckets(attach_next_release(bars, labelled), f"{state_dir}/labelled_bars", buckets)

    def build_features() -> None:
        _, buckets = in_scope()
        labelled_bars = _read_stage(spark, state_dir, "labelled_bars", buckets)
        _write_buckets(quarterly_features(spread(labelled_bars, "ticker")), f"{state_dir}/features", buckets)

    for name, build in (
        ("merge", merge_new),
        ("bars", build_bars),
        ("labelled_bars", build_labelled_bars),
        ("features", build_features),
    ):
        marker = f"{run_dir}/{name}"
        if not _marker_exists(spark, marker):
            build()
            _write_marker(spark, marker)
    files.withColumn("run", F.lit(run)).write.mode("overwrite").parquet(manifest_path)
    return _read_stage(spark, state_dir, "features").select(*FEATURE_COLUMNS)


def _read_paths(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def _touched_tickers(new_prices: DataFrame, new_files: DataFrame) -> DataFrame:
    """Tickers named by newly landed price rows and release files."""
    return (
        with_bar_keys(new_prices).select(F.col("bar_ticker").alias("ticker"))
        .unionByName(release_file_status(new_files).select("ticker"))
        .distinct()
    )


def earnings_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of watch-listed tickers, kept up to date in the session's work folder."""
    return refresh_features(spark, data_dir, table_location(spark, data_dir, "earnings_feature_refresh", "state"))
