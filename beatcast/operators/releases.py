"""Earnings releases: parse landed JSON payloads, keep the latest download, label beats.

A release file holds the response of one download for one ticker: a JSON array of
release objects. Error responses (HTTP status other than 200) and bodies that are not a
JSON array (error objects, truncated text) give no releases and are quarantined with a
reason. Each array element becomes one release; the same fiscal quarter delivered by
several files is taken from the latest download (later ``fetched_at``, then the greater
``file_path``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatcast import settings
from beatcast.functions.columns import file_stem, parse_ymd

RELEASE_COLUMNS = (
    "ticker", "date", "eps", "wallstreet_estimates", "estimize_estimates",
    "fiscal_year", "fiscal_quarter",
)
LABELLED_COLUMNS = RELEASE_COLUMNS + ("beat",)
ESTIMATE_COLUMNS = ("eps", "wallstreet_estimates", "estimize_estimates")

# Fields of one release object that the jobs use; other fields are ignored.
RELEASE_OBJECT = (
    "release_date string, eps double, wallstreet_eps_estimate double, "
    "consensus_eps_estimate double, fiscal_year int, fiscal_quarter int"
)


def release_file_status(release_files: DataFrame) -> DataFrame:
    """Add ``ticker`` (file stem, upper case) and ``reject_reason`` (null when usable)."""
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.json_array_length("payload").isNull(), F.lit("not_json_array"))
    )
    return release_files.withColumn("ticker", F.upper(file_stem("file_path"))).withColumn(
        "reject_reason", reason
    )


def rejected_release_files(release_files: DataFrame) -> DataFrame:
    """Quarantined release files with their reason."""
    return release_file_status(release_files).where(F.col("reject_reason").isNotNull()).select(
        "file_path", "ticker", "fetched_at", "http_status", F.col("reject_reason").alias("reason")
    )


def release_elements(release_files: DataFrame) -> DataFrame:
    """Every usable release element of every accepted file, with its file's download keys.

    Elements are parsed one by one, so one that is not a release costs only itself.
    """
    accepted = release_file_status(release_files).where(F.col("reject_reason").isNull())
    parsed = accepted.select(
        "ticker", "file_path", "fetched_at",
        F.posexplode(F.from_json("payload", "array<string>")).alias("pos", "element"),
    ).withColumn("r", F.from_json("element", RELEASE_OBJECT))
    return parsed.where(
        F.col("r").isNotNull()
        & F.col("r.release_date").isNotNull()
        & F.col("r.fiscal_year").isNotNull()
        & F.col("r.fiscal_quarter").isNotNull()
    ).select(
        "ticker",
        parse_ymd(F.substring_index(F.col("r.release_date"), "T", 1)).alias("date"),
        F.col("r.eps").alias("eps"),
        F.col("r.wallstreet_eps_estimate").alias("wallstreet_estimates"),
        F.col("r.consensus_eps_estimate").alias("estimize_estimates"),
        F.col("r.fiscal_year").alias("fiscal_year"),
        F.col("r.fiscal_quarter").alias("fiscal_quarter"),
        "file_path", "fetched_at", "pos",
    )


def newest_download_order():
    return [F.col("fetched_at").desc(), F.col("file_path").desc(), F.col("pos").asc()]


def ingest_releases(release_files: DataFrame, keep_download: bool = False) -> DataFrame:
    """One typed release per ``(ticker, fiscal_year, fiscal_quarter)``, latest download first."""
    elements = release_elements(release_files)
    w = Window.partitionBy("ticker", "fiscal_year", "fiscal_quarter").orderBy(*newest_download_order())
    latest = elements.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    extra = ["fetched_at", "file_path"] if keep_download else []
    return latest.select(*RELEASE_COLUMNS, *extra)


def release_versions(release_files: DataFrame) -> DataFrame:
    """Every version of each release and the time it was valid, from all downloads.

    Downloads are taken in order; one that repeats the values before it starts no version,
    and values that return to an earlier state do. ``valid_to`` is null for the newest.
    """
    period = ("ticker", "fiscal_year", "fiscal_quarter")
    values = F.struct("date", *ESTIMATE_COLUMNS)
    # Of files fetched at the same time the last by name counts, and in it the first mention.
    states = release_elements(release_files).groupBy(*period, "fetched_at").agg(
        F.max(F.struct("file_path", (-F.col("pos")).alias("order"), values.alias("state")))["state"].alias("state")
    )
    in_order = Window.partitionBy(*period).orderBy("fetched_at")
    first = F.row_number().over(in_order) == 1
    changed = states.withColumn("changed", first | ~F.col("state").eqNullSafe(F.lag("state").over(in_order)))
    return changed.where("changed").select(
        *period,
        F.row_number().over(in_order).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"),
        "state.*",
    )


def label_releases(
    releases: DataFrame,
    excluded_years: Iterable[int] = settings.EXCLUDED_FISCAL_YEARS,
    fill_missing: bool = True,
) -> DataFrame:
    """Fill missing estimates with 0, drop excluded fiscal years and label the beat.

    ``beat`` is 1 when eps is strictly above the Wall Street estimate; a tie is 0 and the
    crowd estimate plays no part. Because the fill comes first, a missing estimate makes
    any profit a beat.
    """
    out = releases
    if fill_missing:
        out = out.na.fill(0.0, list(ESTIMATE_COLUMNS))
    years = list(excluded_years)
    if years:
        out = out.where(~F.col("fiscal_year").isin(years))
    beat = F.when(F.col("eps") > F.col("wallstreet_estimates"), 1).otherwise(0)
    return out.withColumn("beat", beat.cast("int"))
