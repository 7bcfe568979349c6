"""Import of older labelled release CSV files kept as whole-file text.

Files come in two layouts, told apart by the header: ``date,ticker,date,...`` (LF line
ends, ISO dates) and ``date,date,ticker,...`` (CR line ends, ``M/d/yy`` dates, two-digit
years meaning 20yy). In both, field 1 is the release date and the last six fields are
``eps, wallstreet_estimates, estimize_estimates, fiscal_year, fiscal_quarter, beat``;
the text ``None`` is null. The ticker comes from the file name, the part before
``_estimize``. Only ``*_estimize.csv`` files count, so backup copies are ignored.

Each file is split into lines inside its own row, so the import is a narrow
transformation: no shuffle, one task per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatcast.functions.columns import parse_short_us_date, parse_ymd, strip_text

FIELDS_PER_LINE = 9
LEGACY_COLUMNS = (
    "ticker", "date", "eps", "wallstreet_estimates", "estimize_estimates",
    "fiscal_year", "fiscal_quarter", "beat",
)


def legacy_lines(legacy_files: DataFrame) -> DataFrame:
    """Data lines of the current (non-backup) files with ticker, layout and fields."""
    files = legacy_files.where(F.col("file_name").endswith("_estimize.csv"))
    lines = F.filter(
        F.split(F.col("content"), "\r\n|\r|\n"), lambda s: F.length(strip_text(s)) > 0
    )
    base = F.element_at(F.split(F.col("file_name"), "/"), -1)
    staged = files.select(
        "file_name",
        F.upper(F.regexp_replace(base, "_estimize\\.csv$", "")).alias("ticker"),
        lines.alias("__lines"),
    )
    exploded = staged.select(
        "file_name", "ticker",
        F.element_at("__lines", 1).alias("header"),
        F.posexplode(F.slice("__lines", 2, 1 << 30)).alias("pos", "line"),
    )
    return exploded.select(
        "file_name", "ticker",
        (F.col("pos") + 2).alias("line_no"),
        F.when(F.col("header").startswith("date,date,"), "short").otherwise("iso").alias("layout"),
        "line",
        F.split(F.col("line"), ",").alias("fields"),
    )


def _tail(i: int):
    """The i-th of the last six fields (1-based)."""
    return F.element_at("fields", FIELDS_PER_LINE - 6 + i)


def _num(field, cast: str):
    f = strip_text(field)
    return F.when(f == "None", F.lit(None)).otherwise(f.try_cast(cast))


def import_legacy_releases(legacy_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled releases, rejected lines). Lines must have exactly nine fields."""
    lines = legacy_lines(legacy_files)
    good = lines.where(F.size("fields") == FIELDS_PER_LINE)
    rejected = lines.where(F.size("fields") != FIELDS_PER_LINE).select(
        "file_name", "line_no", "line", F.lit("field_count").alias("reason")
    )
    date_text = strip_text(F.element_at("fields", 1))
    date = F.when(F.col("layout") == "short", parse_short_us_date(date_text)).otherwise(
        F.coalesce(parse_ymd(date_text), parse_short_us_date(date_text))
    )
    releases = good.select(
        "ticker",
        date.alias("date"),
        _num(_tail(1), "double").alias("eps"),
        _num(_tail(2), "double").alias("wallstreet_estimates"),
        _num(_tail(3), "double").alias("estimize_estimates"),
        _num(_tail(4), "int").alias("fiscal_year"),
        _num(_tail(5), "int").alias("fiscal_quarter"),
        _num(_tail(6), "int").alias("beat"),
    )
    return releases, rejected
