"""CSV exchange files: per-ticker exports, the quote file reader and the training set.

Per-ticker exports are written as one text file per ticker, in a folder named after the
ticker (``<path>/ticker=<T>/part-*.txt``), header first and data lines in their defined
order. The lines are rendered with column expressions; each ticker's lines are then
gathered into one text value in line-number order (an explicit order that no later sort
of the writer can disturb) and written as that ticker's file. A ticker's file is bounded
by its bars, i.e. by the trading days in the data span, not by the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUOTE_HEADER = "ticker,date,time,open,high,low,close,volume"
QUOTE_SCHEMA = (
    "ticker string, date date, time string, open decimal(18,2), high decimal(18,2), "
    "low decimal(18,2), close decimal(18,2), volume bigint"
)
RELEASE_SCHEMA = (
    "ticker string, date date, eps double, wallstreet_estimates double, estimize_estimates double, "
    "fiscal_year int, fiscal_quarter int"
)
LABELLED_BAR_SCHEMA = (
    "date date, ticker string, open decimal(18,2), high decimal(18,2), low decimal(18,2), "
    "close decimal(18,2), volume bigint, fiscal_year int, fiscal_quarter int, beat int"
)
RELEASE_HEADER = "ticker,date,eps,wallstreet_estimates,estimize_estimates,fiscal_year,fiscal_quarter"
FEATURE_HEADER = "yr,qtr,up_day,p_over_20,p_over_10_ema,p_mom_1,v_mom_1,target"
LABELLED_BAR_HEADER = "date,ticker,open,high,low,close,volume,fiscal_year,fiscal_quarter,beat"


def text_or_empty(c: Column) -> Column:
    """Column as text; null becomes the empty field."""
    return F.coalesce(c.cast("string"), F.lit(""))


def plain_decimal(c: Column, null_text: str = "None") -> Column:
    """Shortest round-trip decimal text of a double, never in scientific notation.

    Spark's double-to-decimal cast keeps the shortest digits that read back to the same
    double; trailing zeros are then removed, keeping one digit after the point.
    """
    small = c.cast("decimal(38,30)").cast("string")
    large = c.cast("decimal(38,18)").cast("string")
    digits = F.when(F.abs(c) < 1, small).otherwise(large)
    text = F.regexp_replace(F.regexp_replace(digits, "0+$", ""), r"\.$", ".0")
    return F.when(c.isNull(), F.lit(null_text)).otherwise(text)


def csv_line(*fields: Column) -> Column:
    return F.concat_ws(",", *fields)


def write_ticker_files(lines: DataFrame, header: str, path: str, mode: str = "overwrite") -> None:
    """Write ``(ticker, line_no, line)`` rows as one text file per ticker: header, then lines in order."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"])
    files = lines.groupBy("ticker").agg(
        F.array_join(F.concat(F.array(F.lit(header)), ordered), "\n").alias("content")
    )
    files.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("ticker").text(path)


def read_ticker_files(spark: SparkSession, path: str) -> DataFrame:
    """Read per-ticker text files back as ``(ticker, line_no, line)``, line ends removed."""
    files = spark.read.schema("value string, ticker string").text(path, wholetext=True)
    lines = files.select(
        "ticker", F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line")
    )
    return lines.select("ticker", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def numbered(order: Sequence[Column]) -> Column:
    """Line number within the ticker's file; the header is line 1."""
    return F.row_number().over(Window.partitionBy("ticker").orderBy(*order)) + 1


def quote_lines(bars: DataFrame) -> DataFrame:
    """Quote file lines: one per bar in ascending date."""
    return bars.select(
        "ticker",
        numbered([F.col("date")]).alias("line_no"),
        csv_line(
            F.col("ticker"), F.date_format("date", "yyyy-MM-dd"), F.lit("00:00:00"),
            *[text_or_empty(F.col(c)) for c in ("open", "high", "low", "close", "volume")],
        ).alias("line"),
    )


def read_typed_files(spark: SparkSession, path: str, schema: str, null_text: str = "") -> DataFrame:
    """Typed rows of all per-ticker CSV files under ``path``, their header lines skipped."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", null_text)
        .option("recursiveFileLookup", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed bars from quote files: time dropped, empty fields null."""
    return read_typed_files(spark, path, QUOTE_SCHEMA).drop("time")


def read_release_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed releases from release files; the text None is null."""
    return read_typed_files(spark, path, RELEASE_SCHEMA, null_text="None")


def read_labelled_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed labelled bars from labelled bar files."""
    return read_typed_files(spark, path, LABELLED_BAR_SCHEMA)


def release_lines(releases: DataFrame) -> DataFrame:
    """Release file lines: newest fiscal period first."""
    order = [F.col("fiscal_year").desc(), F.col("fiscal_quarter").desc()]
    return releases.select(
        "ticker",
        numbered(order).alias("line_no"),
        csv_line(
            F.col("ticker"), F.date_format("date", "yyyy-MM-dd"),
            plain_decimal(F.col("eps")), plain_decimal(F.col("wallstreet_estimates")),
            plain_decimal(F.col("estimize_estimates")),
            F.col("fiscal_year").cast("string"), F.col("fiscal_quarter").cast("string"),
        ).alias("line"),
    )


def feature_line(prefix: str = "") -> Column:
    cols = FEATURE_HEADER.split(",")
    return csv_line(*[F.col(f"{prefix}{c}").cast("string") for c in cols])


def feature_lines(features: DataFrame) -> DataFrame:
    """Feature file lines: one per feature row (order is free)."""
    return features.select(
        "ticker",
        numbered([F.col("yr"), F.col("qtr")]).alias("line_no"),
        feature_line().alias("line"),
    )


def labelled_bar_lines(labelled_bars: DataFrame) -> DataFrame:
    """Labelled bar file lines: bars in ascending date."""
    return labelled_bars.select(
        "ticker",
        numbered([F.col("date")]).alias("line_no"),
        csv_line(
            F.date_format("date", "yyyy-MM-dd"), F.col("ticker"),
            *[text_or_empty(F.col(c)) for c in ("open", "high", "low", "close", "volume",
                                                 "fiscal_year", "fiscal_quarter", "beat")],
        ).alias("line"),
    )


def training_set_lines(features: DataFrame) -> DataFrame:
    """Headerless training-set lines ``yr,qtr,...,target``, ticker dropped."""
    return features.select(feature_line().alias("line"))
