"""A company's earnings record as it stood before each of its releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_INPUTS = ("prior_releases", "last_beat", "beats_in_4", "last_surprise")


def earnings_history(labelled: DataFrame, recent: int = 4) -> DataFrame:
    """Each labelled release with what its ticker's earlier releases showed.

    Earlier releases are those dated strictly before it, newest last; of one day, the later
    fiscal quarter is the newer. ``beats_in_4`` counts the beats among the newest ``recent``.
    A release without a date has no earlier releases and is none for others.

    Both windows share one exchange on the ticker and one sort: the record before a day is
    taken at the first release of that day.
    """
    order = ["date", "fiscal_year", "fiscal_quarter"]
    in_order = Window.partitionBy("ticker").orderBy(F.col("date").asc_nulls_last(), *order[1:])
    same_day = Window.partitionBy("ticker", "date").orderBy(*order[1:])
    record = F.struct(
        (F.row_number().over(in_order) - 1).cast("bigint").alias("prior_releases"),
        F.lag("beat").over(in_order).alias("last_beat"),
        F.coalesce(F.sum("beat").over(in_order.rowsBetween(-recent, -1)), F.lit(0)).cast("bigint").alias("beats_in_4"),
        F.lag(F.col("eps") - F.col("wallstreet_estimates")).over(in_order).alias("last_surprise"),
    )
    before = labelled.withColumn("record", record).withColumn("record", F.first("record").over(same_day))
    dated = F.col("date").isNotNull()
    counts = [F.when(dated, F.col(f"record.{c}")).otherwise(F.lit(0)).alias(c) for c in ("prior_releases", "beats_in_4")]
    last = [F.when(dated, F.col(f"record.{c}")).alias(c) for c in ("last_beat", "last_surprise")]
    return before.select(
        "ticker", "fiscal_year", "fiscal_quarter", "date", "beat", counts[0], last[0], counts[1], last[1]
    )
