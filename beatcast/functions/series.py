"""Per-ticker time-series primitives built from window functions.

A ticker's bars form one series ordered by date. Every primitive here partitions by the
ticker, so one hash exchange on the ticker serves all of them, and the number of rows in
one window partition is bounded by the number of trading days in the data span (about
3,800 for fifteen years), however large the table grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatcast.functions.columns import col_of


def ema_decay(period: int) -> float:
    """Decay factor of an exponential moving average over ``period`` bars."""
    return (period - 1) / (period + 1)


def _block_size(decay: float) -> int:
    # Rows per block: d**(2B) is about 1e-16, so two blocks of carried history are all
    # that double precision can still see.
    return max(8, int(math.ceil(18.5 / -math.log(decay))))


# Largest scale factor d**-B a block may use (far below the double range of 1e308).
_MAX_LOG_SCALE = math.log(1e250)


def _group_by_block(specs: dict[str, tuple[Column, float]]) -> list[tuple[int, dict]]:
    """Group outputs that can share one block size (the largest any of them needs)."""
    ordered = sorted(specs.items(), key=lambda kv: -kv[1][1])
    groups: list[tuple[int, dict]] = []
    for out, (value, decay) in ordered:
        if groups:
            size, members = groups[-1]
            if size * -math.log(decay) <= _MAX_LOG_SCALE:
                members[out] = (value, decay)
                continue
        groups.append((_block_size(decay), {out: (value, decay)}))
    return groups


def with_decayed_sums(
    df: DataFrame,
    specs: dict[str, tuple[Column, float]],
    partition: list[str],
    index: str,
) -> DataFrame:
    """For each ``out: (value, decay)``, add ``out`` = sum over j <= t of decay**(t - j) * value_j.

    ``index`` must be a 1-based consecutive row number of the series (``row_number``).
    The recurrence ``y_t = decay * y_(t-1) + x_t`` is evaluated with running sums only,
    in O(rows): rows are cut into blocks of B rows; inside a block, values are scaled by
    decay**-offset so a running sum yields the block-local part, and the totals of the
    two previous blocks are carried in with a ``last(..., ignorenulls)`` lookup. History
    older than two blocks weighs less than 1e-16 and is left out. A value of exactly 0
    adds exactly 0, so a run of zeros gives exactly 0.

    Outputs whose decays allow one block size share the same three window passes, so
    several moving averages cost little more than one.
    """
    out_df = df
    for g, (b, members) in enumerate(_group_by_block(specs)):
        out_df = _decayed_group(out_df, members, b, partition, index, f"__g{g}")
    return out_df


def _decayed_group(df, members, b, partition, index, tag):
    n = F.col(index)
    blk, off_name = f"{tag}_blk", f"{tag}_off"
    w_block = Window.partitionBy(*(partition + [blk])).orderBy(index).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The block goes first although the index alone gives this order: one sort then serves both windows.
    before = Window.partitionBy(*partition).orderBy(blk, index).rowsBetween(Window.unboundedPreceding, -1)
    off = F.col(off_name)
    is_end = off == b - 1
    staged = df.withColumn(blk, F.floor((n - 1) / b)).withColumn(off_name, ((n - 1) % b).cast("double"))
    keep = staged.columns
    # Pass 1: block-local discounted sums.
    staged = staged.select(*keep, *[
        (F.sum(col_of(v).cast("double") * F.pow(F.lit(d), -off)).over(w_block)
         * F.pow(F.lit(d), off)).alias(f"{tag}_local_{o}")
        for o, (v, d) in members.items()
    ])
    # Pass 2: total of the previous block, seen from every row of the next block.
    keep = staged.columns
    staged = staged.select(*keep, *[
        F.last(F.when(is_end, F.col(f"{tag}_local_{o}")), ignorenulls=True).over(before).alias(f"{tag}_prev1_{o}")
        for o in members
    ])
    # Pass 3: two-block totals at block ends, looked up the same way.
    keep = staged.columns
    staged = staged.select(*keep, *[
        F.last(
            F.when(is_end, F.col(f"{tag}_local_{o}")
                   + F.lit(d ** b) * F.coalesce(F.col(f"{tag}_prev1_{o}"), F.lit(0.0))),
            ignorenulls=True,
        ).over(before).alias(f"{tag}_prev2_{o}")
        for o, (_, d) in members.items()
    ])
    for o, (_, d) in members.items():
        staged = staged.withColumn(
            o,
            F.col(f"{tag}_local_{o}")
            + F.coalesce(F.col(f"{tag}_prev2_{o}"), F.lit(0.0)) * F.pow(F.lit(d), off + 1),
        )
    helpers = [blk, off_name] + [f"{tag}_{p}_{o}" for o in members for p in ("local", "prev1", "prev2")]
    return staged.drop(*helpers)


def with_discounted_sums(
    df: DataFrame,
    values: dict[str, str | Column],
    decay: float,
    partition: list[str],
    index: str,
) -> DataFrame:
    """``with_decayed_sums`` for outputs that share one decay."""
    return with_decayed_sums(df, {o: (col_of(v), float(decay)) for o, v in values.items()}, partition, index)


def geometric_weight_total(decay: float, terms: Column) -> Column:
    """sum of decay**i for i = 0 .. terms - 1, in closed form."""
    d = float(decay)
    return (F.lit(1.0) - F.pow(F.lit(d), terms.cast("double"))) / F.lit(1.0 - d)
