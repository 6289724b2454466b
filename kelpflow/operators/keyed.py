"""Keyed aggregation: totals, running totals, the doubling reduce and latest values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelpflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Ranges, bucket_bounds, rank_within, with_bucket


def keyed_count(df: DataFrame, keys: Sequence[str], name: str = "total") -> DataFrame:
    """Rows per key as a 64-bit count; partial counts are combined before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def running_count(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    name: str = "count",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bounds: Ranges | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """For every row, the number of rows of its key at or before it in ``order_by``.

    This is the per-record output of a keyed running sum of ones: two rows of
    one key give 1 and 2, not just the final 2. ``earlier`` (the keys and a
    count) holds rows counted before.
    """
    ranked = rank_within(df, order_by, key, "_rank", rows_per_bucket, bounds, earlier)
    return ranked.withColumn(name, F.col("_rank") + 1).drop("_rank")


def doubling_value(n: Column) -> Column:
    """The shipped reducer's value at a key's n-th row.

    The reducer returns its accumulator plus itself and ignores the new row,
    in 32-bit arithmetic: 1, 2, 4, ..., 2^30, then -2^31 at n = 32 and 0 from
    then on. ``shiftleft`` on an INT gives exactly that for n <= 32.
    """
    shifted = F.call_function("shiftleft", F.lit(1), (n - 1).cast("int"))
    return F.when(n <= 32, shifted).otherwise(F.lit(0)).cast("int")


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: ``columns`` of the row with the greatest ``order_by`` tuple.

    ``max_by`` is a partial aggregate, so a hot key is reduced on the map side
    and only one candidate per key and task crosses the shuffle.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns if c not in keys])


def keyed_sum(df: DataFrame, keys: Sequence[str], value_col: str, name: str = "total") -> DataFrame:
    """Per-key total of ``value_col``: the last value a running sum emits for the key."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias(name))


def running_sum(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    name: str = "running",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bounds: Ranges | None = None,
) -> DataFrame:
    """For every row, the sum of ``value_col`` over its key's rows at or before it in ``order_by``.

    The first order column is cut into ranges; the sums of earlier ranges
    come from a window over the small (key, range) totals and are added to a
    window inside each (key, range), so a hot key is spread over its ranges.
    """
    keys = list(key)
    order_by = list(order_by)
    b = with_bucket(df, order_by[0], bounds or bucket_bounds(df, order_by[0], rows_per_bucket))
    totals = b.groupBy(*keys, "_bucket").agg(F.sum(value_col).alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "_bucket", F.sum("_t").over(before).alias("_base"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = b.join(starts, [*keys, "_bucket"])
    total = F.coalesce(F.col("_base"), F.lit(0)) + F.sum(value_col).over(inside)
    return joined.withColumn(name, total).drop("_bucket", "_base")
