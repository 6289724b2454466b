"""Position of each row within its key, in a given order, without a one-task window.

A plain ``row_number().over(Window.partitionBy(key).orderBy(o))`` sends every
row of a key to one task, and with no key every row of the table. Here the
first order column is cut into ranges (buckets): rows are counted per (key,
bucket), those counts are turned into per-bucket starting positions with a
window over the small count table, and the row number inside each (key,
bucket) is added. A hot key is thereby spread over as many tasks as it has
buckets, and the result equals the plain window exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
#: Most quantiles that set range borders; where more ranges are needed, each span between two of them is cut evenly.
MOST_QUANTILES = 64
#: Spark writes rows for up to this many tasks straight to files; for more it first sorts them in memory.
MOST_TASKS = 200


def as_long(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp"))
    return c.cast("long")


@dataclass(frozen=True)
class Ranges:
    """Ranges of a column: the spans between ``borders`` (ascending), each cut into ``parts`` of equal width.

    Values beyond the first and last border belong to the first and last range.
    """

    borders: tuple[int, ...] = (0, 1)
    parts: int = 1

    @property
    def count(self) -> int:
        return (len(self.borders) - 1) * self.parts

    def number_of(self, value: Column) -> Column:
        """The range of ``value``, counted from 0, found by halving. No step can overflow."""

        def part(i: int) -> Column:
            if self.parts == 1 and len(self.borders) > 2:
                return F.lit(i)  # a single range is computed all the same: a join on a constant would be a cross join
            width = (self.borders[i + 1] - self.borders[i]) / self.parts
            inside = F.greatest(F.lit(0.0), F.least(F.lit(self.parts - 1.0), (value.cast("double") - self.borders[i]) / width))
            return F.floor(inside) + i * self.parts

        def pick(low: int, high: int) -> Column:
            if high - low == 1:
                return part(low)
            middle = (low + high) // 2
            return F.when(value < self.borders[middle], pick(low, middle)).otherwise(pick(middle, high))

        return pick(0, len(self.borders) - 1).cast("long")


def bucket_bounds(df: DataFrame, column: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Ranges:
    """Ranges of ``column`` that hold about ``rows_per_bucket`` rows each, however unevenly its values lie.

    Borders come from a quantile summary. One aggregate is the only pass; its single result row is all that reaches the
    driver.
    """
    dtype = dict(df.dtypes)[column]
    k = as_long(F.col(column), dtype)
    steps = F.array(*[F.lit(i / MOST_QUANTILES) for i in range(1, MOST_QUANTILES)])
    row = df.agg(F.min(k).alias("lo"), F.max(k).alias("hi"), F.count(k).alias("n"), F.percentile_approx(k, steps, F.lit(1000)).alias("q")).first()
    if not row["n"]:
        return Ranges()
    buckets = max(1, math.ceil(row["n"] / max(1, rows_per_bucket)))
    count = min(buckets, MOST_QUANTILES)
    inner = {row["q"][round(i * MOST_QUANTILES / count) - 1] for i in range(1, count)}
    return Ranges(tuple(sorted({row["lo"], *inner, row["hi"] + 1})), math.ceil(buckets / count))


def with_bucket(df: DataFrame, column: str, ranges: Ranges, name: str = "_bucket") -> DataFrame:
    dtype = dict(df.dtypes)[column]
    return df.withColumn(name, ranges.number_of(as_long(F.col(column), dtype)))


def rank_within(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    rank_col: str = "_rank",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bounds: Ranges | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row within ``partition_by`` by ``order_by``.

    ``order_by`` must be unique within a key; its first column (numeric or
    timestamp) is the one cut into buckets. Keys must not be null. ``earlier``
    (the keys and a count) continues from rows numbered before; it is joined
    to the small table of ranges, not to the rows.

    Rows with a key are dealt to as many tasks as there are ranges, up to
    ``MOST_TASKS``, so a task's share hardly grows with the table.
    """
    order_by = list(order_by)
    keys = list(partition_by)
    ranges = bounds or bucket_bounds(df, order_by[0], rows_per_bucket)
    b = with_bucket(df, order_by[0], ranges)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    if earlier is not None:
        (count,) = [c for c in earlier.columns if c not in keys]
        before_all = earlier.select(*keys, F.col(count).alias("_before"))
        starts = starts.join(before_all, keys, "left").select(
            *keys, "_bucket", (F.col("_base") + F.coalesce("_before", F.lit(0))).alias("_base")
        )
    if keys and ranges.count > 1:
        tasks = min(MOST_TASKS, max(ranges.count, df.sparkSession.sparkContext.defaultParallelism))
        b = b.repartition(tasks, *keys, "_bucket")
    # Numbered before the join, which then needs no sort of its own.
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    return (
        b.withColumn(rank_col, F.row_number().over(inside))
        .join(starts, [*keys, "_bucket"])
        .withColumn(rank_col, F.col("_base") + F.col(rank_col) - 1)
        .drop("_bucket", "_base")
    )


def least_after(
    rows: DataFrame, times: DataFrame, keys: Sequence[str], order_by: str, value: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``times`` (the keys and ``order_by``) with ``least``: the least ``value`` of the key's ``rows`` that come later.

    Null when none comes later. A busy key is split over ranges of ``order_by``; what later ranges hold comes from the
    small table of each range's least value.
    """
    keys = list(keys)
    ranges_of = bucket_bounds(rows, order_by, rows_per_bucket)
    asked = times.select(*keys, order_by, F.lit(None).cast(rows.schema[value].dataType).alias(value), F.lit(True).alias("_asked"))
    both = with_bucket(rows.select(*keys, order_by, value, F.lit(False).alias("_asked")).unionByName(asked), order_by, ranges_of)
    later = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = both.groupBy(*keys, "_bucket").agg(F.min(value).alias("_own")).select(*keys, "_bucket", F.min("_own").over(later).alias("_later"))
    # From late to early; at the same time an asked row comes first, so it sees only what is later.
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.col(order_by).desc(), F.col("_asked").desc())
    seen = both.withColumn("_seen", F.min(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("_asked")
    return seen.join(ranges, [*keys, "_bucket"]).select(*keys, order_by, F.least("_seen", "_later").alias("least"))


def with_latest(
    df: DataFrame, is_reading: Column, keys: Sequence[str], order_by: Sequence[str], carry: Sequence[str], name: str = "latest",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """An as-of join inside one table: rows that are no readings, with the reading of their key that held at that moment.

    ``name`` is a struct of ``order_by`` and ``carry`` from the reading with the greatest ``order_by`` among those whose
    first order column is at or before the row's; null if there is none. A busy key is split over ranges of that column;
    the last reading of earlier ranges comes from a small table with one row per key and range. Keys must not be null.
    """
    keys, time = list(keys), order_by[0]
    reading = F.when(is_reading, F.struct(*order_by, *carry))
    rows = with_bucket(df.withColumns({"_reading": reading, "_asks": ~is_reading}), time, bucket_bounds(df, time, rows_per_bucket))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(*keys, "_bucket").agg(F.max("_reading").alias("_own")).select(*keys, "_bucket", F.max("_own").over(before).alias("_before"))
    # At the same time readings come first, and all of them are seen.
    inside = Window.partitionBy(*keys, "_bucket").orderBy(time, "_asks")
    seen = rows.withColumn("_seen", F.max("_reading").over(inside)).where("_asks").join(last, [*keys, "_bucket"])
    return seen.select(*df.columns, F.coalesce("_seen", "_before").alias(name))
