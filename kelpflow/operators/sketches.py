"""Approximate aggregates in bounded memory: heavy hitters, distinct counts, quantiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items that a task's summary follows. Spark's frequent-items sketch then errs by at most 3.5 / 16,384 of the rows.
TRACKED = 10_000
ERROR = 0.00025


def heavy_hitters(df: DataFrame, key: str, support: float, name: str = "estimate") -> DataFrame:
    """Keys holding more than ``support`` of the rows, with estimated counts.

    Every key above ``support * N`` is returned, a returned key has at least ``(support - 0.0005) * N`` rows, and an
    estimate is within 0.00025 N of the true count. Null keys are ignored. Summaries are combined before the shuffle
    and don't grow with the data.
    """
    least = support - ERROR
    most_keys = math.ceil(1 / (least - ERROR))  # no more keys than this can hold so large a share
    found = df.where(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(most_keys), F.lit(TRACKED)).alias("_top"), F.count(F.lit(1)).alias("_rows")
    )
    top = found.select(F.explode("_top").alias("_item"), "_rows").where(F.col("_item.count") >= F.col("_rows") * least)
    return top.select(F.col("_item.item").alias(key), F.col("_item.count").alias(name))


def approx_distinct(c: Column, rsd: float = 0.005) -> Column:
    """HyperLogLog++ distinct count; rsd 0.005 keeps 2% error beyond four standard errors."""
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: Column, quantiles: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles with rank error at most 1 / accuracy; partial aggregate."""
    return F.percentile_approx(c, quantiles, accuracy)
