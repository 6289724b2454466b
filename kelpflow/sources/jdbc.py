"""Relational tables over JDBC, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.functions.text import trim_controls


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
    quote: str = '"',
) -> DataFrame:
    """One full scan of ``table``, split into ``num_partitions`` ranges of ``partition_column``.

    Without ``bounds`` the range is looked up first with one min/max query.
    Rows outside the bounds, and nulls, still land in the first or last range.
    ``quote`` quotes the column name in that query (a backtick for MySQL).
    """
    props = dict(properties or {})
    if bounds is None:
        c = f"{quote}{partition_column}{quote}"
        q = f"(SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, q, properties=props).first()
        lo, hi = (row[0] or 0), (row[1] or 0)
    else:
        lo, hi = bounds
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )


def read_students(spark: SparkSession, url: str, table: str, num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """The student table cleaned as its reader does: null integers are 0, edge controls trimmed."""
    raw = read_jdbc(spark, url, table, "id", num_partitions, properties)
    return raw.select(
        F.coalesce(F.col("id"), F.lit(0)).cast("int").alias("id"),
        trim_controls(F.col("name")).alias("name"),
        trim_controls(F.col("password")).alias("password"),
        F.coalesce(F.col("age"), F.lit(0)).cast("int").alias("age"),
    )
