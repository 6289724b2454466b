"""Merging slices of new counts into a stored total table, each slice at most once.

The store is a folder holding numbered versions of the table and a ledger of
merged slices. Merging a slice writes the next version (old totals full-outer
joined with the slice's totals) and then appends one ledger row naming the
slice and the version; the ledger row is the commit. A slice already in the
ledger is skipped, and a version folder left by an interrupted merge is
simply overwritten by the retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "slice_start long, slice_end long, version long"


def _ledger(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/ledger"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def current_version(spark: SparkSession, store: str) -> int | None:
    return _ledger(spark, store).agg(F.max("version")).first()[0]


def read_totals(spark: SparkSession, store: str, key: str = "word", value: str = "total") -> DataFrame:
    """The latest committed table, empty before the first merge."""
    v = current_version(spark, store)
    if v is None:
        return spark.createDataFrame([], f"{key} string, {value} long")
    return spark.read.parquet(f"{store}/table/version={v}")


def merge_slice(
    spark: SparkSession, store: str, slice_start: int, slice_end: int, slice_totals: DataFrame, key: str = "word", value: str = "total"
) -> bool:
    """Merge one slice's totals; returns False when earlier slices already cover it.

    Slices are half-open. One that overlaps earlier slices without being covered by them is refused, because its
    totals can't be told apart from what is stored.
    """
    ledger = _ledger(spark, store)
    overlapping = ledger.where((F.col("slice_start") < slice_end) & (F.col("slice_end") > slice_start))
    covered = slice_start
    for start, end in overlapping.select("slice_start", "slice_end").orderBy("slice_start").collect():
        covered = max(covered, end) if start <= covered else covered
    if covered >= slice_end:
        return False
    if overlapping.limit(1).count():
        raise ValueError(f"slice {slice_start} to {slice_end} overlaps slices merged before; merge only its new part")
    v = current_version(spark, store)
    old = read_totals(spark, store, key, value).withColumnRenamed(value, "_old")
    new = slice_totals.select(key, F.col(value).alias("_new"))
    merged = old.join(new, key, "full").select(
        key, (F.coalesce(F.col("_old"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0))).cast("long").alias(value)
    )
    nxt = 0 if v is None else v + 1
    merged.write.mode("overwrite").parquet(f"{store}/table/version={nxt}")
    entry = spark.createDataFrame([(slice_start, slice_end, nxt)], LEDGER_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{store}/ledger")
    return True
