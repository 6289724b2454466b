"""Replacing a stored table as a whole: numbered versions, the latest one current.

A new version is written to its own folder (``version=<n>``); readers take
the greatest complete version. Writing the next version never touches the
current one, so a failed write leaves the old table readable, and a retried
write overwrites only its own unfinished folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kelpflow.session import run_folder


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def versions(spark: SparkSession, store: str) -> list[int]:
    """Complete versions (those with a _SUCCESS marker), oldest first."""
    jpath, fs = _fs(spark, store)
    if not fs.exists(jpath):
        return []
    found = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_version(spark: SparkSession, store: str, below: int | None = None) -> int | None:
    """The greatest complete version (below ``below`` when given)."""
    return max((v for v in versions(spark, store) if below is None or v < below), default=None)


def read_current(spark: SparkSession, store: str, below: int | None = None) -> DataFrame | None:
    """The latest complete version of the table, or None before the first."""
    v = latest_version(spark, store, below)
    return None if v is None else spark.read.parquet(f"{store}/version={v}")


def store_rows(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back, so that later steps don't compute it again."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_table(spark: SparkSession, store: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the next version of the table at ``store``, in a folder per value of ``partition_by``; returns its number."""
    v = versions(spark, store)
    nxt = (v[-1] + 1) if v else 0
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{store}/version={nxt}")
    return nxt


def read_parts(spark: SparkSession, store: str, part: str, below: int | None = None, only: set | None = None) -> DataFrame | None:
    """A table that is kept in parts (the values of column ``part``): the latest version of each, or None if there are none.

    ``only`` limits the parts that are read. The folders are listed, not the rows.
    """
    newest: dict[str, str] = {}
    for v in versions(spark, store):
        if below is None or v < below:
            jpath, fs = _fs(spark, f"{store}/version={v}")
            names = [st.getPath().getName() for st in fs.listStatus(jpath)]
            newest |= {n: f"{store}/version={v}/{n}" for n in names if n.startswith(f"{part}=")}
    wanted = newest if only is None else {f"{part}={x}" for x in only}.intersection(newest)
    if not wanted:
        return None
    return spark.read.option("basePath", store).parquet(*[newest[n] for n in sorted(wanted)]).drop("version")


def merge_parts(spark: SparkSession, store: str, part: str, version: int, new: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``new`` rows into the stored table, writing only the parts that they touch.

    ``merge`` turns stored and new rows together into rows of the same columns. Versions from ``version`` on are not
    read, so a repeated merge starts from the same state and replaces its first attempt.
    """
    touched = {r[0] for r in new.select(part).distinct().collect()}
    old = read_parts(spark, store, part, version, touched)
    rows = new if old is None else old.withColumn(part, old[part].cast(new.schema[part].dataType)).unionByName(new)
    merge(rows).hint("rebalance", part).write.mode("overwrite").partitionBy(part).parquet(f"{store}/version={version}")
