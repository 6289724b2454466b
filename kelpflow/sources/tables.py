"""Reading the stored input tables, as batches or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table ``<base>/<name>.parquet`` as a batch DataFrame."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The same table read as a file stream.

    A table may be one parquet file or a folder of them. For a single file the
    stream reads its folder and keeps only that file's name, because a file
    stream must watch a folder. A micro-batch takes all files that wait, in no
    order; ``streaming.ordered`` works on rows in the order of a column.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))


def from_values(spark: SparkSession, lines: list[str], order_col: str = "line_no", text_col: str = "value") -> DataFrame:
    """A small bounded table of text lines with their position as the order column."""
    return spark.createDataFrame(list(enumerate(lines)), f"{order_col} long, {text_col} string")
