"""Text lines from a TCP socket. The source cannot replay, so land lines before processing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """(value, timestamp) per received line; the timestamp is the arrival time."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
