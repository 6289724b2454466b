"""Broker message logs: live topics, stored logs and start positions.

A stored log has the row shape of Spark's Kafka source (key, value, topic,
partition, offset, timestamp, timestampType), so the same transforms run on
a live topic and on a landed copy of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_timestamp_ms: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A live topic as a stream, message keys kept in the row but unused downstream.

    With ``starting_timestamp_ms`` each partition starts at its first offset
    stamped at or after that time; partitions with no such offset start at
    the end. A restarted query resumes from its checkpoint instead.
    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest")
    )
    if starting_timestamp_ms:
        reader = reader.option("startingTimestamp", str(starting_timestamp_ms)).option(
            "startingOffsetsByTimestampStrategy", "latest"
        )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*LOG_COLUMNS)


def of_topic(log: DataFrame, topic: str) -> DataFrame:
    return log.where(F.col("topic") == topic)


def read_from(log: DataFrame, starts: DataFrame, most: int = 100_000) -> DataFrame:
    """The messages at or after their partition's ``_start``; partitions that ``starts`` lacks give nothing.

    The start offsets are looked up first. Those of up to ``most`` partitions are broadcast, so the log itself isn't
    shuffled; more are joined by partition.
    """
    found = starts.limit(most + 1).collect()
    if len(found) <= most:
        starts = F.broadcast(log.sparkSession.createDataFrame(found, starts.schema))
    return log.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("_start")).drop("_start")


def seek_by_time(log: DataFrame, start: Column) -> DataFrame:
    """Messages from each partition's first offset stamped at or after ``start``.

    This is a seek, not a filter: an older record after the start offset is
    read and a newer one before it is not. Partitions with no record that late
    give nothing.
    """
    starts = (
        log.where(F.col("timestamp") >= start)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start"))
    )
    return read_from(log, starts)


def current_commits(commits: DataFrame) -> DataFrame:
    """The current commit per (group_id, topic, partition) and the number of commit rows.

    The winner has the greatest committed_at, then the greatest offset, so a
    later reset to a smaller offset still wins and verbatim repeats change
    nothing. ``max_by`` combines partial winners before the shuffle.
    """
    order = F.struct("committed_at", "offset")
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct("offset", "committed_at"), order).alias("_w"),
        F.count(F.lit(1)).alias("commits"),
    ).select("group_id", "topic", "partition", "_w.offset", "_w.committed_at", "commits")


def partition_ends(log: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset and end offset (largest + 1)."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def resume_from_commits(log: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """What ``group_id`` reads from ``topic`` on restart, with reset policy 'latest'.

    A partition starts at the group's current commit when it lies between
    the partition's first offset and its end offset inclusive; otherwise
    (never committed, or out of range) it starts at the end and reads nothing.
    """
    topic_log = of_topic(log, topic)
    ends = partition_ends(topic_log)
    mine = current_commits(commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    starts = (
        ends.join(mine.select("topic", "partition", F.col("offset").alias("_commit")), ["topic", "partition"], "left")
        .select(
            "topic",
            "partition",
            F.when(
                F.col("_commit").between(F.col("first_offset"), F.col("end_offset")), F.col("_commit")
            ).otherwise(F.col("end_offset")).alias("_start"),
        )
    )
    return read_from(topic_log, starts)


def next_commits(read: DataFrame, group_id: str, committed_at: Column, metadata: str | None = None) -> DataFrame:
    """The commits a group writes after processing ``read``: per (topic, partition), the largest offset read + 1.

    Appending these rows to the commit table moves the group's resume point
    past everything it has written.
    """
    return read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "offset",
        committed_at.alias("committed_at"), F.lit(metadata).cast("string").alias("metadata"),
    )
