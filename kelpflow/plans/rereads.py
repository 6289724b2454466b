"""Messages that consumer groups read more than once, told from their commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.operators.keyed import running_sum
from kelpflow.operators.ordered import with_latest
from kelpflow.operators.sequence import with_previous
from kelpflow.plans.logs import all_logs, commits
from kelpflow.sinks.tables import store_rows
from kelpflow.sources.logs import partition_ends

READER = ["group_id", "topic", "partition"]


def read_counts(made: DataFrame, ends: DataFrame) -> DataFrame:
    """(group_id, topic, partition, offset, reads): how often a group read the messages from ``offset`` up to the next row's.

    Between two commits a group reads from the first up to the second, or nothing if it was reset to a smaller offset.
    A group whose commit lies below a partition's first message skips to the end, so it reads nothing up to its next
    commit. Repeated commits change nothing.
    """
    times = made.select(*READER, "committed_at", "offset").distinct()
    spans = with_previous(times, ["committed_at", "offset"], READER, ["offset"]).where("offset > previous_offset")
    spans = spans.join(ends.select("topic", "partition", "first_offset"), ["topic", "partition"]).where("previous_offset >= first_offset")
    change = lambda at, by: F.struct(F.col(at).alias("offset"), F.lit(by).alias("change"))
    edges = spans.select(*READER, F.explode(F.array(change("previous_offset", 1), change("offset", -1))).alias("edge"))
    changes = edges.groupBy(*READER, F.col("edge.offset").alias("offset")).agg(F.sum("edge.change").alias("change"))
    return running_sum(changes, READER, ["offset"], "change", "reads").select(*READER, "offset", "reads")


def read_again(made: DataFrame, logs: DataFrame) -> DataFrame:
    """(group_id, topic, partition, offset, reads) for each message that a group read at least twice.

    Only messages between a group's first and last repeated offset are looked up, each beside the count that holds from
    the nearest offset before it; a long partition is split over ranges of offsets.
    """
    counts = store_rows(read_counts(made, partition_ends(logs)), "read_counts")
    spans = counts.groupBy(*READER).agg(F.min(F.when(F.col("reads") >= 2, F.col("offset"))).alias("low"), F.max("offset").alias("high"))
    inside = logs.select("topic", "partition", "offset").join(spans.where("low is not null"), ["topic", "partition"]).where("offset >= low and offset < high")
    rows = counts.unionByName(inside.select(*READER, "offset", F.lit(None).cast("long").alias("reads")))
    found = with_latest(rows, F.col("reads").isNotNull(), READER, ["offset"], ["reads"])
    return found.where("latest.reads >= 2").select(*READER, "offset", "latest.reads")


def messages_read_again(spark: SparkSession, base: str) -> DataFrame:
    """What each group read more than once after resets, to clean up the duplicates left in its target."""
    return read_again(commits(spark, base), all_logs(spark, base))
