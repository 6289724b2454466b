"""Jobs over the raw message logs and consumer-group offset commits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.functions.records import decode_metric_values, decode_product_values, decode_student_values
from kelpflow.functions.text import utc_day
from kelpflow.operators.ordered import least_after
from kelpflow.sources.logs import LOG_COLUMNS, current_commits, partition_ends, resume_from_commits
from kelpflow.sources.tables import read_table

LOG_TABLES = ["metric_log", "student_log", "product_log"]


def all_logs(spark: SparkSession, base: str) -> DataFrame:
    """The three message logs as one log."""
    return reduce(DataFrame.unionByName, [read_table(spark, base, t).select(*LOG_COLUMNS) for t in LOG_TABLES])


def commits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "offset_commits")


def topic_offset_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per (topic, partition): retained offsets, message and tombstone counts, time range."""
    return all_logs(spark, base).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Messages per topic, UTC day of the broker and outcome: ``accepted``, or the reason why a message is rejected."""
    decoders = {"metric_log": decode_metric_values, "student_log": decode_student_values, "product_log": decode_product_values}
    outcomes = [decode(read_table(spark, base, t)).select("topic", "timestamp", "reason") for t, decode in decoders.items()]
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return reduce(DataFrame.unionByName, outcomes).groupBy("topic", utc_day(F.col("timestamp")).alias("day"), outcome).agg(F.count("*").alias("messages"))


def latest_commits(spark: SparkSession, base: str) -> DataFrame:
    """Current committed offset of every group on every partition it committed."""
    return current_commits(commits(spark, base))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per group, topic it consumes and partition of that topic: commit, end offset and lag."""
    c = commits(spark, base)
    consumed = c.select("group_id", "topic").distinct()
    ends = partition_ends(all_logs(spark, base)).select("topic", "partition", "end_offset")
    current = current_commits(c).select("group_id", "topic", "partition", F.col("offset").alias("committed_offset"))
    grid = consumed.join(ends, "topic")
    out = grid.join(current, ["group_id", "topic", "partition"], "left")
    return out.select(
        "group_id", "topic", "partition", "committed_offset", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def consumer_lag_history(spark: SparkSession, base: str) -> DataFrame:
    """How far each group trailed a partition's end at each of its commits, the end told by broker times.

    The end at a commit is the least offset stamped later, or the offset after the last one when none is.
    """
    made = commits(spark, base).select("group_id", "topic", "partition", "committed_at", "offset").distinct()
    logs = all_logs(spark, base).select("topic", "partition", "timestamp", "offset")
    times = made.select("topic", "partition", F.col("committed_at").alias("timestamp")).distinct()
    later = least_after(logs, times, ["topic", "partition"], "timestamp", "offset").withColumnRenamed("timestamp", "committed_at")
    ends = partition_ends(logs).select("topic", "partition", F.col("end_offset").alias("_end"))
    found = made.join(later, ["topic", "partition", "committed_at"], "left").join(ends, ["topic", "partition"], "left")
    end = F.coalesce("least", "_end")
    return found.select(
        "group_id", "topic", "partition", "committed_at", "offset", end.alias("end_offset"), (end - F.col("offset")).alias("lag")
    )


def resume_from_committed_offsets(spark: SparkSession, base: str, group_id: str = "hash-writer", topic: str = "product") -> DataFrame:
    """Messages the group reads on restart: from its commit when in range, else nothing."""
    log = read_table(spark, base, "product_log")
    return resume_from_commits(log, commits(spark, base), group_id, topic).select("partition", "offset", "timestamp", "value")


def repeated_messages(spark: SparkSession, base: str) -> DataFrame:
    """Payloads sent more than once to a topic, with the earliest occurrence.

    Most payloads are unique, so shuffling every payload's bytes to group
    them would move the whole log. Instead a 64-bit hash of each payload is
    grouped first (a few bytes per message cross the shuffle, partial counts
    combine a hot payload), and only the messages whose hash repeats are
    grouped again by their exact bytes, so a hash collision never merges two
    different payloads. The semi-join is broadcast or bloom-filtered at run
    time when the repeated hashes are few.
    """
    logs = all_logs(spark, base).where(F.col("value").isNotNull()).withColumn("_h", F.xxhash64("value"))
    repeated = logs.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2).select("topic", "_h")
    candidates = logs.join(repeated, ["topic", "_h"], "left_semi")
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    g = candidates.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("copies"), first.alias("_f"))
    return g.where(F.col("copies") >= 2).select(
        "topic", "value", "copies", F.col("_f.partition").alias("first_partition"), F.col("_f.offset").alias("first_offset")
    )


# DuckDB statements stating these jobs' results over views named after the tables;
# times are returned as plain UTC timestamps.
LOGS_UNION_SQL = """
(select key, value, topic, "partition", "offset", "timestamp" from metric_log
 union all select key, value, topic, "partition", "offset", "timestamp" from student_log
 union all select key, value, topic, "partition", "offset", "timestamp" from product_log)
"""

TOPIC_OFFSET_RANGES_SQL = f"""
select topic, "partition", min("offset") as first_offset, max("offset") as last_offset,
       max("offset") + 1 as end_offset, count(*)::BIGINT as messages,
       count(*) filter (where value is null)::BIGINT as tombstones,
       min("timestamp") at time zone 'UTC' as min_timestamp, max("timestamp") at time zone 'UTC' as max_timestamp
from {LOGS_UNION_SQL} l
group by topic, "partition"
"""

LATEST_COMMITS_SQL = """
select group_id, topic, "partition",
       arg_max("offset", (committed_at, "offset")) as "offset",
       max(committed_at) at time zone 'UTC' as committed_at, count(*)::BIGINT as commits
from offset_commits
group by group_id, topic, "partition"
"""

CONSUMER_LAG_SQL = f"""
with cur as ({LATEST_COMMITS_SQL}),
     ends as (select topic, "partition", max("offset") + 1 as end_offset from {LOGS_UNION_SQL} l group by all),
     consumed as (select distinct group_id, topic from offset_commits)
select c.group_id, c.topic, e."partition", cur."offset" as committed_offset, e.end_offset,
       e.end_offset - cur."offset" as lag
from consumed c join ends e on e.topic = c.topic
left join cur on cur.group_id = c.group_id and cur.topic = c.topic and cur."partition" = e."partition"
"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = f"""
with cur as ({LATEST_COMMITS_SQL}),
     p as (select "partition", min("offset") as first_offset, max("offset") + 1 as end_offset
           from product_log where topic = 'product' group by all),
     s as (select p."partition",
                  case when cur."offset" between p.first_offset and p.end_offset then cur."offset" else p.end_offset end as start_offset
           from p left join cur on cur.group_id = 'hash-writer' and cur.topic = 'product' and cur."partition" = p."partition")
select l."partition", l."offset", l."timestamp" at time zone 'UTC' as "timestamp", l.value
from product_log l join s on s."partition" = l."partition"
where l.topic = 'product' and l."offset" >= s.start_offset
"""

REPEATED_MESSAGES_SQL = f"""
select topic, value, count(*)::BIGINT as copies,
       arg_min("partition", ("timestamp", "partition", "offset")) as first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) as first_offset
from {LOGS_UNION_SQL} l
where value is not null
group by topic, value
having count(*) >= 2
"""

# The archive of the three logs: every message once, with the UTC day of its broker time.
ARCHIVE_TOPICS_SQL = """
select topic, "partition", "offset", "timestamp" at time zone 'UTC' as "timestamp", "timestampType", key, value,
       ("timestamp" at time zone 'UTC')::DATE as day
from (select * from metric_log union all select * from student_log union all select * from product_log) l
"""


def resume_and_commit(
    spark: SparkSession, base: str, output: str, commits_table: str, group_id: str = "hash-writer", topic: str = "product"
) -> int:
    """Read what the group resumes with, write it to ``output``, then append the new commits.

    Commits are written only after the batch is stored, so a failure in
    between re-reads the batch on the next run (at least once) instead of
    losing it. ``commits_table`` is a folder of commit rows read together
    with the stored commit history. Returns the number of messages read.
    """
    import datetime as dt

    from kelpflow.sources.logs import next_commits

    history = commits(spark, base)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(commits_table)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        history = history.unionByName(spark.read.parquet(commits_table))
    batch = resume_from_commits(read_table(spark, base, "product_log"), history, group_id, topic)
    batch.write.mode("append").parquet(output)
    # The stored log is fixed, so reading the batch again gives the same rows.
    n = batch.count()
    if n:
        now = F.lit(dt.datetime.now(dt.timezone.utc))
        next_commits(batch, group_id, now).select(*history.columns).write.mode("append").parquet(commits_table)
    return n
