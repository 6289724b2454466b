"""Metric jobs over the metric message log: decoding, indexing, field analytics.

A metric message is ``{"name", "timestamp" (epoch ms), "fields" {...}, "tags"
{...}}``. Field values are open-typed and keep their JSON types as VARIANT.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpflow.functions.jsonval import kind, value_text
from kelpflow.functions.text import utc_day
from kelpflow.functions.records import decode_metric_values, index_name, keep_valid, metric_document, rows_where
from kelpflow.operators.keyed import latest_by_key
from kelpflow.operators.ordered import with_latest
from kelpflow.operators.sequence import match_sequence
from kelpflow.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from kelpflow.sinks.tables import store_rows
from kelpflow.sources.logs import of_topic, seek_by_time
from kelpflow.sources.tables import read_table

NODE_TOPIC = "node-metrics"
INDEX_PREFIX = "metrics"
CLEAN_TOPIC = "metrics-clean"
REPLAY_START = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)
HIGH_USAGE = 90.0
LATE_AFTER_MS = 60_000

DECODED = ["topic", "partition", "offset", "name", "timestamp", "fields", "tags"]


def log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metric_log")


def decoded(logs: DataFrame, on_error: str = "fail", extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid metric messages as (topic, partition, offset, name, timestamp, fields, tags, *extra).

    ``timestamp`` is the payload's epoch milliseconds; ``broker_timestamp`` is
    available through ``extra``.
    """
    d = decode_metric_values(logs).withColumnRenamed("timestamp", "broker_timestamp").withColumnRenamed(
        "timestamp_ms", "timestamp"
    )
    return keep_valid(d, on_error, "metric", [*DECODED, *extra])


def decode_metrics(spark: SparkSession, base: str, on_error: str = "drop") -> DataFrame:
    """Typed metric rows from both topics (drop mode)."""
    return decoded(log(spark, base), on_error=on_error)


def metric_message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Messages that do not decode, with the first reason that applies."""
    d = decode_metric_values(log(spark, base))
    bad = rows_where(d, F.col("reason").isNotNull(), ["topic", "partition", "offset", "reason", "value"])
    return bad.select("topic", "partition", "offset", "reason", value_text(F.col("value")).alias("value_text"))


def index_rows(logs: DataFrame, prefix: str = INDEX_PREFIX, on_error: str = "fail") -> DataFrame:
    """(topic, partition, offset, broker_timestamp, index, document) per valid message."""
    d = decoded(logs, on_error, ("broker_timestamp",))
    return d.select(
        "topic",
        "partition",
        "offset",
        "broker_timestamp",
        index_name(prefix, F.col("name")).alias("index"),
        metric_document(F.col("name"), F.col("timestamp"), F.col("fields"), F.col("tags")).alias("document"),
    )


def metrics_to_index(spark: SparkSession, base: str, on_error: str = "drop") -> DataFrame:
    """Documents for the node-metrics topic, one per valid message, routed to ``metrics_<name>``."""
    return index_rows(of_topic(log(spark, base), NODE_TOPIC), on_error=on_error).select("partition", "offset", "index", "document")


def doc_id(topic: Column, partition: Column, offset: Column) -> Column:
    """``topic-partition-offset``: the message's log position, stable across re-reads."""
    return F.concat_ws("-", topic, partition.cast("string"), offset.cast("string"))


def metrics_to_index_idempotent(spark: SparkSession, base: str) -> DataFrame:
    """Documents with ids from their log position, so re-reading overwrites instead of duplicating."""
    rows = index_rows(of_topic(log(spark, base), NODE_TOPIC), on_error="drop")
    return rows.select("index", doc_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"), "document")


def replay_metrics_from_time(spark: SparkSession, base: str, start: dt.datetime = REPLAY_START) -> DataFrame:
    """Each partition of node-metrics from its first offset stamped at or after ``start``."""
    replay = seek_by_time(of_topic(log(spark, base), NODE_TOPIC), F.lit(start))
    return replay.select("partition", "offset", "timestamp", "value")


def metrics_to_index_from_time(spark: SparkSession, base: str, start: dt.datetime = REPLAY_START) -> DataFrame:
    """Index documents for the messages a replay from ``start`` reads."""
    replay = seek_by_time(of_topic(log(spark, base), NODE_TOPIC), F.lit(start))
    return index_rows(replay, on_error="drop").select("partition", "offset", "index", "document")


def index_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Documents sent to each index per UTC day of the broker timestamp."""
    rows = index_rows(of_topic(log(spark, base), NODE_TOPIC), on_error="drop")
    return rows.groupBy("index", utc_day(F.col("broker_timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("documents"))


def republish_clean_metrics(spark: SparkSession, base: str, topic: str = CLEAN_TOPIC, on_error: str = "drop") -> DataFrame:
    """Every valid message re-encoded as canonical JSON for the clean topic, with no key."""
    d = decoded(log(spark, base), on_error=on_error)
    return d.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        metric_document(F.col("name"), F.col("timestamp"), F.col("fields"), F.col("tags")).alias("value"),
    )


def topic_tail(spark: SparkSession, base: str, topic: str = NODE_TOPIC) -> DataFrame:
    """Every message of one topic as text, keys ignored, nothing parsed."""
    return of_topic(log(spark, base), topic).select("partition", "offset", value_text(F.col("value")).alias("value_text"))


def field_values(decoded_metrics: DataFrame) -> DataFrame:
    """One row per fields member: its JSON type and, for numbers, the value as a double."""
    exploded = decoded_metrics.select(
        "topic", "partition", "offset", "name",
        F.col("tags")["host_ip"].alias("host_ip"), "timestamp",
        F.explode("fields").alias("field", "_v"),
    )
    vtype = kind(F.col("_v"))
    return exploded.select(
        "topic", "partition", "offset", "name", "host_ip", "timestamp", "field",
        vtype.alias("value_type"),
        F.when(vtype == "number", F.try_variant_get("_v", "$", "double")).alias("value_double"),
    )


def metric_field_values(spark: SparkSession, base: str) -> DataFrame:
    return field_values(decoded(log(spark, base), on_error="drop"))


def metric_field_type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """(name, field) pairs seen with two or more JSON types, one row per type with its count."""
    per_type = metric_field_values(spark, base).groupBy("name", "field", "value_type").agg(
        F.count(F.lit(1)).alias("values")
    )
    types = F.count(F.lit(1)).over(Window.partitionBy("name", "field"))
    return per_type.withColumn("_types", types).where("_types >= 2").drop("_types")


def numeric_fields(spark: SparkSession, base: str) -> DataFrame:
    return metric_field_values(spark, base).where(F.col("value_type") == "number")


def metric_field_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, min, max and mean of each numeric field per metric name."""
    return numeric_fields(spark, base).groupBy("name", "field").agg(
        F.count(F.lit(1)).alias("values"),
        F.min("value_double").alias("min_value"),
        F.max("value_double").alias("max_value"),
        F.avg("value_double").alias("mean_value"),
    )


def metric_field_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p95, p99 of each numeric field per metric name (rank error 0.01%)."""
    q = numeric_fields(spark, base).groupBy("name", "field").agg(
        F.count(F.lit(1)).alias("values"), approx_quantiles(F.col("value_double"), [0.5, 0.95, 0.99]).alias("_q")
    )
    return q.select("name", "field", "values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def metric_latest_by_host(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading per (name, host_ip) by payload time, then topic, partition, offset."""
    d = decoded(log(spark, base), on_error="drop").withColumn("host_ip", F.col("tags")["host_ip"])
    d = d.where(F.col("name").isNotNull() & F.col("timestamp").isNotNull() & F.col("host_ip").isNotNull())
    return latest_by_key(
        d,
        ["name", "host_ip"],
        ["timestamp", "topic", "partition", "offset"],
        ["timestamp", "fields", "topic", "partition", "offset"],
    ).select("name", "host_ip", "timestamp", "fields", "topic", "partition", "offset")


def metric_hosts_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct reporting hosts per metric name."""
    d = decoded(log(spark, base), on_error="drop").select("name", F.col("tags")["host_ip"].alias("host_ip"))
    d = d.where(F.col("name").isNotNull() & F.col("host_ip").isNotNull())
    return d.groupBy("name").agg(approx_distinct(F.col("host_ip")).cast("long").alias("hosts"))


def usage_readings(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    """Readings of used_percent from node-metrics: (host_ip, timestamp, partition, offset, name, used), decoded once and stored."""
    used = F.col("fields")["used_percent"]
    host = F.col("tags")["host_ip"]
    readings = decoded(of_topic(log(spark, base), NODE_TOPIC), on_error="drop").where(
        F.col("name").isin(names) & host.isNotNull() & F.col("timestamp").isNotNull() & (kind(used) == "number")
    )
    columns = [host.alias("host_ip"), "timestamp", "partition", "offset", "name", F.try_variant_get(used, "$", "double").alias("used")]
    return store_rows(readings.select(*columns), "usage_readings")


def metric_high_usage_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Per host, two directly consecutive memory readings both at or above 90% used."""
    readings = usage_readings(spark, base, ["mem"])
    m = match_sequence(
        readings,
        [("a", F.col("used") >= HIGH_USAGE), ("b", F.col("used") >= HIGH_USAGE)],
        ["timestamp", "partition", "offset"],
        ["partition", "offset", "used"],
        ["host_ip"],
    )
    return m.select(
        "host_ip",
        F.col("a.partition").alias("first_partition"),
        F.col("a.offset").alias("first_offset"),
        F.col("b.partition").alias("second_partition"),
        F.col("b.offset").alias("second_offset"),
        F.col("a.used").alias("first_used_percent"),
        F.col("b.used").alias("second_used_percent"),
    )


def host_cpu_with_memory(spark: SparkSession, base: str) -> DataFrame:
    """Each CPU reading beside the memory reading that its host had at that moment, however old; null if there was none."""
    readings = usage_readings(spark, base, ["cpu", "mem"])
    found = with_latest(readings, F.col("name") == "mem", ["host_ip"], ["timestamp", "partition", "offset"], ["used"], "memory")
    return found.select(
        "partition", "offset", "host_ip", "timestamp", F.col("used").alias("cpu_used_percent"),
        F.col("memory.timestamp").alias("mem_timestamp"), F.col("memory.used").alias("mem_used_percent"),
    )


def milliseconds_between(earlier: Column, later: Column) -> Column:
    """The difference of two times in milliseconds; one beyond 64 bits counts as the longest or shortest that fits."""
    most = F.when(later > earlier, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    return F.coalesce(F.try_subtract(later, earlier), F.when(earlier.isNotNull() & later.isNotNull(), most))


def metric_late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose payload time is more than a minute before their broker time."""
    d = decoded(log(spark, base), extra=("broker_timestamp",), on_error="drop").where(F.col("timestamp").isNotNull())
    broker_ms = F.unix_millis("broker_timestamp")
    out = d.select(
        "topic", "partition", "offset", "name",
        F.col("timestamp").alias("payload_ms"), broker_ms.alias("broker_ms"),
        milliseconds_between(F.col("timestamp"), broker_ms).alias("delay_ms"),
    )
    return out.where(F.col("delay_ms") > LATE_AFTER_MS)


def hot_hosts_approx(spark: SparkSession, base: str) -> DataFrame:
    """Hosts sending more than 2% of decoded messages, from bounded summaries."""
    d = decoded(log(spark, base), on_error="drop").select(F.col("tags")["host_ip"].alias("host_ip"))
    return heavy_hitters(d, "host_ip", support=0.02)


def index_bulk_requests(spark: SparkSession, base: str) -> DataFrame:
    """The bulk requests that index node-metrics documents: at most 40 actions each, from 5 writers."""
    from kelpflow.sinks.index import BULK_SIZE, WRITERS, bulk_requests

    docs = metrics_to_index(spark, base)
    return bulk_requests(docs, "index", "document", ("partition", "offset"), None, BULK_SIZE, WRITERS)


# DuckDB statement stating replay_metrics_from_time's result: a per-partition seek, not a filter.
REPLAY_METRICS_FROM_TIME_SQL = """
with s as (select "partition", min("offset") as start_offset from metric_log
           where topic = 'node-metrics' and "timestamp" >= timestamptz '2024-03-08 00:00:00+00' group by all)
select l."partition", l."offset", l."timestamp" at time zone 'UTC' as "timestamp", l.value
from metric_log l join s on s."partition" = l."partition"
where l.topic = 'node-metrics' and l."offset" >= s.start_offset
"""


def read_metrics(
    spark: SparkSession, bootstrap_servers: str, topic: str, start_ms: int | None = None, on_error: str = "fail"
) -> DataFrame:
    """A live metric topic as typed rows, optionally starting each partition at a time."""
    from kelpflow.sources.logs import read_topic

    return decoded(read_topic(spark, bootstrap_servers, topic, start_ms), on_error, ("broker_timestamp",))


SILENCE_MS = 10 * 60 * 1000


def metric_reporting_gaps(spark: SparkSession, base: str, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Silences: two consecutive messages of a host more than ``silence_ms`` apart by payload time.

    Messages are decoded rows of both topics with host_ip and timestamp,
    ordered per host by (timestamp, topic, partition, offset); a host sending
    a tenth of all messages is split over time ranges. One row per gap:
    host_ip, the two messages' positions, their times and the gap in ms.
    """
    from kelpflow.operators.sequence import with_previous

    place = ["timestamp", "topic", "partition", "offset"]
    msgs = decoded(log(spark, base), on_error="drop").select(F.col("tags")["host_ip"].alias("host_ip"), *place)
    msgs = store_rows(msgs.where(F.col("host_ip").isNotNull() & F.col("timestamp").isNotNull()), "reporting_gaps")
    paired = with_previous(msgs, place, ["host_ip"], place)
    gap = milliseconds_between(F.col("previous_timestamp"), F.col("timestamp"))
    return paired.where(gap > silence_ms).select(
        "host_ip",
        F.col("previous_topic").alias("before_topic"),
        F.col("previous_partition").alias("before_partition"),
        F.col("previous_offset").alias("before_offset"),
        F.col("previous_timestamp").alias("before_ms"),
        F.col("topic").alias("after_topic"),
        F.col("partition").alias("after_partition"),
        F.col("offset").alias("after_offset"),
        F.col("timestamp").alias("after_ms"),
        gap.alias("gap_ms"),
    )
