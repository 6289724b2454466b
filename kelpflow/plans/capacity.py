"""Memory of whole clusters over time, from the readings of their hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.functions.jsonval import kind
from kelpflow.plans.metrics import NODE_TOPIC, decoded, log
from kelpflow.sources.logs import of_topic

STEP_MS = 5 * 60 * 1000
VALID_MS = 60 * 60 * 1000


def memory_readings(logs: DataFrame) -> DataFrame:
    """(host_ip, cluster, timestamp, partition, offset, used, max) of memory messages whose two figures are numbers."""
    host, used, most = F.col("tags")["host_ip"], F.col("fields")["used"], F.col("fields")["max"]
    sent = decoded(of_topic(logs, NODE_TOPIC), on_error="drop").where(
        (F.col("name") == "mem") & host.isNotNull() & F.col("timestamp").isNotNull() & (kind(used) == "number") & (kind(most) == "number")
    )
    number = lambda v: F.try_variant_get(v, "$", "double")
    return sent.select(
        host.alias("host_ip"), F.col("tags")["cluster"].alias("cluster"), "timestamp", "partition", "offset", number(used).alias("used"), number(most).alias("max")
    )


def cluster_memory(readings: DataFrame, step_ms: int = STEP_MS, valid_ms: int = VALID_MS) -> DataFrame:
    """(instant, cluster, hosts, used, max, used_percent) at every multiple of ``step_ms`` at which a host counts.

    A host counts with its latest reading at or before the instant unless that is more than ``valid_ms`` old, and in the
    cluster that this reading names. Of the readings between two instants only a host's latest is kept; it is then given
    to each instant up to its end. Both steps are partial aggregates, so a busy host is reduced before it is shuffled.
    """
    whole, over = F.expr(f"timestamp div {step_ms}L"), F.col("timestamp") % step_ms  # both round towards zero, so nothing overflows
    first = whole + F.when(over > 0, 1).otherwise(0)
    last = F.least(whole + F.floor((over + valid_ms) / step_ms), F.lit((2**63 - 1) // step_ms))
    state = F.max_by(F.struct(last.alias("last"), "cluster", "used", "max"), F.struct("timestamp", "partition", "offset"))
    kept = readings.groupBy("host_ip", first.alias("first")).agg(state.alias("state")).where("first <= state.last")
    held = kept.select("host_ip", "first", "state", F.explode(F.sequence("first", "state.last")).alias("place"))
    states = held.groupBy("host_ip", "place").agg(F.max_by("state", "first").alias("state"))
    sums = states.groupBy((F.col("place") * step_ms).alias("instant"), F.col("state.cluster").alias("cluster")).agg(
        F.count("*").alias("hosts"), F.sum("state.used").alias("used"), F.sum("state.max").alias("max")
    )
    return sums.withColumn("used_percent", F.when(F.col("max") != 0, 100 * F.col("used") / F.col("max")))


def cluster_memory_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Memory that each cluster had and used, every five minutes; hosts silent for over an hour don't count."""
    return cluster_memory(memory_readings(log(spark, base)))
