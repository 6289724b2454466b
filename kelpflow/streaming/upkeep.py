"""Stored tables that streams keep up to date: hourly metric figures and the product catalogue.

Both keep partial results that can be merged in any order and grouping. A micro-batch is reduced first; then only the
hours or id ranges that it touches are read, merged and written again. A batch repeated after a stop starts from the
same stored state and replaces its first attempt, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelpflow.functions.records import PRODUCT_COLUMNS, decode_product_values, keep_valid, product_decode_ok
from kelpflow.plans.metrics import decoded, field_values
from kelpflow.sinks.tables import merge_parts, read_parts

HOUR_MS = 3_600_000
#: The catalogue is cut into this many parts by a hash of the id.
ID_PARTS = 64
MEMBERS = [c for c in PRODUCT_COLUMNS if c != "id"]
ROLLUP_COLUMNS = "name string, host_ip string, field string, hour_start long, values long, min_value double, max_value double, mean_value double"


def keep_merged(
    stream: DataFrame, store: str, checkpoint: str, part: str, reduce: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame], every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the table at ``store``; ``every`` (such as "10 seconds") keeps the job running."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = reduce(batch).persist()
        merge_parts(batch.sparkSession, store, part, batch_id, new, merge)
        new.unpersist()

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (w.trigger(processingTime=every) if every else w.trigger(availableNow=True)).start()


def hourly_figures(logs: DataFrame) -> DataFrame:
    """Numeric fields of valid metric messages per host, field and UTC hour of the message's own time, as partial results."""
    numbers = field_values(decoded(logs, on_error="drop")).where("value_type = 'number'").dropna(subset=["name", "host_ip", "timestamp"])
    # pmod rounds down for times before 1970 too; where the hour would begin below 64 bits, it begins at the least value.
    over = F.pmod("timestamp", F.lit(HOUR_MS))
    hour = F.when(F.col("timestamp") < F.lit(-(2**63)) + over, F.lit(-(2**63))).otherwise(F.col("timestamp") - over)
    value = F.col("value_double")
    return numbers.groupBy("name", "host_ip", "field", hour.alias("hour_start")).agg(
        F.count("*").alias("values"), F.min(value).alias("min_value"), F.max(value).alias("max_value"), F.sum(value).alias("total")
    )


def merge_figures(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name", "host_ip", "field", "hour_start").agg(
        F.sum("values").alias("values"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.sum("total").alias("total")
    )


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The stored figures (name, host_ip, field, hour_start, values, min_value, max_value, mean_value)."""
    rows = read_parts(spark, store, "hour_start")
    if rows is None:
        return spark.createDataFrame([], ROLLUP_COLUMNS)
    return rows.select(
        "name", "host_ip", "field", F.col("hour_start").cast("long"), "values", "min_value", "max_value", (F.col("total") / F.col("values")).alias("mean_value")
    )


def product_record_values(logs: DataFrame) -> DataFrame:
    """Decoded product messages whose ``reason`` is set only if they aren't product records at all."""
    d = decode_product_values(logs)
    return d.withColumn("reason", F.when(~product_decode_ok(F.col("reason")), F.col("reason")))


def latest_given(rows: DataFrame, member: Callable[[str], Column]) -> DataFrame:
    """Per id the latest message's place, and each member with the place of the latest message that gives it."""
    return rows.groupBy("id", "id_part").agg(F.max("latest").alias("latest"), *[F.max(member(m)).alias(m) for m in MEMBERS])


def given_members(logs: DataFrame) -> DataFrame:
    """What product messages say of each id, reduced to the latest value of each member that is sent and not null."""
    columns = ["timestamp", "partition", "offset", *PRODUCT_COLUMNS, "status_given", "type_given"]
    records = keep_valid(product_record_values(logs), "drop", "product", columns).where(F.col("id").isNotNull())
    place = F.struct("timestamp", "partition", "offset")
    records = records.withColumns({"latest": place, "id_part": F.pmod(F.hash("id"), F.lit(ID_PARTS))})

    def member(name: str) -> Column:
        given = F.col(f"{name}_given") if f"{name}_given" in columns else F.col(name).isNotNull()
        return F.when(given, F.struct(F.col("latest").alias("at"), F.col(name).alias("value")))

    return latest_given(records, member)


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The stored catalogue: id, updated_at and the twelve members; status and type are 0 if never given."""
    rows = read_parts(spark, store, "id_part")
    if rows is None:
        rows = given_members(spark.createDataFrame([], "value binary, timestamp timestamp, partition int, offset long"))
    values = [F.coalesce(F.col(m)["value"], F.lit(0)).alias(m) if m in ("status", "type") else F.col(m)["value"].alias(m) for m in MEMBERS]
    return rows.select("id", F.col("latest.timestamp").alias("updated_at"), *values)


def keep_hourly_rollup(logs: DataFrame, store: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    return keep_merged(logs, store, checkpoint, "hour_start", hourly_figures, merge_figures, every)


def keep_catalog(logs: DataFrame, store: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    return keep_merged(logs, store, checkpoint, "id_part", given_members, lambda rows: latest_given(rows, F.col), every)
