"""Streams that deliver decoded messages to external systems.

Each function takes a stream of log rows (a live topic from
``sources.logs.read_topic`` or a stored log read with
``sources.tables.stream_table``) and starts a query that resumes from
``checkpoint``. A batch replayed after a failure is sent again, which is
harmless for hash writes, index writes with ids and keyed-table upserts;
inserts into a database skip batches that it already holds.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelpflow.functions.records import decode_product_values, decode_student_values, rows_where
from kelpflow.plans.metrics import doc_id, index_rows
from kelpflow.plans.products import HASH_NAME
from kelpflow.plans.students import ROW, insertable
from kelpflow.sinks.hash import write_hash
from kelpflow.sinks.index import BULK_SIZE, WRITERS, write_index
from kelpflow.sinks.jdbc import insert_once
from kelpflow.sinks.tables import read_current


log = logging.getLogger(__name__)


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def topic_to_table(
    logs: DataFrame, url: str, table: str, checkpoint: str, properties: dict[str, str] | None = None,
    on_error: str = "fail", rejects_path: str | None = None, batch_size: int = 1000, available_now: bool = False,
) -> StreamingQuery:
    """Insert every valid student message into a JDBC table, once even if its batch is repeated after a failure.

    Under ``"drop"`` invalid messages are skipped and their number is logged for
    each batch; with ``rejects_path`` they are written there with their reason.
    """
    decoded = decode_student_values(logs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        batch = batch.observe(seen, F.count_if(F.col("reason").isNotNull()).alias("skipped"))
        good = rows_where(batch, F.col("reason").isNull(), ROW) if on_error == "drop" else _checked(batch)
        load = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")  # kept in the checkpoint
        if not insert_once(good, url, table, load, batch_id, properties, batch_size):
            return
        if seen.get["skipped"]:
            log.warning("batch %d: skipped %d invalid student messages", batch_id, seen.get["skipped"])
        if rejects_path:
            bad = rows_where(batch, F.col("reason").isNotNull(), ["partition", "offset", "reason", "value"])
            bad.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")

    return _start(decoded, handle, checkpoint, available_now)


def store_rejects(
    logs: DataFrame, decode: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append each message that ``decode`` gives a reason against to files, once, with its position and that reason.

    It runs beside a delivery that skips such messages and has a checkpoint of its own.
    """
    bad = rows_where(decode(logs), F.col("reason").isNotNull(), ["topic", "partition", "offset", "reason", "value"])
    w = bad.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def _checked(batch: DataFrame) -> DataFrame:
    stop = F.raise_error(F.concat(F.lit("invalid student message: "), F.col("reason")))
    return rows_where(batch, F.col("reason").isNull(), ROW, stop)


def metrics_to_index(
    logs: DataFrame, sender_factory: Callable[[], Callable[[str], None]], checkpoint: str, prefix: str = "metrics",
    with_ids: bool = False, on_error: str = "fail", bulk_size: int = BULK_SIZE, writers: int = WRITERS,
    available_now: bool = False, mapping_type: str | None = None,
) -> StreamingQuery:
    """Index every valid metric message into ``<prefix>_<name>`` in bulk requests.

    With ``with_ids`` each document's id is its log position, so a replay
    overwrites instead of duplicating. A start time is given to the source
    (``read_topic(..., starting_timestamp_ms=...)``); after a stop the query
    resumes from its checkpoint, not from that time.
    """
    docs = index_rows(logs, prefix, on_error)
    if with_ids:
        docs = docs.withColumn("doc_id", doc_id(F.col("topic"), F.col("partition"), F.col("offset")))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        write_index(batch, sender_factory, id_col="doc_id" if with_ids else None, bulk_size=bulk_size, writers=writers, mapping_type=mapping_type)

    return _start(docs, handle, checkpoint, available_now)


def prices_to_hash(
    logs: DataFrame, client_factory: Callable[[], object], checkpoint: str, hash_name: str = HASH_NAME,
    on_error: str = "fail", available_now: bool = False,
) -> StreamingQuery:
    """Keep each product's latest price in one hash.

    The winner per id (greatest broker timestamp, partition, offset) is kept
    in the aggregation state across micro-batches, so a late message never
    replaces a newer price; each batch writes the fields whose winner it
    touched.
    """
    d = decode_product_values(logs)
    if on_error == "drop":
        counted = rows_where(d, F.col("reason").isNull(), ["timestamp", "partition", "offset", "id", "price"])
    else:
        stop = F.raise_error(F.concat(F.lit("invalid product message: "), F.col("reason")))
        counted = rows_where(d, F.col("reason").isNull(), ["timestamp", "partition", "offset", "id", "price"], stop)
    winners = counted.groupBy("id").agg(
        F.max_by(F.struct("price", "timestamp", "partition", "offset"), F.struct("timestamp", "partition", "offset")).alias("_w")
    ).select(F.col("id").cast("string").alias("field"), F.col("_w.price").cast("string").alias("value"))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        write_hash(batch, hash_name, client_factory)

    return _start(winners, handle, checkpoint, available_now, "update")


def students_upsert(
    spark: SparkSession, logs: DataFrame, table_path: str, checkpoint: str, available_now: bool = False, on_error: str = "fail"
) -> StreamingQuery:
    """Maintain a table keyed by id from student messages.

    The latest message per id is kept in aggregation state; each batch's
    changed rows replace their ids in the stored table, written as version
    ``batch_id``. A replayed batch rewrites the same version from the one
    before it, so the table never holds an id twice.
    """
    msgs = insertable(logs, on_error)
    latest = msgs.groupBy("id").agg(
        F.max_by(F.struct("name", "password", "age", "partition", "offset"), F.struct("timestamp", "partition", "offset")).alias("_w")
    ).select("id", "_w.name", "_w.password", "_w.age", "_w.partition", "_w.offset")

    def handle(batch: DataFrame, batch_id: int) -> None:
        old = read_current(spark, table_path, below=batch_id)
        changed = batch.select("id", "name", "password", "age", "partition", "offset")
        if old is None:
            merged = changed
        else:
            merged = old.join(changed.select("id"), "id", "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(f"{table_path}/version={batch_id}")

    return _start(latest, handle, checkpoint, available_now, "update")


def republish_metrics(
    logs: DataFrame, checkpoint: str, topic: str = "metrics-clean", bootstrap_servers: str | None = None,
    path: str | None = None, on_error: str = "drop", available_now: bool = False,
) -> StreamingQuery:
    """Re-encode every valid metric message as canonical JSON with no key.

    With ``bootstrap_servers`` the records go to ``topic`` (Kafka connector
    needed); otherwise they are appended exactly once as files under ``path``.
    """
    from kelpflow.functions.records import metric_document
    from kelpflow.plans.metrics import decoded

    d = decoded(logs, on_error)
    records = d.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        metric_document(F.col("name"), F.col("timestamp"), F.col("fields"), F.col("tags")).alias("value"),
    )
    w = records.writeStream.option("checkpointLocation", checkpoint)
    if bootstrap_servers:
        w = w.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    else:
        w = w.format("parquet").option("path", path)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()
