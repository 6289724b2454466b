"""Streaming jobs over landed tables, runnable from the command line.

Each job reads its input table as a file stream, keeps its state in the
checkpoint folder and appends to exactly-once parquet output, so a stopped
job restarted with the same folders continues where it stopped. The
``(spark, base)`` functions run a job to the end of the available input in a
fresh folder below ``spark.checkpoint.dir`` and return the output table.

    python -m kelpflow.streaming.jobs word_count_stream --source DIR --checkpoint DIR [--output DIR] [--console]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.functions import events as ev
from kelpflow.functions.records import decode_metric_values
from kelpflow.functions.text import utc_day, utc_hour
from kelpflow.plans.words import tokens_of
from kelpflow.session import run_folder
from kelpflow.sinks.index import BULK_SIZE, WRITERS
from kelpflow.sinks.topic import write_console
from kelpflow.sources.appended import stream_appended_lines
from kelpflow.sources.logs import LOG_COLUMNS
from kelpflow.sources.socket import read_socket
from kelpflow.sources.tables import stream_table
from kelpflow.streaming import upkeep
from kelpflow.streaming.alerts import alerts_step
from kelpflow.streaming.deadlines import numbered_socket_lines, unanswered_requests
from kelpflow.streaming.delivery import store_rejects
from kelpflow.streaming.landing import land_lines
from kelpflow.streaming.ordered import run_in_order
from kelpflow.streaming.running import count_step, doubling_step, totals_updates
from kelpflow.streaming.runner import drain, to_console, to_files
from kelpflow.streaming.sessions import read_sessions, session_step

LOG_TABLES = ["metric_log", "student_log", "product_log"]


def word_count_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False, **waits):
    """Running counts; ``waits`` are the ``delay`` and ``every`` of ``ordered.run_in_order``, as in the jobs below."""
    return [run_in_order(stream_table(spark, source, "text_lines"), "line_no", count_step, checkpoint, None if console else output, **waits)]


def word_reduce_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False, **waits):
    return [run_in_order(stream_table(spark, source, "text_lines"), "line_no", doubling_step, checkpoint, None if console else output, **waits)]


def word_totals_stream_job(spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False):
    """Totals in update mode; each micro-batch's changed totals land under ``batch=<id>``.

    Writing a batch replaces its own folder, so a batch replayed after a
    failure overwrites its first attempt.
    """
    totals = totals_updates(stream_table(spark, source, "text_lines"))
    if console:
        return [to_console(totals, checkpoint, "update")]

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    q = (
        totals.writeStream.outputMode("update")
        .foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The current total per word: the value from the latest batch that changed it."""
    updates = spark.read.parquet(output)
    return updates.groupBy("word").agg(F.max_by("total", "batch").alias("total"))


def hourly_totals_job(spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False):
    """Each micro-batch's word counts by the hour in which lines were received, under ``batch=<id>``.

    Counts of all batches add up, so a line counts in its own hour however late it is read, and no state is held.
    """
    lines = stream_table(spark, source, "text_lines")

    def land(batch: DataFrame, batch_id: int) -> None:
        words = tokens_of(batch, ("received_at",)).groupBy(utc_hour(F.col("received_at")).alias("window_start"), "word")
        counts = words.agg(F.count(F.lit(1)).alias("total"), F.max("received_at").alias("latest"))
        if console:
            write_console(counts.select("window_start", "word", "total"))
        else:
            counts.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return [lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()]


def hourly_totals(spark: SparkSession, output: str, delay: str | None = None) -> DataFrame:
    """Word totals per hour (window_start, word, total).

    With ``delay`` (such as ``"2 hours"``) only hours that ended that long before the latest line are given out: the
    watermark decides when an hour is shown, never whether a line counts.
    """
    counts = spark.read.parquet(output)
    if delay:
        watermark = counts.agg(F.max("latest")).first()[0]
        counts = counts.where(F.col("window_start") + F.expr("interval 1 hour") <= F.lit(watermark) - F.expr(f"interval {delay}"))
    return counts.groupBy("window_start", "word").agg(F.sum("total").alias("total"))


def event_stream(spark: SparkSession, source: str) -> DataFrame:
    return stream_table(spark, source, "event_lines").select("seq", "stream", "received_at", "value")


def sequence_alerts_stream_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False, by_stream: bool = True, **waits,
):
    return [run_in_order(event_stream(spark, source), "seq", alerts_step(by_stream), checkpoint, None if console else output, **waits)]


def event_sessions_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False, lines: DataFrame | None = None,
    start: str = "login", end: str = "logout", **waits,
):
    """Sessions as they end; ``lines`` takes the place of the stored event lines. Open ones are kept with the checkpoint."""
    events = event_stream(spark, source) if lines is None else lines
    return [run_in_order(events, "received_at", session_step(start, end), checkpoint, None if console else output, **waits)]


def unanswered_events_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False, lines: DataFrame | None = None,
    every: str | None = None, **options,
):
    """Requests without a reply in time; ``options`` are those of ``deadlines.unanswered_requests``.

    ``lines`` takes the place of the stored event lines, and ``every`` (such as "1 second") keeps the job running.
    """
    alerts = unanswered_requests(event_stream(spark, source) if lines is None else lines, **options)
    if console:
        return [to_console(alerts, checkpoint, processing_time=every)]
    return [to_files(alerts, output, checkpoint, processing_time=every)]


def metrics_hourly_rollup_job(spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False):
    """Hourly metric figures in ``output/rollup``; messages that do not decode in ``output/rejects``."""
    logs = stream_table(spark, source, "metric_log")
    return [
        upkeep.keep_hourly_rollup(logs, f"{output}/rollup", f"{checkpoint}/rollup"),
        store_rejects(logs, decode_metric_values, f"{output}/rejects", f"{checkpoint}/rejects", available_now=True),
    ]


def product_catalog_merged_job(spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False):
    """The merged product catalogue in ``output/catalog``; messages that do not decode in ``output/rejects``."""
    logs = stream_table(spark, source, "product_log")
    return [
        upkeep.keep_catalog(logs, f"{output}/catalog", f"{checkpoint}/catalog"),
        store_rejects(logs, upkeep.product_record_values, f"{output}/rejects", f"{checkpoint}/rejects", available_now=True),
    ]


def events_to_table_job(spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False):
    """Parsed events by UTC day into ``output/events``; rejected lines into ``output/rejects``."""
    raw = event_stream(spark, source)
    parsed = ev.parse_event_lines(raw, "drop").select(
        "seq", "stream", "received_at", "id", "name", utc_day(F.col("received_at")).alias("day")
    )
    rejects = ev.event_line_rejects(raw.drop("received_at"))
    return [
        to_files(parsed, f"{output}/events", f"{checkpoint}/events", ["day"]),
        to_files(rejects, f"{output}/rejects", f"{checkpoint}/rejects"),
    ]


def archive_topics_job(spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False):
    """The raw logs, bytes unchanged, into files partitioned by topic and UTC day."""
    logs = None
    for t in LOG_TABLES:
        s = stream_table(spark, source, t).select(*LOG_COLUMNS)
        logs = s if logs is None else logs.unionByName(s)
    landed = logs.select(
        "topic", "partition", "offset", "timestamp", "timestampType", "key", "value", utc_day(F.col("timestamp")).alias("day")
    )
    return [to_files(landed, output, checkpoint, ["topic", "day"])]


def topic_tail_job(
    spark: SparkSession, source: str, output: str, checkpoint: str, console: bool = False, topic: str = "node-metrics"
):
    """Every message of one topic of the stored metric log as text, keys ignored."""
    from kelpflow.functions.jsonval import value_text

    msgs = stream_table(spark, source, "metric_log").where(F.col("topic") == topic)
    text = msgs.select("partition", "offset", value_text(F.col("value")).alias("value_text"))
    return [to_console(text, checkpoint) if console else to_files(text, output, checkpoint)]


JOBS: dict[str, Callable] = {
    "topic_tail": topic_tail_job,
    "word_count_stream": word_count_stream_job,
    "word_reduce_stream": word_reduce_stream_job,
    "word_totals_stream": word_totals_stream_job,
    "stream_word_totals_windowed": hourly_totals_job,
    "sequence_alerts_by_stream": sequence_alerts_stream_job,
    "sequence_alerts": lambda spark, src, out, ckpt, console=False, **waits: sequence_alerts_stream_job(
        spark, src, out, ckpt, console, by_stream=False, **waits
    ),
    "event_sessions": event_sessions_job,
    "unanswered_events": unanswered_events_job,
    "metrics_hourly_rollup": metrics_hourly_rollup_job,
    "product_catalog_merged": product_catalog_merged_job,
    "events_to_table": events_to_table_job,
    "archive_topics": archive_topics_job,
}


#: Jobs that work on lines in order and can wait for late ones.
ORDERED = ["word_count_stream", "word_reduce_stream", "sequence_alerts_by_stream", "sequence_alerts", "event_sessions"]


def run(spark: SparkSession, job: str, source: str, output: str, checkpoint: str, console: bool = False, **options) -> None:
    for q in JOBS[job](spark, source, output, checkpoint, console, **options):
        drain(q)


def _run_fresh(spark: SparkSession, job: str, base: str) -> str:
    folder = run_folder(spark, job)
    run(spark, job, base, f"{folder}/out", f"{folder}/checkpoint")
    return f"{folder}/out"


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running word count over the text stream, one row per token."""
    return spark.read.parquet(_run_fresh(spark, "word_count_stream", base)).drop("batch")


def word_reduce_stream(spark: SparkSession, base: str) -> DataFrame:
    """The doubling reduce over the text stream, one row per token."""
    return spark.read.parquet(_run_fresh(spark, "word_reduce_stream", base)).drop("batch")


def word_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-word totals kept by a stream in update mode."""
    return latest_totals(spark, _run_fresh(spark, "word_totals_stream", base))


def stream_word_totals_windowed(spark: SparkSession, base: str) -> DataFrame:
    """Word totals per hour of receipt from the text stream."""
    return hourly_totals(spark, _run_fresh(spark, "stream_word_totals_windowed", base))


def sequence_alerts_by_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-stream sequence alerts from the event stream."""
    return spark.read.parquet(_run_fresh(spark, "sequence_alerts_by_stream", base)).drop("batch")


def event_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every session from 'login' to 'logout' of an id in a stream, open ones included."""
    folder = run_folder(spark, "event_sessions")
    run(spark, "event_sessions", base, f"{folder}/out", f"{folder}/checkpoint")
    return read_sessions(spark, f"{folder}/out", f"{folder}/checkpoint")


def unanswered_events(spark: SparkSession, base: str) -> DataFrame:
    """Every 'ping' event without a 'pong' in its stream within 30 minutes."""
    return spark.read.parquet(_run_fresh(spark, "unanswered_events", base))


def metrics_hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The hourly figures that the metric stream leaves."""
    return upkeep.read_rollup(spark, f"{_run_fresh(spark, 'metrics_hourly_rollup', base)}/rollup")


def product_catalog_merged(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue that the product stream leaves."""
    return upkeep.read_catalog(spark, f"{_run_fresh(spark, 'product_catalog_merged', base)}/catalog")


def events_to_table(spark: SparkSession, base: str) -> DataFrame:
    """The day-partitioned event table landed by the stream."""
    out = _run_fresh(spark, "events_to_table", base)
    return spark.read.parquet(f"{out}/events").select("seq", "stream", "received_at", "id", "name", "day")


def archive_topics(spark: SparkSession, base: str) -> DataFrame:
    """The archive of the three logs landed by the stream."""
    out = _run_fresh(spark, "archive_topics", base)
    return spark.read.parquet(out).select(
        "topic", "partition", "offset", "timestamp", "timestampType", "key", "value", "day"
    )


DELIVERY = {"topic_to_table": "student_log", "metrics_to_index": "metric_log", "prices_to_hash": "product_log", "students_upsert": "student_log"}


def _log_stream(spark: SparkSession, args) -> DataFrame:
    from kelpflow.sources.logs import read_topic

    if args.bootstrap:
        start = int(args.start_ms) if args.start_ms else None
        return read_topic(spark, args.bootstrap, args.topic, start)
    logs = stream_table(spark, args.source, DELIVERY[args.job])
    return logs.where(F.col("topic") == args.topic) if args.topic else logs


def _deliver(spark: SparkSession, args) -> None:
    import os

    from kelpflow.functions.records import decode_product_values, decode_student_values
    from kelpflow.sinks.hash import redis_client_factory
    from kelpflow.sinks.index import http_bulk_sender
    from kelpflow.streaming import delivery

    logs = _log_stream(spark, args)
    mode = "drop" if args.drop else "fail"
    once = not args.bootstrap  # a stored log is drained and the job stops
    queries = []
    decode = {
        "metrics_to_index": decode_metric_values, "prices_to_hash": decode_product_values, "students_upsert": decode_student_values,
    }.get(args.job)
    if args.rejects and decode:  # started first, so that it reads all that the delivery reads
        queries.append(delivery.store_rejects(logs, decode, args.rejects, f"{args.checkpoint}/rejects", once))
    if args.job == "topic_to_table":
        props = {"user": args.user or "", "password": os.environ.get(args.password_env or "", "")}
        q = delivery.topic_to_table(
            logs, args.jdbc_url, args.table, args.checkpoint, props, mode, args.rejects, available_now=once
        )
    elif args.job == "metrics_to_index":
        hosts = args.hosts.split(",")
        q = delivery.metrics_to_index(
            logs, lambda: http_bulk_sender(hosts), args.checkpoint, args.prefix, args.with_ids, mode, args.bulk_size, args.writers, available_now=once,
            mapping_type=args.mapping_type,
        )
    elif args.job == "prices_to_hash":
        q = delivery.prices_to_hash(
            logs, redis_client_factory(args.redis_host, args.redis_port), args.checkpoint, args.hash, mode, available_now=once
        )
    else:
        q = delivery.students_upsert(spark, logs, args.output, args.checkpoint, once, mode)
    for query in [q, *queries]:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a kelpflow streaming job.")
    parser.add_argument("job", choices=sorted([*JOBS, *DELIVERY, "land_socket_lines", "land_appended_lines"]))
    parser.add_argument("--source", help="folder holding the input tables (stored logs)")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder; reuse it to resume")
    parser.add_argument("--output", help="output folder (not needed with --console)")
    parser.add_argument("--console", action="store_true", help="print rows instead of writing files")
    parser.add_argument("--host", help="land_socket_lines, unanswered_events: host to receive lines from")
    parser.add_argument("--port", type=int, help="land_socket_lines: its port")
    parser.add_argument("--bootstrap", help="broker addresses, to read a live topic")
    parser.add_argument("--topic", help="topic to read")
    parser.add_argument("--start-ms", help="start each partition at its first offset at or after this time")
    parser.add_argument("--drop", action="store_true", help="skip invalid messages instead of failing")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--table")
    parser.add_argument("--user")
    parser.add_argument("--password-env", help="environment variable holding the database password")
    parser.add_argument("--rejects", help="folder for rejected messages and their reasons")
    parser.add_argument("--hosts", help="comma-separated index service URLs")
    parser.add_argument("--prefix", default="metrics")
    parser.add_argument("--bulk-size", type=int, default=BULK_SIZE, help="most documents in a request to the index")
    parser.add_argument("--writers", type=int, default=WRITERS, help="tasks that send requests at the same time")
    parser.add_argument("--with-ids", action="store_true", help="index with log-position ids")
    parser.add_argument("--mapping-type", help="metrics_to_index: type of the documents, for index services up to version 6")
    parser.add_argument("--request", default="ping", help="unanswered_events: name of the events that want a reply")
    parser.add_argument("--reply", default="pong", help="unanswered_events: name of the events that answer")
    parser.add_argument("--limit", type=float, default=1800, help="unanswered_events: seconds in which a reply counts")
    parser.add_argument("--delay", type=float, help="unanswered_events, event_sessions: seconds by which lines may come late; other ordered jobs: line numbers")
    parser.add_argument("--every", help="ordered jobs: keep running and look for lines this often, such as '10 seconds'")
    parser.add_argument("--start-name", default="login", help="event_sessions: name of the events that open a session")
    parser.add_argument("--end-name", default="logout", help="event_sessions: name of the events that end one")
    parser.add_argument("--redis-host")
    parser.add_argument("--redis-port", type=int, default=6379)
    parser.add_argument("--hash", default="product_price")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"kelpflow-{args.job}").getOrCreate()
    if args.job in DELIVERY:
        _deliver(spark, args)
    elif args.job == "land_socket_lines":
        land_lines(read_socket(spark, args.host, args.port), args.output, args.checkpoint, dealt=True).awaitTermination()
    elif args.job == "land_appended_lines":
        land_lines(stream_appended_lines(spark, args.source), args.output, args.checkpoint, available_now=not args.every).awaitTermination()
    elif args.job == "unanswered_events":
        live = numbered_socket_lines(read_socket(spark, args.host, args.port)) if args.host else None
        queries = unanswered_events_job(
            spark, args.source, args.output, args.checkpoint, args.console, live, "1 second" if args.host else None,
            request=args.request, reply=args.reply, limit_seconds=args.limit, delay_seconds=args.delay or 0,
        )
        for q in queries:
            drain(q)
    elif args.job in ORDERED:
        options = {"delay": None if args.delay is None else round(args.delay), "every": args.every}
        if args.job == "event_sessions":
            options |= {"start": args.start_name, "end": args.end_name, "delay": None if args.delay is None else round(args.delay * 1e6)}
            if args.host:
                live = numbered_socket_lines(read_socket(spark, args.host, args.port))
                options |= {"lines": live, "every": args.every or "1 second", "delay": options["delay"] or 0}
        run(spark, args.job, args.source, args.output or "", args.checkpoint, args.console, **options)
    else:
        run(spark, args.job, args.source, args.output or "", args.checkpoint, args.console)


if __name__ == "__main__":
    main()
