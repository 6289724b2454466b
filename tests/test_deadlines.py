"""Requests without a reply in time, across restarts and late lines, against a plain loop."""

import os

import pytest
from pyspark.sql import functions as F

from kelpflow.functions.events import parse_event_lines
from kelpflow.streaming import jobs as J
from tests.test_streaming import write_slices

MINUTE = 60_000


def by_loop(rows, latest, limit=30 * MINUTE, request="ping", reply="pong"):
    """``rows`` are (time, seq, stream, name)."""
    rows, found = sorted(rows), []
    for at, (time, seq, stream, name) in enumerate(rows):
        if name == request and time + limit < latest:
            later = [r for r in rows[at + 1 :] if r[2] == stream and r[3] == reply and r[0] <= time + limit]
            if not later:
                found.append((seq, stream, time, time + limit))
    return sorted(found)


def alerts(spark, out):
    got = spark.read.parquet(out).select("seq", "stream", F.unix_millis("received_at"), F.unix_millis("deadline"))
    return sorted(tuple(r) for r in got.collect())


def event_table(spark, rows):
    lines = spark.createDataFrame(rows, "ms long, seq long, stream string, value string")
    return lines.select("seq", "stream", F.timestamp_millis("ms").alias("received_at"), "value")


# Event lines made up for the test: a reply at exactly 30 minutes, one a millisecond late, one before its request in
# order, one in another stream, one that answers two, names that differ in case, an unparsed last line.
ROWS = [
    (0, 1, "a", "1,ping"), (30 * MINUTE, 2, "a", "1,pong"), (5, 3, "b", "1,ping"), (30 * MINUTE + 6, 4, "b", "1,pong"),
    (40 * MINUTE, 5, "a", "2,pong"), (40 * MINUTE, 6, "a", "2,ping"), (41 * MINUTE, 7, "c", "2,pong"), (50 * MINUTE, 8, "c", "3,ping"),
    (51 * MINUTE, 9, "c", "4,ping"), (51 * MINUTE, 10, "c", "5,Pong"), (52 * MINUTE, 11, "c", "6,pong"), (60 * MINUTE, 12, "d", "7,ping"),
    (61 * MINUTE, 13, "b", "8,ping"), (90 * MINUTE, 14, "x", "9,ping"), (90 * MINUTE + 1, 15, "x", "no event"),
]
PARSED = [(ms, seq, stream, value.split(",")[1]) for ms, seq, stream, value in ROWS if "," in value]


@pytest.mark.parametrize("cuts", [[], [3, 7, 12], [10]])
def test_waiting_requests_survive_restarts(spark, scratch, cuts):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    files = write_slices(spark, event_table(spark, ROWS).sort("received_at", "seq"), src, "event_lines", "seq", cuts)
    held = [os.path.join(scratch, f"held{i}") for i in range(len(files))]
    for f, h in zip(files, held):
        os.replace(f, h)
    for f, h in zip(files, held):  # one more file before each run
        os.replace(h, f)
        for q in J.unanswered_events_job(spark, src, out, ckpt, delay_seconds=2 * 3600 if cuts else 0):
            J.drain(q)
    if cuts:  # with a delay of two hours nothing is due yet; a much later line ends the wait
        assert alerts(spark, out) == []
        event_table(spark, [(1000 * MINUTE, 99, "z", "")]).coalesce(1).write.mode("append").parquet(f"{src}/event_lines.parquet")
        J.run(spark, "unanswered_events", src, out, ckpt)
        latest = 1000 * MINUTE - 2 * 3600_000
        assert alerts(spark, out) in (by_loop(PARSED, latest), by_loop(PARSED, 1000 * MINUTE))
    else:
        assert alerts(spark, out) == by_loop(PARSED, 90 * MINUTE + 1)
        assert [r[0] for r in alerts(spark, out)] == [3, 6, 12]


def test_stored_events_and_other_names(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/event_lines.parquet")
    latest = lines.agg(F.unix_millis(F.max("received_at"))).first()[0]
    rows = [tuple(r) for r in parse_event_lines(lines, "drop").select(F.unix_millis("received_at"), "seq", "stream", "name").collect()]
    for i, options in enumerate([{}, {"request": "start", "reply": "stop", "limit_seconds": 7200, "window_seconds": 900}]):
        out = os.path.join(scratch, f"out{i}")
        for q in J.unanswered_events_job(spark, sf0001, out, os.path.join(scratch, f"ckpt{i}"), **options):
            J.drain(q)
        limit = int(options.get("limit_seconds", 1800) * 1000)
        want = by_loop(rows, latest, limit, options.get("request", "ping"), options.get("reply", "pong"))
        assert alerts(spark, out) == want and want
