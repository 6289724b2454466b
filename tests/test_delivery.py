"""Delivery streams end in the same state as the batch jobs, using recording clients and in-process Derby."""

import glob
import json
import os
import time
import uuid

import pytest
from kelpflow.plans import metrics as M
from kelpflow.sources.logs import read_from
from kelpflow.sources.tables import stream_table
from kelpflow.streaming import delivery as D
from kelpflow.streaming.runner import drain

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_metrics_to_index_stream_with_ids(spark, sf0001, scratch):
    sent = f"{scratch}/sent"
    os.makedirs(sent)

    def factory():
        def send(body):
            with open(f"{sent}/{uuid.uuid4().hex}.ndjson", "w") as f:
                f.write(body)

        return send

    logs = M.of_topic(stream_table(spark, sf0001, "metric_log"), M.NODE_TOPIC)
    drain(D.metrics_to_index(logs, factory, f"{scratch}/ckpt", with_ids=True, on_error="drop", available_now=True))
    got = set()
    for p in glob.glob(f"{sent}/*.ndjson"):
        lines = open(p).read().splitlines()
        for a, d in zip(lines[0::2], lines[1::2]):
            act = json.loads(a)["index"]
            got.add((act["_index"], act["_id"], json.dumps(json.loads(d), sort_keys=True)))
    want = {
        (r["index"], r.doc_id, json.dumps(json.loads(r.document), sort_keys=True))
        for r in M.metrics_to_index_idempotent(spark, sf0001).collect()
    }
    assert got == want


def test_seek_does_not_shuffle_the_log(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/metric_log.parquet")
    starts = spark.createDataFrame([("node-metrics", 0, 5), ("node-metrics", 1, 10**9)], "topic string, partition int, _start long")
    found = read_from(log, starts)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    want = log.where("topic = 'node-metrics' and partition = 0 and offset >= 5").count()
    assert want and found.count() == read_from(log, starts, most=1).count() == want


def test_republish_stream_and_commit_cycle(spark, sf0001, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from kelpflow.plans import logs as L
    from kelpflow.sources.logs import next_commits, resume_from_commits

    out = f"{scratch}/clean"
    drain(D.republish_metrics(stream_table(spark, sf0001, "metric_log"), f"{scratch}/ckpt", path=out, available_now=True))
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in spark.read.parquet(out).collect())
    want = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in M.republish_clean_metrics(spark, sf0001).collect())
    assert got == want

    log = spark.read.parquet(f"{sf0001}/product_log.parquet")
    commits = L.commits(spark, sf0001)
    first = resume_from_commits(log, commits, "hash-writer", "product")
    later = F.lit(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    updated = commits.unionByName(next_commits(first, "hash-writer", later).select(*commits.columns))
    assert first.count() > 0
    assert resume_from_commits(log, updated, "hash-writer", "product").count() == 0


def test_resume_then_commit_reads_each_message_once(spark, sf0001, scratch):
    from kelpflow.plans import logs as L

    out, commits = f"{scratch}/read", f"{scratch}/commits"
    first = L.resume_and_commit(spark, sf0001, out, commits)
    assert first == L.resume_from_committed_offsets(spark, sf0001).count() and first > 0
    again = L.resume_and_commit(spark, sf0001, f"{scratch}/read2", commits)
    assert again == 0


def test_upserts_stop_at_invalid_messages_unless_dropped(spark, sf0001, scratch):
    logs = stream_table(spark, sf0001, "student_log")
    with pytest.raises(Exception, match="invalid student message"):
        drain(D.students_upsert(spark, logs, f"{scratch}/students", f"{scratch}/ckpt", available_now=True))
