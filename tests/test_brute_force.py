"""Metric, product and student jobs against plain Python over the stored logs (sf0.01 and the odd tables)."""

import collections
import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from kelpflow.plans import metrics as M
from tests.test_json_rules import metric_reason


def rows_of(spark, base, table):
    return spark.read.parquet(f"{base}/{table}.parquet").collect()


def jtype(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def utc(ts):
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def metric_rows(spark, sf001):
    out = []
    for r in rows_of(spark, sf001, "metric_log"):
        if r.value is None or metric_reason(bytes(r.value)) is not None:
            continue
        obj = json.loads(bytes(r.value).decode("utf-8"))
        ts = obj.get("timestamp")
        out.append(
            dict(topic=r.topic, partition=r.partition, offset=r.offset, broker=utc(r.timestamp), name=obj.get("name"),
                 ts=None if ts is None else int(ts), fields=obj.get("fields") or {}, tags=obj.get("tags") or {})
        )
    return out


def test_field_stats_and_conflicts(spark, sf001, metric_rows):
    nums, types = collections.defaultdict(list), collections.defaultdict(collections.Counter)
    for m in metric_rows:
        for f, v in m["fields"].items():
            types[(m["name"], f)][jtype(v)] += 1
            if jtype(v) == "number":
                nums[(m["name"], f)].append(float(v))
    got = {(r.name, r.field): r for r in M.metric_field_stats(spark, sf001).collect()}
    assert got.keys() == nums.keys()
    for k, xs in nums.items():
        r = got[k]
        assert (r["values"], r.min_value, r.max_value) == (len(xs), min(xs), max(xs))
        assert math.isclose(r.mean_value, sum(xs) / len(xs), rel_tol=1e-9, abs_tol=1e-9)
    want_conf = {(n, f, t, c) for (n, f), cs in types.items() if len(cs) >= 2 for t, c in cs.items()}
    got_conf = {(r.name, r.field, r.value_type, r["values"]) for r in M.metric_field_type_conflicts(spark, sf001).collect()}
    assert got_conf == want_conf


def test_latest_late_and_daily(spark, sf001, metric_rows):
    best = {}
    for m in metric_rows:
        h = m["tags"].get("host_ip")
        if m["name"] is None or m["ts"] is None or h is None:
            continue
        key = (m["ts"], m["topic"], m["partition"], m["offset"])
        if (m["name"], h) not in best or key > best[(m["name"], h)]:
            best[(m["name"], h)] = key
    got = {(r.name, r.host_ip): (r.timestamp, r.topic, r.partition, r.offset) for r in M.metric_latest_by_host(spark, sf001).collect()}
    assert got == best
    late = set()
    for m in metric_rows:
        if m["ts"] is None:
            continue
        broker_ms = int(m["broker"].timestamp() * 1_000_000) // 1000
        if broker_ms - m["ts"] > 60_000:
            late.add((m["topic"], m["partition"], m["offset"], broker_ms - m["ts"]))
    assert {(r.topic, r.partition, r.offset, r.delay_ms) for r in M.metric_late_messages(spark, sf001).collect()} == late
    daily = collections.Counter(
        ("metrics_" + (m["name"] if m["name"] is not None else "null"), m["broker"].astimezone(dt.timezone.utc).date())
        for m in metric_rows if m["topic"] == "node-metrics"
    )
    assert {(r["index"], r.day): r.documents for r in M.index_daily_counts(spark, sf001).collect()} == dict(daily)
