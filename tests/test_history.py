"""Price history, latest values and consecutive readings against plain Python over decoded rows."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from kelpflow.operators.sequence import with_previous
from kelpflow.plans import metrics as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    return os.path.join(data_root, request.param)


def test_with_previous_small_buckets(spark):
    rows = [(k, t, t * 10 + k) for k in (1, 2) for t in range(25)] + [(3, 5, 1)]
    df = spark.createDataFrame(rows, "k int, t long, v long")
    got = {(r.k, r.t, r.previous_v) for r in with_previous(df, ["t"], ["k"], ["v"], rows_per_bucket=3).collect()}
    want = {(k, t, None if t == 0 else (t - 1) * 10 + k) for k in (1, 2) for t in range(25)} | {(3, 5, None)}
    assert got == want


def test_high_usage_pairs_against_loop(spark, sf001):
    d = M.decoded(M.of_topic(M.log(spark, sf001), M.NODE_TOPIC), on_error="drop")
    used = F.col("fields")["used_percent"]
    readings = d.where(
        (F.col("name") == "mem") & F.col("tags")["host_ip"].isNotNull() & F.col("timestamp").isNotNull()
        & (F.schema_of_variant(used).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE") | F.schema_of_variant(used).startswith("DECIMAL"))
    ).select(F.col("tags")["host_ip"].alias("h"), "timestamp", "partition", "offset", F.try_variant_get(used, "$", "double").alias("u"))
    by_host = collections.defaultdict(list)
    for r in readings.collect():
        by_host[r.h].append((r.timestamp, r.partition, r.offset, r.u))
    want = set()
    for h, rs in by_host.items():
        rs.sort()
        for a, b in zip(rs, rs[1:]):
            if a[3] >= 90 and b[3] >= 90:
                want.add((h, a[1], a[2], b[1], b[2]))
    got = {(r.host_ip, r.first_partition, r.first_offset, r.second_partition, r.second_offset) for r in M.metric_high_usage_pairs(spark, sf001).collect()}
    assert got == want
    if sf001.endswith("sf0.01"):
        assert len(want) > 0


def test_reporting_gaps_against_loop(spark, sf001):
    d = M.decoded(M.log(spark, sf001), on_error="drop").select(
        F.col("tags")["host_ip"].alias("h"), "timestamp", "topic", "partition", "offset"
    ).where("h is not null and timestamp is not null")
    by_host = collections.defaultdict(list)
    for r in d.collect():
        by_host[r.h].append((r.timestamp, r.topic, r.partition, r.offset))
    want = set()
    for h, rs in by_host.items():
        rs.sort()
        for a, b in zip(rs, rs[1:]):
            if b[0] - a[0] > M.SILENCE_MS:
                want.add((h, a[2], a[3], b[2], b[3], b[0] - a[0]))
    got = {
        (r.host_ip, r.before_partition, r.before_offset, r.after_partition, r.after_offset, r.gap_ms)
        for r in M.metric_reporting_gaps(spark, sf001).collect()
    }
    assert got == want


def test_quantiles_and_distinct_hosts(spark, sf001):
    import math

    vals = collections.defaultdict(list)
    for r in M.metric_field_values(spark, sf001).where("value_type = 'number'").select("name", "field", "value_double").collect():
        vals[(r.name, r.field)].append(r.value_double)
    got = {(r.name, r.field): r for r in M.metric_field_quantiles_approx(spark, sf001).collect()}
    assert got.keys() == vals.keys()

    def nearest_rank(xs, q):
        q = min(max(q, 0.0), 1.0)
        return xs[max(0, math.ceil(q * len(xs)) - 1)]

    for k, xs in vals.items():
        xs.sort()
        r = got[k]
        assert r["values"] == len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert nearest_rank(xs, q - 0.01) <= v <= nearest_rank(xs, q + 0.01)

    hosts = collections.defaultdict(set)
    for r in M.decode_metrics(spark, sf001).select("name", F.col("tags")["host_ip"].alias("h")).collect():
        if r.name is not None and r.h is not None:
            hosts[r.name].add(r.h)
    est = {r.name: r.hosts for r in M.metric_hosts_approx(spark, sf001).collect()}
    assert est.keys() == hosts.keys()
    for n, hs in hosts.items():
        assert abs(est[n] - len(hs)) <= (1 if len(hs) < 50 else 0.02 * len(hs))
