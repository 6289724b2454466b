"""Stored tables that are merged batch by batch, and histories: against loops, in any order, with repeats."""

import json
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from kelpflow.plans import metrics as M
from kelpflow.sinks.tables import merge_parts, read_parts, versions
from kelpflow.streaming import jobs as J
from kelpflow.streaming import upkeep as U

def log_of(spark, payloads, topic="t"):
    """Messages made up for the test: (milliseconds, offset, payload)."""
    rows = [(topic, 0, offset, ms, json.dumps(p).encode() if not isinstance(p, bytes) else p) for ms, offset, p in payloads]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ms long, value binary")
    return df.withColumn("timestamp", F.timestamp_millis("ms")).drop("ms")


def merged(spark, store, batches, reduce, merge, part):
    for i, rows in enumerate(batches):
        for _ in range(2):  # a batch repeated after a failure counts once
            merge_parts(spark, store, part, i, reduce(log_of(spark, rows)), merge)


PRODUCTS = [
    (1, 0, {"id": 1, "name": "a", "price": 5, "tags": [], "status": 0, "type": 3}), (2, 1, {"id": 1, "price": 4}),
    (3, 2, {"id": 1, "name": None, "code": "", "type": 0}), (3, 3, {"id": 2}), (4, 4, b"{bad"), (5, 5, {"price": 9}),
]


@pytest.mark.parametrize("order", list(permutations(range(4)))[::11])
def test_partial_messages_keep_what_others_gave(spark, scratch, order):
    batches = [[PRODUCTS[i]] for i in order] + [PRODUCTS[4:]]
    merged(spark, scratch, batches, U.given_members, lambda rows: U.latest_given(rows, F.col), "id_part")
    one, two = U.read_catalog(spark, scratch).orderBy("id").collect()
    assert (one["name"], one["price"], one["code"], one["tags"], one["status"], one["type"]) == ("a", 4, "", [], 0, 0)
    assert (two["name"], two["price"], two["tags"], two["status"], two["type"]) == (None, None, None, 0, 0)
    assert one["updated_at"].microsecond == 3000 and one["shopName"] is None


def test_late_messages_correct_only_their_hour(spark, scratch):
    hour = U.HOUR_MS
    message = lambda ms, value, **more: {"name": "cpu", "timestamp": ms, "fields": {"used": value, "note": "x"}, "tags": {"host_ip": "h"}} | more
    batches = [
        [(0, 0, message(hour, 1.0)), (0, 1, message(2 * hour - 1, 2)), (0, 2, message(2 * hour, 7))], [],
        [(9 * hour, 3, message(hour + 5, 6)), (9 * hour, 4, message(-1, 3)), (0, 5, message(-(2**63), 3)), (0, 6, message(1, 2, name=None))],
    ]
    merged(spark, scratch, batches, U.hourly_figures, U.merge_figures, "hour_start")
    got = {r["hour_start"]: tuple(r)[4:] for r in U.read_rollup(spark, scratch).collect()}
    assert got == {hour: (3, 1.0, 6.0, 3.0), 2 * hour: (1, 7.0, 7.0, 7.0), -hour: (1, 3.0, 3.0, 3.0), -(2**63): (1, 3.0, 3.0, 3.0)}
    assert versions(spark, scratch) == [0, 1, 2]
    assert read_parts(spark, scratch, "hour_start", only={2 * hour}).count() == 1
    assert spark.read.parquet(f"{scratch}/version=2").where(F.col("hour_start") == 2 * hour).count() == 0  # not written again


def test_rollup_of_stored_messages_and_restart(spark, sf0001, scratch):
    for _ in range(2):
        J.run(spark, "metrics_hourly_rollup", sf0001, f"{scratch}/out", f"{scratch}/ckpt")
    numbers = M.metric_field_values(spark, sf0001).where("value_type = 'number'").dropna(subset=["name", "host_ip", "timestamp"]).collect()
    want = defaultdict(list)
    for r in numbers:
        want[r["name"], r["host_ip"], r["field"], r["timestamp"] // U.HOUR_MS * U.HOUR_MS].append(r["value_double"])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in U.read_rollup(spark, f"{scratch}/out/rollup").collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][:3] == (len(v), min(v), max(v)) and got[k][3] == pytest.approx(sum(v) / len(v))
    assert spark.read.parquet(f"{scratch}/out/rejects").count() == M.metric_message_rejects(spark, sf0001).count()
