"""Changed hash fields, lag at each commit and hourly totals against rows written out by hand and plain loops."""

import collections
import datetime as dt
import os

import pytest

from kelpflow.operators.ordered import least_after
from kelpflow.plans import logs as L
from kelpflow.plans import words as W
from kelpflow.streaming import jobs as J


@pytest.mark.parametrize("rows_per_range", [1, 3, 1000])
def test_least_after_sees_only_later_rows(spark, rows_per_range):
    rows = spark.createDataFrame([("a", 10, 5), ("a", 20, 7), ("a", 20, 6), ("a", 30, 9), ("b", 15, 1)], "k string, t long, v long")
    times = spark.createDataFrame([("a", 5), ("a", 10), ("a", 20), ("a", 30), ("b", 1), ("c", 1)], "k string, t long")
    got = {(r.k, r.t): r.least for r in least_after(rows, times, ["k"], "t", "v", rows_per_range).collect()}
    assert got == {("a", 5): 5, ("a", 10): 6, ("a", 20): 9, ("a", 30): None, ("b", 1): 1, ("c", 1): None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lag_history_equals_a_loop(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    messages = collections.defaultdict(list)
    for r in L.all_logs(spark, base).select("topic", "partition", "timestamp", "offset").collect():
        messages[r.topic, r.partition].append((r.timestamp, r.offset))
    want = set()
    for r in L.commits(spark, base).collect():
        own = messages[r.topic, r.partition]
        end = min((o for t, o in own if t > r.committed_at), default=max((o for _, o in own), default=-1) + 1) if own else None
        want.add((r.group_id, r.topic, r.partition, r.committed_at, r.offset, end, None if end is None else end - r.offset))
    got = [tuple(r) for r in L.consumer_lag_history(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_hourly_totals_count_late_lines_and_hold_back_open_hours(spark, scratch):
    at = lambda hour, minute=0: dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    land = lambda rows: spark.createDataFrame(rows, "line_no long, stream string, received_at timestamp, value string").write.mode(
        "append").parquet(f"{src}/text_lines.parquet")
    land([(1, "s", at(1, 59), "a b"), (2, "s", at(2), "A a"), (3, "s", at(9), "b")])
    J.run(spark, "stream_word_totals_windowed", src, out, ckpt)
    land([(4, "s", at(1), "a"), (5, "s", at(2, 30), None)])
    J.run(spark, "stream_word_totals_windowed", src, out, ckpt)
    rows = lambda df: sorted((r.window_start.hour, r.word, r.total) for r in df.collect())
    assert rows(J.hourly_totals(spark, out)) == [(1, "a", 2), (1, "b", 1), (2, "a", 2), (9, "b", 1)]
    assert rows(J.hourly_totals(spark, out, "6 hours 30 minutes")) == [(1, "a", 2), (1, "b", 1)]


def test_top_words_bounds(spark, sf001):
    exact = {r.word: r.total for r in W.word_count(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r.word: r.estimate for r in W.top_words_approx(spark, sf001).collect()}
    assert {w for w, c in exact.items() if c > 0.01 * n} <= got.keys()
    assert all(exact[w] >= 0.005 * n and abs(exact[w] - e) <= 0.001 * n for w, e in got.items())
