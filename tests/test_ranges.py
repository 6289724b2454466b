"""Ranges of equal size, as-of lookups, and values at the edge of 64 bits or of a time zone."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelpflow.operators.ordered import bucket_bounds, rank_within, with_bucket, with_latest
from kelpflow.plans import metrics as M
from kelpflow.plans import words as W
from kelpflow.streaming import jobs as J


@pytest.mark.parametrize("rows_per_bucket", [3000, 300, 50])
def test_skewed_values_fill_ranges_evenly(spark, rows_per_bucket):
    rng = np.random.default_rng(1)  # 90% of the rows in 1% of the span
    values = np.append(rng.integers(500_000, 510_000, 9000), rng.integers(0, 1_000_000, 1000)).tolist()
    df = spark.createDataFrame([(v,) for v in values], "v long")
    sizes = sorted(Counter(r["_bucket"] for r in with_bucket(df, "v", bucket_bounds(df, "v", rows_per_bucket)).collect()).values())
    assert len(sizes) >= 10_000 / rows_per_bucket / 2
    if rows_per_bucket >= 300:
        assert sizes[-1] <= 2 * sizes[len(sizes) // 2]


def test_positions_hold_for_extreme_values(spark):
    rows = [("k", v) for v in (-(2**63), -5, 0, 1, 2, 2**62, 2**63 - 1)]
    df = spark.createDataFrame(rows, "k string, v long")
    for per in (1, 2, 100):
        assert [r["_rank"] for r in rank_within(df, ["v"], ["k"], rows_per_bucket=per).orderBy("v").collect()] == list(range(7))


@pytest.mark.parametrize("per", [5, 1000])
def test_latest_reading_matches_a_loop(spark, per):
    rng = np.random.default_rng(per)
    rows = [("busy" if rng.random() < 0.7 else f"h{rng.integers(5)}", int(rng.integers(60)), i, bool(rng.random() < 0.3), float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "host string, time long, n int, reading boolean, value double")
    got = with_latest(df, F.col("reading"), ["host"], ["time", "n"], ["value"], rows_per_bucket=per)
    want = {}
    for host, time, n, reading, _ in rows:
        if not reading:
            want[n] = max((r[1:3] + (r[4],) for r in rows if r[3] and r[0] == host and r[1] <= time), default=None)
    assert {r["n"]: r["latest"] and tuple(r["latest"]) for r in got.collect()} == want


def test_host_load_of_stored_messages(spark, sf0001):
    rows = M.usage_readings(spark, sf0001, ["cpu", "mem"]).collect()
    want = {}
    for r in rows:
        if r["name"] == "cpu":
            held = max(((m["timestamp"], m["partition"], m["offset"], m["used"]) for m in rows if m["name"] == "mem" and m["host_ip"] == r["host_ip"] and m["timestamp"] <= r["timestamp"]), default=None)
            want[r["partition"], r["offset"]] = (r["used"], held and held[0], held and held[3])
    got = {(r["partition"], r["offset"]): tuple(r)[4:] for r in M.host_cpu_with_memory(spark, sf0001).collect()}
    assert got == want and any(v[1] is not None for v in want.values())


def test_times_at_the_edge_of_64_bits(spark, scratch):
    # Messages made up for the test.
    usage = lambda ms: json.dumps({"name": "mem", "timestamp": ms, "fields": {"used_percent": 95}, "tags": {"host_ip": "h"}})
    rows = [(i, usage(ms)) for i, ms in enumerate([-(2**63), 0, 2**63 - 1])]
    logs = spark.createDataFrame(rows, "offset long, text string").select(
        F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"), F.lit("node-metrics").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.timestamp_millis(F.lit(1_709_000_000_000)).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    logs.write.parquet(f"{scratch}/metric_log.parquet")
    pairs = M.metric_high_usage_pairs(spark, scratch).collect()
    assert sorted((r["first_offset"], r["second_offset"]) for r in pairs) == [(0, 1), (1, 2)]
    assert {r["offset"]: r["delay_ms"] for r in M.metric_late_messages(spark, scratch).collect()} == {0: 2**63 - 1, 1: 1_709_000_000_000}
    assert sorted(r["gap_ms"] for r in M.metric_reporting_gaps(spark, scratch).collect()) == [2**63 - 1, 2**63 - 1]


def test_hours_are_utc_in_any_session(spark, scratch):
    lines = spark.createDataFrame([(1, 1_709_521_500_000, "late night")], "line_no long, ms long, value string")
    lines.select("line_no", F.lit("s").alias("stream"), F.timestamp_millis("ms").alias("received_at"), "value").write.parquet(f"{scratch}/text_lines.parquet")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = J.stream_word_totals_windowed(spark, scratch).select(F.unix_seconds("window_start").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r["s"] for r in hours} == {1_709_521_500 // 3600 * 3600}


def test_at_most_a_hundred_frequent_words(spark, scratch):
    text = " ".join(f"w{i}" for i in range(102))
    spark.createDataFrame([(i, "s", text) for i in range(50)], "line_no long, stream string, value string").write.parquet(f"{scratch}/text_lines.parquet")
    assert W.top_words_approx(spark, scratch).count() == 100


@pytest.mark.parametrize("job, task", [
    (J.word_count_stream, F.input_file_name),
    (W.word_reduce, F.spark_partition_id),
    (J.word_reduce_stream, F.input_file_name),
    (W.word_running_count, F.spark_partition_id),
])
def test_a_growing_table_is_dealt_to_more_tasks(spark, scratch, job, task):
    """300,000 made-up lines are 15 ranges of lines; no task may get more than a few of them."""
    lines = spark.range(0, 300_000, 1, 4).select(F.col("id").alias("line_no"), F.concat(F.lit("w"), F.col("id") % 50).alias("value"))
    lines.write.parquet(f"{scratch}/text_lines.parquet")
    shares = [r["count"] for r in job(spark, scratch).groupBy(task().alias("task")).count().collect()]
    assert sum(shares) == 300_000 and max(shares) < 60_000
