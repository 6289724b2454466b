"""Streams equal their batch jobs across micro-batches and a restart from the checkpoint."""

import os
import time

import pytest
from pyspark.sql import functions as F

from kelpflow.plans import events as E
from kelpflow.plans import words as W
from kelpflow.streaming import jobs as J


def write_slices(spark, src_table, folder, name, order_col, cuts):
    """Write a table as several parquet files in one folder, one per range; file times and names run against the order."""
    os.makedirs(folder, exist_ok=True)
    bounds = [None, *cuts, None]
    paths = []
    for i in range(len(bounds) - 1):
        part = src_table
        if bounds[i] is not None:
            part = part.where(F.col(order_col) >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col(order_col) < bounds[i + 1])
        tmp = os.path.join(folder, f"_tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        (f,) = [p for p in os.listdir(tmp) if p.endswith(".parquet")]
        dest = os.path.join(folder, f"{name}.parquet", f"part-{len(bounds) - i:03d}.parquet")
        os.makedirs(os.path.dirname(dest), exist_ok=True)
        os.replace(os.path.join(tmp, f), dest)
        stamp = time.time() - 1000 - i
        os.utime(dest, (stamp, stamp))
        paths.append(dest)
    return paths


def test_running_count_stream_with_restart(spark, sf0001, scratch):
    lines = W.lines(spark, sf0001)
    src = os.path.join(scratch, "src")
    files = write_slices(spark, lines, src, "text_lines", "line_no", [60, 130, 160])
    held = os.path.join(scratch, "held.parquet")
    os.replace(files[-1], held)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    J.run(spark, "word_count_stream", src, out, ckpt)
    first = spark.read.parquet(out).count()
    os.replace(held, files[-1])
    J.run(spark, "word_count_stream", src, out, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("line_no", "position", "word", "count").collect())
    want = sorted(tuple(r) for r in W.word_running_count(spark, sf0001).select("line_no", "position", "word", "count").collect())
    assert 0 < first < len(want)
    assert got == want


def test_lines_that_belong_before_counted_ones_stop_the_stream(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    files = write_slices(spark, W.lines(spark, sf0001), src, "text_lines", "line_no", [60])
    held = os.path.join(scratch, "held.parquet")
    os.replace(files[0], held)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    J.run(spark, "word_count_stream", src, out, ckpt)
    before = spark.read.parquet(out).count()
    os.replace(held, files[0])
    with pytest.raises(Exception, match="arrived after"):
        J.run(spark, "word_count_stream", src, out, ckpt)
    assert spark.read.parquet(out).count() == before


def test_totals_and_reduce_streams(spark, sf0001, scratch):
    lines = W.lines(spark, sf0001)
    src = os.path.join(scratch, "src")
    write_slices(spark, lines, src, "text_lines", "line_no", [50, 100, 150])
    out, ckpt = os.path.join(scratch, "tot"), os.path.join(scratch, "tot_ckpt")
    J.run(spark, "word_totals_stream", src, out, ckpt)
    got = {r.word: r.total for r in J.latest_totals(spark, out).collect()}
    assert got == {r.word: r.total for r in W.word_count(spark, sf0001).collect()}
    assert spark.read.parquet(out).select("batch").distinct().count() == 1  # all waiting files in one batch
    out2, ckpt2 = os.path.join(scratch, "red"), os.path.join(scratch, "red_ckpt")
    J.run(spark, "word_reduce_stream", src, out2, ckpt2)
    a = sorted(tuple(r) for r in spark.read.parquet(out2).select("line_no", "position", "word", "value").collect())
    b = sorted(tuple(r) for r in W.word_reduce(spark, sf0001).collect())
    assert a == b


def test_alert_streams_carry_pending_event(spark, scratch):
    # Event lines made up for the test.
    rows = [(0, "a", "42,a"), (1, "a", "42,b"), (2, "b", "42,x"), (3, "a", "10,c"), (4, "b", "11,y"),
            (5, "a", "42,d"), (6, "a", "9,e"), (7, "b", "42,z"), (8, "a", "11,f"), (9, "b", "15,h,,")]
    df = spark.createDataFrame(rows, "seq long, stream string, value string").withColumn(
        "received_at", F.timestamp_seconds(F.col("seq"))
    ).select("seq", "stream", "received_at", "value")
    src = os.path.join(scratch, "src")
    *_, late = write_slices(spark, df, src, "event_lines", "seq", [2, 8])
    held = os.path.join(scratch, "held.parquet")
    for job, by_stream in (("sequence_alerts_by_stream", True), ("sequence_alerts", False)):
        out, ckpt = os.path.join(scratch, job), os.path.join(scratch, job + "_ckpt")
        os.replace(late, held)
        J.run(spark, job, src, out, ckpt)
        os.replace(held, late)
        J.run(spark, job, src, out, ckpt)
        got = sorted((r.first_seq, r.second_seq, r.alert) for r in spark.read.parquet(out).collect())
        pairs = [(0, 1), (1, 3), (2, 4), (7, 9)] if by_stream else [(0, 1), (1, 2), (2, 3), (7, 8)]
        texts = {r[0]: r[2].rstrip(",") for r in rows}
        assert got == sorted((a, b, f"{texts[a]}\n{texts[b]}") for a, b in pairs)


def test_event_and_archive_landing(spark, sf0001, scratch):
    out, ckpt = os.path.join(scratch, "ev"), os.path.join(scratch, "ev_ckpt")
    J.run(spark, "events_to_table", sf0001, out, ckpt)
    J.run(spark, "events_to_table", sf0001, out, ckpt)
    landed = spark.read.parquet(f"{out}/events")
    assert landed.count() == E.parse_event_lines(spark, sf0001).count()
    assert landed.select("seq").distinct().count() == landed.count()
    assert spark.read.parquet(f"{out}/rejects").count() == E.event_line_rejects(spark, sf0001).count()
    arch = J.archive_topics(spark, sf0001)
    total = sum(spark.read.parquet(f"{sf0001}/{t}.parquet").count() for t in J.LOG_TABLES)
    assert arch.count() == total
    assert arch.select("topic", "partition", "offset").distinct().count() == total


def test_topic_tail_stream_matches_batch(spark, sf0001, scratch):
    from kelpflow.plans import metrics as M

    out, ckpt = os.path.join(scratch, "tail"), os.path.join(scratch, "tail_ckpt")
    J.run(spark, "topic_tail", sf0001, out, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("partition", "offset", "value_text").collect())
    assert got == sorted(tuple(r) for r in M.topic_tail(spark, sf0001).collect())


@pytest.mark.parametrize("cut", range(1, 11))
def test_triples_across_batches(spark, cut):
    from kelpflow.streaming.alerts import match_step

    ids = [42, 42, 42, 42, 10, 42, 9, 42, 11, 42, 42]
    df = spark.createDataFrame([(i, f"{v},n{i}") for i, v in enumerate(ids)], "seq long, value string").withColumn("stream", F.lit("s"))
    steps = [("a", F.col("id") == 42), ("b", F.col("id") >= 10), ("c", F.col("id") == 42)]
    step = match_step(E.events_of, steps, "seq", ["seq", "id"])
    first, left = step(df.where(F.col("seq") < cut), None)
    second, _ = step(df.where(F.col("seq") >= cut), left)
    got = sorted((r.a.seq, r.b.seq, r.c.seq) for r in first.union(second).collect())
    assert got == [(a, a + 1, a + 2) for a in range(len(ids) - 2) if ids[a] == 42 and ids[a + 1] >= 10 and ids[a + 2] == 42]


def test_archive_rerun_adds_nothing(spark, sf0001, scratch):
    out, ckpt = os.path.join(scratch, "arch"), os.path.join(scratch, "arch_ckpt")
    J.run(spark, "archive_topics", sf0001, out, ckpt)
    first = spark.read.parquet(out).count()
    J.run(spark, "archive_topics", sf0001, out, ckpt)
    landed = spark.read.parquet(out)
    assert landed.count() == first
    assert landed.select("topic", "partition", "offset").distinct().count() == first
    days = {r.day for r in landed.select("day").distinct().collect()}
    assert all(str(d).startswith("2024-03") for d in days)
