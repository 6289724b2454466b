"""Lines appended to files: every complete line once, and the same lines again after a failure."""

import os

import pytest
from pyspark.sql import functions as F

from kelpflow.sources.appended import stream_appended_lines
from kelpflow.streaming.jobs import main as run_stream


def append(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "ab") as f:
        f.write(data)


def test_a_failed_batch_is_read_again_exactly(spark, scratch):
    src, seen = f"{scratch}/src", []
    broken = [True]

    def handle(batch, batch_id):
        seen.append((batch_id, sorted(tuple(r) for r in batch.collect())))
        if batch_id == 1 and broken[0]:
            raise RuntimeError("stopped for the test")

    def run():
        lines = stream_appended_lines(spark, src, task_bytes=7)  # most lines cross the border of a part
        job = lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{scratch}/ckpt").start()
        try:
            job.processAllAvailable()
        finally:
            job.stop()

    # Lines made up for the test.
    append(src, "a.log", "one\r\n\ntwo é three four five\nunfini".encode())
    append(src, "_b.log", b"hidden\n")
    run()
    assert seen == [(0, [("a.log", 0, "one"), ("a.log", 5, ""), ("a.log", 6, "two é three four five")])]
    append(src, "a.log", b"shed\n\xff\n")
    append(src, "c.log", b"new\n")
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    append(src, "c.log", b"later\n")
    broken[0] = False
    run()
    second = [("a.log", 29, "unfinished"), ("a.log", 40, "�"), ("c.log", 0, "new")]
    assert seen[1:] == [(1, second), (1, second), (2, [("c.log", 4, "later")])]


def test_appended_lines_are_landed_with_numbers(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    for text in (b"a\nb\nc\n", b"d\ne\n"):
        append(src, "x", text)
        run_stream(["land_appended_lines", "--source", src, "--output", out, "--checkpoint", f"{scratch}/ckpt"])
    landed = spark.read.parquet(out).where(F.col("received_at").isNotNull()).orderBy("line_no")
    assert [(r["line_no"], r["value"]) for r in landed.collect()] == list(enumerate("abcde"))
