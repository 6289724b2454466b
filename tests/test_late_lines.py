"""Ordered jobs that keep running while lines arrive out of order."""

import os
import random

from pyspark.sql import functions as F

from kelpflow.plans.words import running_word_counts
from kelpflow.streaming import jobs as J


def test_lines_within_the_delay_take_their_place(spark, scratch):
    rng = random.Random(8)
    rows = [(i, f"{rng.choice('abc')} {rng.choice('abc')}") for i in range(60)]  # lines made up for the test
    arrivals = sorted(rows, key=lambda r: r[0] + rng.uniform(0, 10))
    assert arrivals != rows
    folder = f"{scratch}/src/text_lines.parquet"
    frame = lambda part: spark.createDataFrame(part, "line_no long, value string")

    def land(part):
        frame(part).coalesce(1).write.mode("append").parquet(folder)

    def counts(df):
        return sorted(tuple(r) for r in df.select("line_no", "position", "word", "count").collect())

    def start():
        (job,) = J.word_count_stream_job(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt", delay=10, every="0 seconds")
        return job

    want = counts(running_word_counts(frame(rows)))
    land(arrivals[:25])
    job = start()
    job.processAllAvailable()
    first = counts(spark.read.parquet(f"{scratch}/out"))
    assert job.isActive and 0 < len(first) < 50 and first == want[: len(first)]
    land(arrivals[25:40])
    job.processAllAvailable()
    job.stop()
    land(arrivals[40:])
    job = start()  # lines that waited when the job stopped are still there
    job.processAllAvailable()
    land([(70, "a")])  # moves the clock past line 59
    job.processAllAvailable()
    land([(3, "a b"), (71, "c")])  # line 3 comes far too late
    job.processAllAvailable()
    assert job.isActive
    job.stop()
    assert counts(spark.read.parquet(f"{scratch}/out")) == want
    late = [f"{scratch}/ckpt/late/{name}" for name in os.listdir(f"{scratch}/ckpt/late")]
    assert [tuple(r) for r in spark.read.parquet(*late).where(F.col("line_no").isNotNull()).collect()] == [(3, "a b")]
    J.run(spark, "word_count_stream", f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt")  # nothing new: what waits stays
    land([(72, "c")])
    J.run(spark, "word_count_stream", f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt")  # without a delay all is given out
    assert counts(spark.read.parquet(f"{scratch}/out")) == counts(running_word_counts(frame([*rows, (70, "a"), (71, "c"), (72, "c")])))
