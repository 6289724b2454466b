"""Streams whose rows are worked on in the order of a column, whatever order their files arrive in.

Every micro-batch takes all files that wait, so rows are ordered by the column and never by file time or name. A
step gets the batch and what the batches before it left, and returns rows to give out and what it leaves in turn.
Steps are DataFrame plans, so a batch is split over tasks like any table.

What a batch leaves is kept under its id next to the checkpoint, and its rows land in a folder of their own. A batch
replayed after a failure starts from the same state and overwrites its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelpflow.operators.ordered import as_long
from kelpflow.sinks.tables import read_current, store_rows
from kelpflow.sinks.topic import write_console

Step = Callable[[DataFrame, "DataFrame | None"], "tuple[DataFrame, DataFrame]"]


def run_in_order(
    stream: DataFrame, order_by: str, step: Step, checkpoint: str, output: str | None = None, delay: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Run ``step`` over all that waits; rows go to ``output/batch=<id>``, or to the console without ``output``.

    Rows that belong before rows of an earlier batch would change what was given out already, so such a batch stops
    the job with an error and nothing of it is written.

    With ``delay`` rows may arrive out of order: each waits until one arrives that is later by more than ``delay``, in
    units of ``order_by`` (microseconds for times), and takes its place among those that wait. Rows that come even later
    are set aside in ``checkpoint/late/batch=<id>``. ``every`` (such as "10 seconds") keeps the job running.
    """
    at = as_long(F.col(order_by), dict(stream.dtypes)[order_by])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_current(spark, f"{checkpoint}/reached", below=batch_id)
        last = seen.first()[0] if seen else None
        waiting = read_current(spark, f"{checkpoint}/waiting", below=batch_id)
        if delay is not None:
            batch = store_rows(batch, "arrived")
            if last is not None:
                batch.where(at < last).write.mode("overwrite").parquet(f"{checkpoint}/late/batch={batch_id}")
                batch = batch.where(at >= last)
        if waiting is not None:
            batch = batch.unionByName(waiting)
        first, reached = batch.agg(F.min(at), F.max(at)).first()
        if last is not None and first is not None and first < last:
            raise ValueError(f"{order_by} {first} arrived after {last} was worked on; land lines in order between runs")
        if delay is not None and reached is not None:
            reached = reached - delay if last is None else max(last, reached - delay)
        if delay is not None or waiting is not None:
            held = batch.where(at >= reached) if delay is not None else batch.limit(0)
            held.write.mode("overwrite").parquet(f"{checkpoint}/waiting/version={batch_id}")
        if delay is not None:
            batch = batch.where(at < reached)
        rows, left = step(batch, read_current(spark, f"{checkpoint}/kept", below=batch_id))
        if output:
            rows.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        else:
            write_console(rows)
        left.write.mode("overwrite").parquet(f"{checkpoint}/kept/version={batch_id}")
        mark = spark.createDataFrame([(last if reached is None else reached,)], "reached long")
        mark.coalesce(1).write.mode("overwrite").parquet(f"{checkpoint}/reached/version={batch_id}")

    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (w.trigger(processingTime=every) if every else w.trigger(availableNow=True)).start()
