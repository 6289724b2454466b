"""Starting streaming queries that resume from their checkpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kelpflow.sinks.topic import write_console


def to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to parquet files with exactly-once commits.

    The file sink records each committed micro-batch in ``path/_spark_metadata``
    and the source offsets in ``checkpoint``, so a stopped query restarted with
    the same two folders neither loses nor repeats rows. Readers of ``path``
    see only committed files. ``available_now`` drains what is there and
    stops; ``processing_time`` (e.g. "10 seconds") keeps running.
    """
    w = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=available_now)
    return w.outputMode("append").start()


def to_console(stream: DataFrame, checkpoint: str, output_mode: str = "append", processing_time: str | None = None) -> StreamingQuery:
    """Print every row of each micro-batch to the console, in full."""
    w = (
        stream.writeStream.foreachBatch(lambda batch, _batch_id: write_console(batch))
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
