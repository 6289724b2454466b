"""Landing received lines with an arrival sequence so later jobs can replay them.

A socket source forgets what it sent once read. Each micro-batch is written
to its own folder, ``batch=<id>``, with ``received_at`` and a gapless
``line_no`` that goes on from the batch before. A replayed batch overwrites
its own folder with the same numbers, so a landed line appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelpflow.sinks.tables import read_current


def land_lines(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False, dealt: bool = False) -> StreamingQuery:
    """Land a stream of ``value`` (and optional ``timestamp``) lines under ``output``.

    Lines are numbered partition by partition. A socket source deals a batch's lines out to the partitions in turn;
    with ``dealt`` they are numbered the same way, which is the order in which they arrived.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbered = read_current(spark, f"{checkpoint}/numbered", below=batch_id)
        total = first = numbered.first()[0] if numbered else 0
        received = F.col("timestamp") if "timestamp" in batch.columns else F.current_timestamp()
        # The id's upper bits are the partition, so only the row's place within it is used.
        batch = batch.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}).persist()
        sizes = dict(batch.groupBy("_part").count().collect())
        starts = []
        for part in sorted(sizes):
            starts += [F.lit(part), F.lit(total)]
            total += sizes[part]
        if dealt:
            place = F.lit(first) + F.col("_row") * (max(sizes, default=0) + 1) + F.col("_part")
        else:
            place = (F.create_map(*starts)[F.col("_part")] if starts else F.lit(first)) + F.col("_row")
        landed = batch.select(place.cast("long").alias("line_no"), received.alias("received_at"), "value")
        landed.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        mark = spark.createDataFrame([(total,)], "numbered long")
        mark.coalesce(1).write.mode("overwrite").parquet(f"{checkpoint}/numbered/version={batch_id}")
        batch.unpersist()

    w = lines.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
