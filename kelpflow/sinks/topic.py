"""Publishing records to a broker topic and printing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Write (key, value[, topic]) rows to a topic; needs the Kafka connector on the classpath."""
    w = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        w = w.option("topic", topic)
    w.save()


def write_console(df: DataFrame) -> None:
    """Print every row in full, its values parted by tabs; rows are fetched one partition at a time."""
    for row in df.toLocalIterator():
        print(*row, sep="\t", flush=True)
