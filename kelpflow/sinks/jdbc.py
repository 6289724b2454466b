"""Appending rows to a relational table with batched plain inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000, writers: int | None = None) -> None:
    """Plain INSERTs (no upsert), ``batch_size`` rows per round trip, one connection per task.

    Each task commits its own rows; a retried task can insert its rows again.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if writers:
        props["numPartitions"] = str(writers)
    df.write.jdbc(url, table, mode="append", properties=props)


def insert_once(
    df: DataFrame, url: str, table: str, load: str, batch_id: int, properties: dict[str, str] | None = None, batch_size: int = 1000
) -> bool:
    """Insert a batch's rows unless ``<table>_loads`` says that ``load`` has inserted that batch; returns whether it did.

    Tasks write the rows to ``<table>_staging`` side by side, which a retry replaces. One transaction then copies them to
    ``table`` and notes the batch, so both or neither happen. Missing tables are created. One load at a time may write to
    a table.
    """
    spark, props = df.sparkSession, dict(properties or {})
    staging, ledger = f"{table}_staging", f"{table}_loads"
    loads = spark.createDataFrame([], "load_id string, batch_id long")
    types = props | {"createTableColumnTypes": "load_id varchar(200)"}
    loads.write.jdbc(url, ledger, mode="append", properties=types)
    if not spark.read.jdbc(url, ledger, properties=props).where((F.col("load_id") == load) & (F.col("batch_id") == batch_id)).isEmpty():
        return False
    spark.createDataFrame([], df.schema).write.jdbc(url, table, mode="append", properties=props)
    df.write.jdbc(url, staging, mode="overwrite", properties={"batchsize": str(batch_size)} | props)

    jvm = spark._jvm
    quoted = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns = ", ".join(map(quoted, df.columns))
    settings = jvm.java.util.Properties()
    for key, value in props.items():
        settings.setProperty(key, value)
    if "driver" in props:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(props["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        connection.createStatement().executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        note = connection.prepareStatement(f"INSERT INTO {ledger} ({quoted('load_id')}, {quoted('batch_id')}) VALUES (?, ?)")
        note.setString(1, load)
        note.setLong(2, batch_id)
        note.executeUpdate()
        connection.commit()
    finally:
        connection.rollback()  # nothing is left to undo after a commit
        connection.close()
    return True
