"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kelpflow.session import run_folder


def settle(df: DataFrame, job: str, rows_together: int | None = None) -> DataFrame:
    """Write ``df`` below the cluster's shared checkpoint folder and read it back, which ends its lineage.

    Tasks hold a Parquet row group in memory; ``rows_together`` limits its rows where single rows are large.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    options = {"parquet.block.row.count.limit": str(rows_together)} if rows_together else {}
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
