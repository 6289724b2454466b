"""Run a kelpflow batch job from the command line and print or store its rows.

    python -m kelpflow word_reduce --source /data/landed                 # print every row
    python -m kelpflow match_event_pairs --source /data/landed --output /shared/out/pairs
    python -m kelpflow table_dump --jdbc-url jdbc:mysql://db/school --table student --partitions 8
    python -m kelpflow publish_students_json --source /data/landed --bootstrap broker:9092 --topic student
    python -m kelpflow topic_tail --bootstrap broker:9092 --topic node-metrics

Jobs that decode messages stop at the first invalid one unless ``--drop`` is given.
Printing streams the result to the console one partition at a time; use
``--output`` for large results.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from kelpflow.plans import capacity, events, logs, metrics, price_lists, products, rereads, students, words
from kelpflow.sinks.topic import write_topic

MODULES = [words, events, metrics, products, students, logs, rereads, capacity, price_lists]


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m kelpflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job")
    p.add_argument("--source", help="folder holding the input tables")
    p.add_argument("--output", help="write the result here as parquet instead of printing it")
    p.add_argument("--rows", type=int, help="print at most this many rows")
    p.add_argument("--drop", action="store_true", help="skip invalid messages instead of failing")
    p.add_argument("--order-by", help="comma-separated columns to print in order, e.g. line_no,position")
    p.add_argument("--jdbc-url", help="table_dump: JDBC URL of the database")
    p.add_argument("--table", help="table_dump: table name")
    p.add_argument("--partitions", type=int, default=8, help="table_dump: parallel id ranges")
    p.add_argument("--user")
    p.add_argument("--password-env", help="name of the environment variable holding the password")
    p.add_argument("--bootstrap", help="topic_tail: broker to read from; publish_students_json, republish_clean_metrics: broker to write to")
    p.add_argument("--topic", help="topic to print or to write to")
    p.add_argument("--checkpoint", help="topic_tail: checkpoint folder")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"kelpflow-{a.job}").getOrCreate()

    if a.job == "table_dump" and a.jdbc_url:
        from kelpflow.sources.jdbc import read_students

        props = {}
        if a.user:
            props["user"] = a.user
        if a.password_env:
            props["password"] = os.environ[a.password_env]
        df = read_students(spark, a.jdbc_url, a.table, a.partitions, props)
    elif a.job == "topic_tail" and a.bootstrap:
        from pyspark.sql import functions as F

        from kelpflow.functions.jsonval import value_text
        from kelpflow.sources.logs import read_topic
        from kelpflow.streaming.runner import to_console

        stream = read_topic(spark, a.bootstrap, a.topic, options={"startingOffsets": "earliest"}).select("partition", "offset", value_text(F.col("value")).alias("value_text"))
        to_console(stream, a.checkpoint, processing_time="1 second").awaitTermination()
        return
    else:
        if not a.source:
            raise SystemExit("--source is required")
        job = find_job(a.job)
        choice = {"on_error": "drop" if a.drop else "fail"} if "on_error" in inspect.signature(job).parameters else {}
        df = job(spark, a.source, **choice)

    if a.bootstrap and {"topic", "key", "value"} <= set(df.columns):
        write_topic(df, a.bootstrap, a.topic)
        return
    if a.output:
        df.write.mode("overwrite").parquet(a.output)
        return
    if a.order_by:
        df = df.orderBy(*a.order_by.split(","))
    shown = 0
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))
        shown += 1
        if a.rows is not None and shown >= a.rows:
            break


if __name__ == "__main__":
    main()
