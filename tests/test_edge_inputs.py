"""Long strings, trailing content, line breaks at the end and other inputs that patterns easily get wrong."""

import json
import os

import pytest
from pyspark.sql import functions as F

from kelpflow.functions.digits import parse_int32
from kelpflow.functions.jsonval import strip_null_members, with_parsed_json
from kelpflow.functions.text import trim_controls
from kelpflow.operators.merge import merge_slice, read_totals
from kelpflow.sinks.tables import replace_table
from kelpflow.sinks.tables import latest_version
from kelpflow.streaming.landing import land_lines
from kelpflow.streaming.runner import drain, to_console

LONG = "x" * 300_000


def values(spark, texts, make):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["v"] for r in df.orderBy("i").select(make(F.col("t")).alias("v")).collect()]


def test_null_members_are_removed_without_touching_strings(spark):
    documents = [
        {"!": "x,", ",": None, ":": 1, "b": 2}, {"a": None}, {"a": None, "b": {"c": None, "d": [None, {"e": None, "f": LONG}]}, "g": None},
        {"k\"": ":null,", "null": "a,}"}, {},
    ]
    clean = lambda v: {k: clean(x) for k, x in v.items() if x is not None} if isinstance(v, dict) else [clean(x) for x in v] if isinstance(v, list) else v
    got = values(spark, [json.dumps(d, separators=(",", ":")) for d in documents], strip_null_members)
    assert [json.loads(g) for g in got] == [clean(d) for d in documents]


def test_json_is_one_whole_value(spark):
    texts = ['{"id":1,"age":2}] junk', '{"id":1,"id":2}] junk', '{"id":[1]}', f'{{"id":"{LONG}","id":1}}', "[1] ", "[1],[2]"]
    df, parsed = with_parsed_json(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string"), "value")
    rows = df.select("i", parsed.not_json.alias("bad"), parsed.duplicate_key.alias("twice")).orderBy("i").collect()
    assert [(r["bad"], r["twice"]) for r in rows] == [(True, False), (True, False), (False, False), (False, True), (False, False), (True, False)]


def test_final_line_breaks_count_as_characters(spark):
    assert values(spark, ["42", "42\n", "+7", "7\r\n"], parse_int32) == [42, None, 7, None]
    assert values(spark, ["a  ", " a b \n", "a \u0085"], trim_controls) == ["a  ", "a b", "a \u0085"]


def test_console_prints_every_row(spark, scratch, capfd):
    spark.range(10_500).selectExpr("id", "repeat('y', 30) as t").coalesce(1).write.parquet(f"{scratch}/in")
    drain(to_console(spark.readStream.schema("id long, t string").parquet(f"{scratch}/in"), f"{scratch}/ckpt"))
    assert sum(line.endswith("\t" + "y" * 30) for line in capfd.readouterr().out.splitlines()) == 10_500


def test_covered_slices_change_nothing_and_partial_overlaps_are_refused(spark, scratch):
    totals = spark.createDataFrame([("a", 5)], "word string, total long")
    assert merge_slice(spark, scratch, 0, 50, totals) and merge_slice(spark, scratch, 50, 100, totals)
    assert not merge_slice(spark, scratch, 0, 50, totals) and not merge_slice(spark, scratch, 20, 80, totals)
    with pytest.raises(ValueError):
        merge_slice(spark, scratch, 90, 120, totals)
    assert [tuple(r) for r in read_totals(spark, scratch).collect()] == [("a", 10)]


def test_unfinished_versions_are_not_read(spark, scratch):
    replace_table(spark, scratch, spark.range(3))
    os.makedirs(f"{scratch}/version=7")
    assert latest_version(spark, scratch) == 0


def test_landed_lines_are_numbered_by_position_over_many_partitions(spark, scratch):
    spark.range(0, 300, 1, 150).selectExpr("cast(id as string) as value").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("value string").parquet(f"{scratch}/in").repartition(140)
    land_lines(stream, f"{scratch}/out", f"{scratch}/ckpt", available_now=True).awaitTermination()
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(300))
