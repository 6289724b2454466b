"""JSON decoding, rejects and encoding of metric, product and student messages."""

import json

import pytest
from pyspark.sql import functions as F

from kelpflow.functions.records import (
    decode_metric_values,
    decode_student_values,
    keep_valid,
    metric_document,
)


def log_df(spark, payloads, topic="t"):
    rows = []
    for i, p in enumerate(payloads):
        b = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        rows.append((None, b, topic, 0, i, i, 0))
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, ts long, timestampType int"
    ).withColumn("timestamp", F.timestamp_millis(F.col("ts"))).drop("ts")


def reasons(df):
    return [r.reason for r in df.orderBy("offset").collect()]


# Every payload below is made up for the test, including the deliberately broken
# JSON, the invalid UTF-8 bytes and the student names and passwords.
METRIC_CASES = [
    ('{"fields":{"init":27244873.0,"used_percent":90.0},"name":"mem","tags":{"cluster":"demo","host_ip":"192.0.2.，1"},"timestamp":1704067200000}', None),
    (None, "tombstone"),
    ('{"name":"a"', "not_json"),
    ('{"name":"a"} x', "not_json"),
    ('{"name":"a"}{"name":"b"}', "not_json"),
    (b'{"name":"\xff"}', "not_json"),
    ('{"name":"a","name":"b"}', "duplicate_key"),
    ('{"fields":{"x":1,"x":2}}', "duplicate_key"),
    ("{'name':'a'}", "not_json"),
    ('[{"name":"a"}]', "not_object"),
    ("null", "not_object"),
    ('{"name":7}', "bad_member"),
    ('{"timestamp":1.5}', "bad_member"),
    ('{"timestamp":"123"}', None),
    ('{"timestamp":"-5"}', None),
    ('{"timestamp":"+5"}', "bad_member"),
    ('{"timestamp":"99999999999999999999"}', "bad_member"),
    ('{"fields":[1]}', "bad_member"),
    ('{"tags":{"a":1}}', "bad_member"),
    ('{"tags":{"a":null,"b":"x"}}', None),
    ('{"Name":"x","extra":[1,2]}', None),
    ("{}", None),
    ("", "not_json"),
]


def test_metric_reasons(spark):
    df = decode_metric_values(log_df(spark, [p for p, _ in METRIC_CASES]))
    assert reasons(df) == [r for _, r in METRIC_CASES]


def test_metric_values_and_document(spark):
    payloads = [
        METRIC_CASES[0][0],
        '{"name":null,"timestamp":"123","fields":{"s":"x","b":true,"o":{"k":null,"j":1},"n":null,"a":[1,null]},"tags":{"h":null}}',
    ]
    d = decode_metric_values(log_df(spark, payloads))
    docs = d.select(
        "offset", "name", "timestamp_ms",
        metric_document(F.col("name"), F.col("timestamp_ms"), F.col("fields"), F.col("tags")).alias("doc"),
    ).orderBy("offset").collect()
    first = json.loads(docs[0].doc)
    assert first["name"] == "mem" and first["timestamp"] == 1704067200000
    assert first["fields"]["used_percent"] == 90 and first["tags"]["host_ip"] == "192.0.2.，1"
    second = json.loads(docs[1].doc)
    assert second == {"fields": {"s": "x", "b": True, "o": {"j": 1}, "a": [1, None]}, "tags": {}, "timestamp": 123}
    assert docs[1].name is None and docs[1].timestamp_ms == 123


def test_fail_mode_stops(spark):
    d = decode_metric_values(log_df(spark, ['{"name":"a"}', '{"name":"a"']))
    with pytest.raises(Exception):
        keep_valid(d, "fail", "metric", ["offset", "name"]).collect()
    assert keep_valid(d, "drop", "metric", ["offset", "name"]).count() == 1


PRODUCT_CASES = [
    ('{"code":"code1","id":1,"name":"product1","price":500,"status":0,"type":0}', None),
    ('{"code":"code2","id":2,"name":"product2","price":-922337,"status":0,"type":0}', None),
    ('{"id":1,"price":450,"tags":["sale"]}', None),
    ('{"id":"7","price":"-3"}', None),
    ('{"id":7,"price":1.5}', "bad_member"),
    ('{"id":7,"price":null}', "missing_price"),
    ('{"price":3}', "missing_id"),
    ('{"id":7,"price":3,"status":"x"}', "bad_member"),
    ('{"id":7,"price":3,"status":4294967296}', "bad_member"),
    ('{"id":7,"price":3,"tags":null,"extra":{"a":1}}', None),
    ("null", "not_object"),
    ("[1]", "not_object"),
    ('[{"id":1,"id":2}]', "not_object"),
    ('{"id":1,"id":2}', "duplicate_key"),
    ('{"id":1', "not_json"),
    (None, "not_json"),
    ('{"id":"+7","price":1}', "bad_member"),
    ('{"id":7,"price":3,"tags":[1]}', "bad_member"),
]


STUDENT_CASES = [
    ('{"age":1,"id":1,"name":"student1","password":"password1"}', None),
    ('{"age":1,"id":"7","name":" pad "}', None),
    ('{"age":1,"ID":7}', "missing_id"),
    ('{"id":7}', "missing_age"),
    ('{"id":7,"age":"x"}', "bad_age"),
    ('{"id":2147483648,"age":1}', "bad_id"),
    ('{"id":"+7","age":"-1"}', None),
    ('{"id":7,"age":1,"name":5}', "bad_member"),
    ("{bad", "not_json"),
    ("[1,2]", "not_object"),
    ('{"id":7,"age":1,"age":2}', "duplicate_key"),
    ('{"id":7.0,"age":1}', "bad_id"),
]


def test_student_reasons(spark):
    df = decode_student_values(log_df(spark, [p for p, _ in STUDENT_CASES]))
    assert reasons(df) == [r for _, r in STUDENT_CASES]
    r = df.where("offset = 1").first()
    assert r.id == 7 and r.name == " pad " and r.password is None
