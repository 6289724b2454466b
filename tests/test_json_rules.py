"""Reject reasons of every stored message against a plain-Python statement of the rules."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from kelpflow.functions.records import decode_metric_values, decode_product_values, decode_student_values


class Dup(Exception):
    pass


def _pairs(items):
    keys = [k for k, _ in items]
    if len(keys) != len(set(keys)):
        raise Dup()
    return dict(items)


def _reject_constant(_):
    raise ValueError("not JSON")


def parse(value):
    """('ok', obj) | ('not_json', None) | ('duplicate_key', top_is_object)."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None
    try:
        return "ok", json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except Dup:
        return "duplicate_key", text.lstrip(" \t\n\r").startswith("{")
    except ValueError:
        return "not_json", None


def is_int(v, bits, sign):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and re.fullmatch(sign + "[0-9]+", v):
        n = int(v)
    else:
        return False
    return -(2 ** (bits - 1)) <= n < 2 ** (bits - 1)


def metric_reason(value):
    if value is None:
        return "tombstone"
    status, obj = parse(value)
    if status == "not_json":
        return "not_json"
    if status == "duplicate_key":
        return "duplicate_key"
    if not isinstance(obj, dict):
        return "not_object"
    ok = obj.get("name") is None or isinstance(obj["name"], str)
    ok &= obj.get("timestamp") is None or is_int(obj["timestamp"], 64, "-?")
    ok &= obj.get("fields") is None or isinstance(obj["fields"], dict)
    tags = obj.get("tags")
    ok &= tags is None or (isinstance(tags, dict) and all(v is None or isinstance(v, str) for v in tags.values()))
    return None if ok else "bad_member"


def product_reason(value):
    if value is None:
        return "not_json"
    status, obj = parse(value)
    if status == "not_json":
        return "not_json"
    if status == "duplicate_key":
        return "duplicate_key" if obj else "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    ok = all(obj.get(m) is None or is_int(obj[m], 64, "-?") for m in ["id", "categoryId", "shopId", "brandId", "price"])
    ok &= all(obj.get(m) is None or is_int(obj[m], 32, "-?") for m in ["status", "type"])
    ok &= all(obj.get(m) is None or isinstance(obj[m], str) for m in ["code", "shopName", "brandName", "name", "imageUrl"])
    tags = obj.get("tags")
    ok &= tags is None or (isinstance(tags, list) and all(isinstance(t, str) for t in tags))
    if not ok:
        return "bad_member"
    if obj.get("id") is None:
        return "missing_id"
    if obj.get("price") is None:
        return "missing_price"
    return None


def student_reason(value):
    if value is None:
        return "not_json"
    status, obj = parse(value)
    if status == "not_json":
        return "not_json"
    if status == "duplicate_key":
        return "duplicate_key" if obj else "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    for m, label in (("id", "bad_id"), ("age", "bad_age")):
        if obj.get(m) is not None and not is_int(obj[m], 32, "[+-]?"):
            return label
    if any(obj.get(m) is not None and not isinstance(obj[m], str) for m in ("name", "password")):
        return "bad_member"
    if obj.get("id") is None:
        return "missing_id"
    if obj.get("age") is None:
        return "missing_age"
    return None


CASES = [
    ("metric_log", decode_metric_values, metric_reason),
    ("product_log", decode_product_values, product_reason),
    ("student_log", decode_student_values, student_reason),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,decoder,rule", CASES, ids=[c[0] for c in CASES])
def test_reasons_match_rules(spark, data_root, folder, table, decoder, rule):
    logs = spark.read.parquet(os.path.join(data_root, folder, f"{table}.parquet"))
    got = {(r.topic, r.partition, r.offset): r.reason for r in decoder(logs).select("topic", "partition", "offset", "reason").collect()}
    rows = logs.select("topic", "partition", "offset", F.col("value")).collect()
    want = {(r.topic, r.partition, r.offset): rule(None if r.value is None else bytes(r.value)) for r in rows}
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:5]


def strip_nulls(v):
    if isinstance(v, dict):
        return {k: strip_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [strip_nulls(x) for x in v]
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_documents_match_payloads(spark, data_root, folder):
    from kelpflow.plans import metrics as M

    base = os.path.join(data_root, folder)
    docs = {(r.partition, r.offset): (r["index"], json.loads(r.document)) for r in M.metrics_to_index(spark, base).collect()}
    logs = spark.read.parquet(os.path.join(base, "metric_log.parquet")).where("topic = 'node-metrics'").collect()
    want = {}
    for r in logs:
        if r.value is None or metric_reason(bytes(r.value)) is not None:
            continue
        obj = json.loads(bytes(r.value).decode("utf-8"))
        doc = {k: obj[k] for k in ("fields", "name", "tags", "timestamp") if obj.get(k) is not None}
        if "timestamp" in doc:
            doc["timestamp"] = int(doc["timestamp"])
        name = obj.get("name")
        want[(r.partition, r.offset)] = ("metrics_" + (name if name is not None else "null"), strip_nulls(doc))
    assert docs.keys() == want.keys()
    bad = [k for k in want if docs[k] != want[k]]
    assert not bad, [(docs[k], want[k]) for k in bad[:3]]
