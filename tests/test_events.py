"""Event-line parsing and sequence matching against plain Python loops."""

import re

import pytest
from pyspark.sql import functions as F

from kelpflow.functions import events as ev
from kelpflow.operators.sequence import match_sequence
from kelpflow.plans import events as E

# Event lines made up for the test, including deliberately malformed ones.
FIXTURE = [
    (0, "42,a"), (1, "42,b"), (2, "10,c"), (3, "42,d"), (4, "9,e"), (5, "11,f"), (6, "42,g"),
    (7, ""), (8, "1,x,y"), (9, "42,"), (10, "15,h,,"), (11, "42,i"),
]


def py_parse(value):
    if value is None or value == "":
        return "empty", None, None
    fields = re.sub(",+$", "", value).split(",")
    if len(fields) != 2:
        return "field_count", None, None
    f = fields[0]
    if not re.fullmatch(r"[+-]?\d+", f):
        return "bad_id", None, None
    n = int(f)
    if not -(2**31) <= n < 2**31:
        return "bad_id", None, None
    return None, n, fields[1]


def lines_df(spark, rows, streams=None):
    data = [(s, (streams[i] if streams else "main"), v) for i, (s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, stream string, value string")


def py_pairs(rows, by_stream=False):
    events = []
    for seq, stream, value in rows:
        r, i, n = py_parse(value)
        if r is None:
            events.append((seq, stream, i, n))
    events.sort()
    out = []
    groups = {}
    for e in events:
        groups.setdefault(e[1] if by_stream else None, []).append(e)
    for g in groups.values():
        for a, b in zip(g, g[1:]):
            if a[2] == 42 and b[2] >= 10:
                out.append((a[0], b[0]))
    return sorted(out)


def test_fixture_pairs(spark):
    events = ev.parse_event_lines(lines_df(spark, FIXTURE), "drop")
    got = sorted((r.first_seq, r.second_seq) for r in E.pairs(events, False).collect())
    assert got == [(0, 1), (1, 2), (6, 10)]
    named = {r.seq: (r.id, r.name) for r in events.collect()}
    assert named[10] == (15, "h") and 9 not in named and 8 not in named


def test_parse_edge_cases(spark):
    rows = ["x,a", " 42,a", ",a", "4.2,a", "2147483648,a", "+7,b", "007,z", "٤٢,d", "-2147483648,m", None, "42,", "1,x,y", "42, "]
    df = lines_df(spark, list(enumerate(rows)))
    rej = {r.seq: r.reason for r in ev.event_line_rejects(df).collect()}
    assert rej == {0: "bad_id", 1: "bad_id", 2: "bad_id", 3: "bad_id", 4: "bad_id", 9: "empty", 10: "field_count", 11: "field_count"}
    ok = {r.seq: (r.id, r.name) for r in ev.parse_event_lines(df, "drop").collect()}
    assert ok == {5: (7, "b"), 6: (7, "z"), 7: (42, "d"), 8: (-2147483648, "m"), 12: (42, " ")}


@pytest.mark.parametrize("bad", ["x,a", " 42,a", ",a", "4.2,a", "2147483648,a"])
def test_fail_mode_raises(spark, bad):
    df = lines_df(spark, [(0, "42,a"), (1, bad)])
    with pytest.raises(Exception):
        ev.parse_event_lines(df, "fail").collect()


def test_fail_mode_skips_quietly(spark):
    df = lines_df(spark, [(0, "42,a"), (1, ""), (2, "1,x,y"), (3, "42,")])
    assert ev.parse_event_lines(df, "fail").count() == 1


@pytest.mark.parametrize("per_bucket", [1, 2, 3, 1000])
def test_pairs_and_triples_against_loop(spark, per_bucket):
    import random

    rnd = random.Random(per_bucket)
    rows = []
    seq = 0
    for _ in range(300):
        seq += rnd.choice([1, 1, 2, 7])
        v = rnd.choice(["42,a", "42,b", "10,c", "9,x", "11,y", "", "1,2,3", "x,y", "55,z"])
        rows.append((seq, rnd.choice(["s1", "s2", "s3"]), v))
    df = spark.createDataFrame(rows, "seq bigint, stream string, value string")
    events = ev.parse_event_lines(df, "drop")
    for by_stream in (False, True):
        keys = ["stream"] if by_stream else []
        m = match_sequence(events, [("a", F.col("id") == 42), ("b", F.col("id") >= 10)], ["seq"], ["seq"], keys, per_bucket)
        got = sorted((r.a.seq, r.b.seq) for r in m.collect())
        assert got == py_pairs(rows, by_stream)
    m3 = match_sequence(
        events, [("a", F.col("id") == 42), ("b", F.col("id") >= 10), ("c", F.col("id") == 42)], ["seq"], ["seq"], [], per_bucket
    )
    parsed = sorted((s, i) for s, _, v in rows for r, i, _n in [py_parse(v)] if r is None)
    want = [
        (a[0], b[0], c[0])
        for a, b, c in zip(parsed, parsed[1:], parsed[2:])
        if a[1] == 42 and b[1] >= 10 and c[1] == 42
    ]
    assert sorted((r.a.seq, r.b.seq, r.c.seq) for r in m3.collect()) == want


def test_table_pairs_against_loop(spark, sf001):
    raw = [(r.seq, r.stream, r.value) for r in E.lines(spark, sf001).collect()]
    got = sorted((r.first_seq, r.second_seq) for r in E.match_event_pairs(spark, sf001).collect())
    assert got == py_pairs(raw)
    got_s = sorted((r.first_seq, r.second_seq) for r in E.match_event_pairs_by_stream(spark, sf001).collect())
    assert got_s == py_pairs(raw, True)
    alerts = E.sequence_alerts(spark, sf001).collect()
    assert len(alerts) == len(got) and all(a.alert.count("\n") >= 1 for a in alerts)
    n_events = E.parse_event_lines(spark, sf001).count()
    n_rej = E.event_line_rejects(spark, sf001).count()
    assert n_events + n_rej == len(raw)
    assert E.event_id_counts(spark, sf001).agg(F.sum("events")).first()[0] == n_events
