"""Word jobs: tokenising, totals, running counts and rankings against plain Python."""

import collections

from pyspark.sql import functions as F

import duckdb
import pytest

from kelpflow.operators.keyed import running_count
from kelpflow.plans import words as W
from kelpflow.plans.words import running_word_counts, tokens_of

FIXTURE_LINES = [
    (0, "s1", "To be, or not to be,--that is the question:--"),
    (1, "s1", "Whether 'tis nobler in the mind to suffer"),
    (2, "s2", "Café naïve a_b 3.14"),
    (3, "s2", "数据 ok"),
    (4, "s2", "--"),
    (5, "s2", None),
    (6, "s2", ""),
    (7, "s1", "İ ﬁx THE the\tThe\r"),
    (8, "s1", "To be, or not to be,--that is the question:--"),
]


def lines_df(spark, rows=FIXTURE_LINES):
    return spark.createDataFrame(
        [(n, s, v) for n, s, v in rows],
        "line_no bigint, stream string, value string",
    ).selectExpr("line_no", "stream", "timestamp'2024-03-04 00:00:00' + make_interval(0,0,0,0,0,0,line_no) as received_at", "value")


def py_tokens(rows):
    import re

    out = []
    for n, _, v in rows:
        if v is None:
            continue
        for i, w in enumerate(re.findall("[a-z0-9_]+", v.lower())):
            out.append((n, i, w))
    return out


def test_tokenize_edge_cases(spark):
    got = {(r.line_no, r.position, r.word) for r in tokens_of(lines_df(spark)).collect()}
    assert got == set(py_tokens(FIXTURE_LINES))
    words_of_2 = [w for n, _, w in sorted(got) if n == 2]
    assert words_of_2 == ["caf", "na", "ve", "a_b", "3", "14"]
    assert [w for n, _, w in sorted(got) if n == 3] == ["ok"]
    assert [w for n, _, w in sorted(got) if n == 7] == ["i", "x", "the", "the", "the"]


def test_fixture_counts(spark):
    rows = FIXTURE_LINES[:2]
    counted = running_word_counts(lines_df(spark, rows)).collect()
    assert len(counted) == 18
    to = sorted((r.line_no, r.position, r["count"]) for r in counted if r.word == "to")
    assert [c for _, _, c in to] == [1, 2, 3]


@pytest.mark.parametrize("per_bucket", [1, 2, 1000])
def test_running_count_matches_loop(spark, per_bucket):
    toks = tokens_of(lines_df(spark))
    got = {(r.line_no, r.position): r["count"] for r in running_count(toks, ["word"], ["line_no", "position"], rows_per_bucket=per_bucket).collect()}
    seen = collections.Counter()
    want = {}
    for n, i, w in sorted(py_tokens(FIXTURE_LINES)):
        seen[w] += 1
        want[(n, i)] = seen[w]
    assert got == want


def test_doubling_reduce_wraps(spark):
    from pyspark.sql import functions as F

    from kelpflow.operators.keyed import doubling_value

    df = spark.range(1, 40).select(F.col("id").alias("n"), doubling_value(F.col("id")).alias("v"))
    vals = {r.n: r.v for r in df.collect()}
    assert vals[1] == 1 and vals[31] == 1073741824 and vals[32] == -2147483648 and vals[33] == 0 and vals[39] == 0


def test_word_count_matches_duckdb(spark, sf001):
    got = {r.word: r.total for r in W.word_count(spark, sf001).collect()}
    con = duckdb.connect()
    want = dict(
        con.sql(
            f"select w, count(*) from (select unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) w "
            f"from '{sf001}/text_lines.parquet') group by w"
        ).fetchall()
    )
    assert got == want


def test_word_reduce_and_first_seen(spark, sf001):
    red = W.word_reduce(spark, sf001)
    the = [r.value for r in red.where("word = 'the'").orderBy("line_no", "position").limit(34).collect()]
    assert the[:3] == [1, 2, 4] and the[31] == -2147483648 and the[32] == 0
    fs = {r.word: r for r in W.word_first_seen(spark, sf001).collect()}
    con = duckdb.connect()
    want = con.sql(
        f"select w, min(line_no), count(distinct line_no) from (select line_no, unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) w "
        f"from '{sf001}/text_lines.parquet') group by w"
    ).fetchall()
    for w, first, n in want:
        assert fs[w].first_line_no == first and fs[w].lines == n


def test_top_words_and_approx(spark, sf001):
    totals = {r.word: r.total for r in W.word_count(spark, sf001).collect()}
    n = sum(totals.values())
    top = W.top_words(spark, sf001).collect()
    exp = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [(r.word, r.total) for r in top] == exp and [r.rank for r in top] == list(range(1, 101))
    approx = {r.word: r.estimate for r in W.top_words_approx(spark, sf001).collect()}
    assert len(approx) <= 100
    for w, t in totals.items():
        if t > 0.01 * n:
            assert w in approx
    for w, e in approx.items():
        assert totals[w] >= 0.005 * n and abs(totals[w] - e) <= 0.001 * n


def test_distinct_words_approx(spark, sf001):
    exact = collections.defaultdict(set)
    for r in tokens_of(W.lines(spark, sf001), ("stream",)).collect():
        exact[r.stream].add(r.word)
    got = {r.stream: r.distinct_words for r in W.distinct_words_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for s, ws in exact.items():
        allowed = 1 if len(ws) < 50 else 0.02 * len(ws)
        assert abs(got[s] - len(ws)) <= allowed


@pytest.mark.parametrize("per_bucket", [1, 3, 1000])
def test_running_sum_matches_loop(spark, per_bucket):
    from kelpflow.operators.keyed import running_sum

    rows = [(k, t, (t * 7 + ord(k)) % 11 - 5) for k in ("a", "b", "a", "c") for t in range(k == "a" and 20 or 6)]
    rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): r.running for r in running_sum(df, ["k"], ["t"], "v", rows_per_bucket=per_bucket).collect()}
    acc, want = collections.Counter(), {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        acc[k] += v
        want[(k, t)] = acc[k]
    assert got == want


def test_reduce_step_carries_accumulators(spark, sf0001):
    from pyspark.sql import functions as F

    from kelpflow.operators.fold import doubling_reducer
    from kelpflow.streaming.running import reduce_step

    lines = W.lines(spark, sf0001)
    step = reduce_step(lambda b: tokens_of(b).withColumn("one", F.lit(1)), ["word"], ["line_no", "position"], "one", doubling_reducer)
    first, left = step(lines.where("line_no < 90"), None)
    second, _ = step(lines.where("line_no >= 90"), left)
    got = sorted(tuple(r) for r in first.union(second).select("line_no", "position", "word", "value").collect())
    assert got == sorted(tuple(r) for r in W.word_reduce(spark, sf0001).collect())


@pytest.mark.parametrize("per_bucket", [1, 4, 1000])
def test_associative_fold_matches_loop(spark, per_bucket):
    import operator

    from pyspark.sql.types import LongType, StringType

    from kelpflow.operators.fold import running_reduce, running_reduce_associative

    rows = [(k, t, (t * 5 + len(k)) % 9) for k in ("hot", "a", "b") for t in range(40 if k == "hot" else 5)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): r.value for r in running_reduce_associative(df, ["k"], ["t"], "v", operator.add, LongType(), rows_per_bucket=per_bucket).collect()}
    seq = {(r.k, r.t): r.value for r in running_reduce(df, ["k"], ["t"], "v", operator.add, LongType()).collect()}
    acc, want = collections.Counter(), {}
    for k, t, v in sorted(rows):
        acc[k] += v
        want[(k, t)] = acc[k]
    assert got == want == seq
    words = df.withColumn("s", df.k.substr(1, 1))
    cat = running_reduce_associative(words, ["k"], ["t"], "s", lambda a, b: a + b, StringType(), rows_per_bucket=per_bucket)
    assert {(r.k, r.t): r.value for r in cat.collect()}[("hot", 39)] == "h" * 40


def test_user_function_query_and_doubling_fold(spark, sf0001):
    from pyspark.sql.types import IntegerType

    from kelpflow.operators.fold import doubling_reducer, running_reduce

    got = {(r.line_no, r.position, r.word, r.value) for r in W.running_reduce_user_function(spark, sf0001).collect()}
    want = {(r.line_no, r.position, r.word, r["count"]) for r in W.word_running_count(spark, sf0001).collect()}
    assert got == want
    toks = tokens_of(W.lines(spark, sf0001)).withColumn("one", F.lit(1))
    doubled = running_reduce(toks, ["word"], ["line_no", "position"], "one", doubling_reducer, IntegerType())
    assert {tuple(r) for r in doubled.select("line_no", "position", "word", "value").collect()} == {
        tuple(r) for r in W.word_reduce(spark, sf0001).collect()
    }
