"""Finds secrets in texts: by fixed forms, and by how random a string's characters follow each other.

Two character Markov models are trained from labelled samples, one of random strings (values that the fixed forms
find) and one of ordinary identifiers and words. A string whose log-likelihood ratio is high enough is reported too.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Assigned credentials, cloud access keys and hexadecimal digests, in the order in which they are listed.
ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
BLOCK = 512


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside further functions."""
    return F.get(F.transform(F.array(value), use), 0)


def running_sums(values: Column) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends"))

    def step(acc: Column, x: Column) -> Column:
        return F.struct((acc["at"] + x).alias("at"), F.array_append(acc["ends"], acc["at"] + x).alias("ends"))

    return F.aggregate(values, start, step, lambda acc: acc["ends"])


def running_ends(sizes: Column) -> Column:
    """Running sums of an array of integers, in blocks, so that long arrays take little more than linear time."""
    starts = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: running_sums(F.slice(sizes, b * BLOCK + 1, BLOCK)))

    def joined(blocks: Column) -> Column:
        totals = running_sums(F.transform(blocks, lambda ends: F.element_at(ends, -1)))
        return bind(totals, lambda t: F.flatten(F.transform(
            blocks, lambda ends, i: bind(F.coalesce(F.get(t, i - 1), F.lit(0)), lambda before: F.transform(ends, lambda e: e + before))
        )))

    return bind(blocks, joined)


def spans(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches as an array of (start, rank, kind, end), in code points."""

    def placed(found: Column) -> Column:
        sizes = F.flatten(F.zip_with(
            F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, hit: F.array(F.length(gap), F.length(hit))
        ))
        span = lambda ends: lambda hit, i: F.struct(
            F.get(ends, 2 * i).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            F.get(ends, 2 * i + 1).alias("end"), (keep(hit) if keep else F.lit(True)).alias("kept"),
        )
        every = bind(sizes, lambda sizes: bind(running_ends(sizes), lambda ends: F.transform(found, span(ends))))
        return F.transform(F.filter(every, lambda s: s["kept"]), lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"]))

    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def listed(found: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def transitions(token: Column) -> Column:
    """Codes of the neighbouring ASCII character pairs of a string."""
    n = F.length(token) - 1
    return bind(F.split(token, ""), lambda chars: F.zip_with(
        F.slice(chars, 1, n), F.slice(chars, 2, n), lambda x, y: F.ascii(x) * 128 + F.ascii(y)
    ))


def train_ratio(docs: DataFrame, text: str = "text", sample_documents: int = 20_000) -> list[float]:
    """Log-likelihood ratio of random against ordinary for each of the 128 x 128 character pairs.

    Labels come from the fixed forms, over a sample of about ``sample_documents`` documents. Both models are
    smoothed towards even odds over letters, digits and six signs, so too few samples give ratios near zero.
    """
    share = min(1.0, sample_documents / max(1, docs.count()))
    sample = docs.select(F.col(text).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    rest = F.regexp_replace("text", f"{ASSIGN}|{ACCESS}|{HEX}", " ")
    random = F.concat(
        F.filter(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1)), lambda v: (F.length(v) >= 12) & v.rlike("[0-9]")),
        *[F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (ACCESS, HEX)],
    )
    tokens = sample.select(F.explode(F.array(
        F.struct(F.lit(True).alias("random"), random.alias("tokens")),
        F.struct(F.lit(False).alias("random"), F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0)).alias("tokens")),
    )).alias("s")).select("s.random", F.explode("s.tokens").alias("token"))
    counts = tokens.select("random", F.explode(transitions(F.col("token"))).alias("pair")).groupBy("random", "pair").count().collect()
    seen = {kind: [0.0] * 16384 for kind in (True, False)}
    for r in counts:
        seen[r["random"]][r["pair"]] += r["count"]
    totals = {kind: [sum(pairs[128 * c : 128 * c + 128]) for c in range(128)] for kind, pairs in seen.items()}
    chance = lambda kind, pair: (seen[kind][pair] + 0.5) / (totals[kind][pair // 128] + 0.5 * 68)
    return [round(math.log(chance(True, pair) / chance(False, pair)), 4) for pair in range(16384)]


def scan_secrets(docs: DataFrame, ratio: list[float], text: str = "text", least: float = 12.0) -> DataFrame:
    """``docs`` with ``found``: an array of (start, rank, kind, end) in code points, end exclusive, in order.

    Kinds are ``assign`` (the value has at least 6 characters), ``access``, ``hex`` and ``random``. A random span
    has a log-likelihood ratio of at least ``least`` and may cover one of the others. A null or empty text has
    none. A column named ``found`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    table = F.from_json(F.lit(json.dumps(ratio)), "array<double>")
    score = lambda hit: F.aggregate(transitions(hit), F.lit(0.0), lambda acc, pair: acc + F.get(table, pair))
    value = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 6
    return docs.withColumn("found", F.array_sort(F.concat(
        spans(body, ASSIGN, "assign", 0, value), spans(body, ACCESS, "access", 1), spans(body, HEX, "hex", 2),
        spans(body, CANDIDATE, "random", 3, lambda hit: score(hit) >= least),
    )))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by fixed form, a checksum of those spans, and all spans."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    scanned = scan_secrets(docs, train_ratio(docs)).select("doc_id", "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("found", lambda s: s["rank"] < 3)
    return scanned.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
