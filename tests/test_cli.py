"""The command-line entry points run jobs end to end and write what the library functions return."""

import os

import pytest

from kelpflow.__main__ import main as run_batch
from kelpflow.plans import events as E
from kelpflow.plans import words as W


def test_batch_job_to_output(spark, sf0001, scratch):
    out = os.path.join(scratch, "pairs")
    run_batch(["match_event_pairs", "--source", sf0001, "--output", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in E.match_event_pairs(spark, sf0001).collect())


def test_batch_job_prints_in_order(spark, sf0001, capsys):
    run_batch(["word_reduce", "--source", sf0001, "--rows", "5", "--order-by", "line_no,position"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert lines[0].split("\t") == ["line_no", "position", "word", "value"]
    first = W.word_reduce(spark, sf0001).orderBy("line_no", "position").limit(5).collect()
    assert [ln.split("\t") for ln in lines[1:6]] == [[str(v) for v in r] for r in first]
