"""Per-record running state on streams: word counts, the doubling reduce, a user's reduce, totals.

The steps work on a batch in order (see ``streaming.ordered``) and leave one row per key, which never expires.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpflow.operators.fold import running_reduce
from kelpflow.operators.keyed import doubling_value
from kelpflow.plans.words import running_word_counts, tokens_of, word_totals
from kelpflow.streaming.ordered import Step


def count_step(batch: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(line_no, position, word, count) for every token of a batch of lines; leaves each word's total."""
    totals = word_totals(batch)
    if earlier is not None:
        totals = earlier.unionByName(totals).groupBy("word").agg(F.sum("total").alias("total"))
    return running_word_counts(batch, earlier=earlier).select("line_no", "position", "word", "count"), totals


def doubling_step(batch: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The shipped doubling reducer: (line_no, position, word, value INT)."""
    counted, totals = count_step(batch, earlier)
    return counted.select("line_no", "position", "word", doubling_value(F.col("count")).alias("value")), totals


def totals_updates(lines: DataFrame) -> DataFrame:
    """Per-word totals; in update mode each micro-batch emits the new totals of changed words."""
    return tokens_of(lines, ()).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def reduce_step(
    parse: Callable[[DataFrame], DataFrame], key: Sequence[str], order_by: Sequence[str], value_col: str,
    func: Callable[[Any, Any], Any], out_col: str = "value",
) -> Step:
    """A step that folds ``func(acc, value)`` per key, one output per input row.

    The accumulator has the type of ``value_col``. A key's first row seeds it; in later batches the accumulator left
    before goes ahead of the key's rows and seeds the fold in their place.
    """

    def step(batch: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        rows = parse(batch)
        ahead = rows.withColumn("_new", F.lit(True))
        if earlier is not None:
            seeds = earlier.withColumnRenamed("_acc", value_col).withColumn("_new", F.lit(False))
            ahead = ahead.unionByName(seeds, allowMissingColumns=True)
        folded = running_reduce(ahead, key, ["_new", *order_by], value_col, func, rows.schema[value_col].dataType, "_acc")
        left = folded.groupBy(*key).agg(F.max_by("_acc", F.struct("_new", *order_by)).alias("_acc"))
        return folded.where("_new").select(*rows.columns, F.col("_acc").alias(out_col)), left

    return step
