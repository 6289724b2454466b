"""Strict sequence patterns: consecutive rows that satisfy one predicate per step.

Rows are numbered within their key in order (see ``rank_within``). A match
starting at position p needs step i's predicate to hold at position p + i.
Every row emits one entry per step it satisfies, labelled with the start
position it would have in that step (its position minus i); entries are
grouped by (key, start), and a group holding all k steps is a match. A group
has at most k entries, so no group can grow with the data, and the whole
pattern costs one shuffle after the numbering. Matches overlap and nothing is
skipped after a match. Rows dropped before matching do not break adjacency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Ranges, rank_within


def match_sequence(
    df: DataFrame,
    steps: Sequence[tuple[str, Column]],
    order_by: Sequence[str],
    carry: Sequence[str],
    partition_by: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bounds: Ranges | None = None,
) -> DataFrame:
    """One row per match: the keys, then one struct per step holding ``carry``.

    ``steps`` is a list of (name, predicate). ``bounds`` cuts the
    first order column into ranges; any values keep the result exact and only
    change how evenly work is spread, so they may come from a cheap scan of
    the raw input.
    """
    keys = list(partition_by)
    ranked = rank_within(df, order_by, keys, "_pos", rows_per_bucket, bounds)
    row = F.struct(*[F.col(c) for c in carry])
    entries = F.array(
        *[
            F.when(pred, F.struct(F.lit(i).alias("step"), (F.col("_pos") - i).alias("start"), row.alias("row")))
            for i, (_, pred) in enumerate(steps)
        ]
    )
    exploded = ranked.select(*keys, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"))
    grouped = exploded.groupBy(*keys, F.col("_e.start").alias("_start")).agg(
        *[F.max(F.when(F.col("_e.step") == i, F.col("_e.row"))).alias(name) for i, (name, _) in enumerate(steps)]
    )
    complete = None
    for name, _ in steps:
        c = F.col(name).isNotNull()
        complete = c if complete is None else complete & c
    return grouped.where(complete).drop("_start")


def with_previous(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    previous: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bounds: Ranges | None = None,
    prefix: str = "previous_",
) -> DataFrame:
    """Every row with the ``previous`` columns of the row directly before it in its key.

    Each row is sent once as itself and once as the predecessor of the next
    position; grouping by (key, position) pairs them, two entries per group.
    """
    keys = list(partition_by)
    ranked = rank_within(df, order_by, keys, "_pos", rows_per_bucket, bounds)
    cols = [c for c in df.columns if c not in keys]
    me = F.struct(*[F.col(c) for c in cols])
    before = F.struct(*[F.col(c) for c in previous])
    both = F.array(
        F.struct(F.col("_pos").alias("n"), me.alias("me"), F.lit(None).cast(before_type(df, previous)).alias("before")),
        F.struct((F.col("_pos") + 1).alias("n"), F.lit(None).cast(before_type(df, cols)).alias("me"), before.alias("before")),
    )
    exploded = ranked.select(*keys, F.explode(both).alias("_e"))
    grouped = exploded.groupBy(*keys, F.col("_e.n").alias("_n")).agg(
        F.max("_e.me").alias("_me"), F.max("_e.before").alias("_before")
    )
    return grouped.where(F.col("_me").isNotNull()).select(
        *keys, *[F.col(f"_me.{c}").alias(c) for c in cols], *[F.col(f"_before.{c}").alias(prefix + c) for c in previous]
    )


def before_type(df: DataFrame, cols: Sequence[str]) -> str:
    """DDL of a struct holding ``cols`` with their types."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "struct<" + ",".join(f"`{c}`:{fields[c]}" for c in cols) + ">"
