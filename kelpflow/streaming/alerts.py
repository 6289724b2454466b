"""Strict sequence patterns on a stream of events, carried across micro-batches.

A batch is matched together with the last k-1 events before it (of each key, for a k-step pattern), so a match whose
first events arrived earlier is still found. Matching itself is ``operators.sequence.match_sequence``: positions are
counted by ranges, so neither a busy key nor a stream matched without a key lands in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelpflow.operators.ordered import bucket_bounds
from kelpflow.operators.sequence import match_sequence
from kelpflow.plans.events import alert_text, events_of, pair_steps
from kelpflow.streaming.ordered import Step


def last_rows(rows: DataFrame, n: int, order_by: str, keys: Sequence[str] = ()) -> DataFrame:
    """The last ``n`` rows of each key, or of all rows without keys."""
    last_first = F.col(order_by).desc()
    if not keys:
        return rows.orderBy(last_first).limit(n)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(last_first))
    return rows.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def match_step(
    parse: Callable[[DataFrame], DataFrame], steps: Sequence[tuple[str, Column]], order_by: str, carry: Sequence[str], keys: Sequence[str] = (),
) -> Step:
    """A step that gives out the matches completed by a batch: the keys, then a struct of ``carry`` per pattern step.

    ``parse`` turns the batch's raw rows into events; ``order_by`` must be among ``carry`` and in the raw rows.
    """

    def step(batch: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        events = parse(batch).select(*keys, *carry)
        if earlier is not None:
            events = earlier.unionByName(events)
        matches = match_sequence(events, steps, [order_by], carry, keys, bounds=bucket_bounds(batch, order_by))
        return matches, last_rows(events, len(steps) - 1, order_by, keys)

    return step


def alerts_step(by_stream: bool = True) -> Step:
    """Alerts (stream if ``by_stream``, first_seq, second_seq, alert) for id 42 directly followed by an id of at least 10."""
    keys = ["stream"] if by_stream else []
    matched = match_step(lambda lines: events_of(lines, "drop"), pair_steps(), "seq", ["seq", "id", "name"], keys)

    def step(batch: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        pairs, left = matched(batch, earlier)
        alert = alert_text(F.col("a.id"), F.col("a.name"), F.col("b.id"), F.col("b.name")).alias("alert")
        return pairs.select(*keys, F.col("a.seq").alias("first_seq"), F.col("b.seq").alias("second_seq"), alert), left

    return step
