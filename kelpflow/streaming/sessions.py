"""Sessions on a stream of events: from a start event to the next end event of the same stream and id.

Among the start and end events of a key, a start opens a session unless the one before it is a start, and an end closes
one only if the one before it is a start. The two kinds that are left alternate, so each end lies directly behind its
start. Events in between are counted by positions. Nothing of this needs a key's events in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.functions.events import parse_event_lines
from kelpflow.operators.ordered import rank_within
from kelpflow.operators.sequence import with_previous
from kelpflow.sinks.tables import read_current, store_rows
from kelpflow.streaming.ordered import Step

KEY, ORDER = ["stream", "id"], ["received_at", "seq"]
SESSION = ["stream", "id", "start_seq", "end_seq", "started_at", "ended_at", "events"]


def session_step(start: str = "login", end: str = "logout") -> Step:
    """A step that gives out the sessions that end in a batch and leaves those still open, with their events so far.

    Events are ordered by (received_at, seq). Names compare exactly. Sessions never time out.
    """
    if start == end:
        raise ValueError("sessions need different names for their start and end")

    def step(lines: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        opens = F.when(F.col("name") == start, True).when(F.col("name") == end, False)
        events = parse_event_lines(lines.select("seq", "stream", "received_at", "value"), "drop")
        events = events.select(*KEY, *ORDER, opens.alias("opens"), F.lit(1).cast("long").alias("events"))
        if earlier is not None:  # an open session goes on as its start event, which stands for all its events so far
            going = earlier.select(*KEY, F.col("started_at").alias("received_at"), F.col("start_seq").alias("seq"), F.lit(True).alias("opens"), "events")
            events = going.unionByName(events)
        placed = store_rows(rank_within(store_rows(events, "sessions"), ORDER, KEY, "place"), "sessions")
        marks = with_previous(placed.where("opens is not null"), ORDER, KEY, ["opens"])
        turns = store_rows(marks.where("opens != coalesce(previous_opens, false)").drop("previous_opens"), "sessions")
        closed = with_previous(turns, ORDER, KEY, ["seq", "received_at", "place", "events"]).where("not opens").select(
            *KEY, F.col("previous_seq").alias("start_seq"), F.col("seq").alias("end_seq"), F.col("previous_received_at").alias("started_at"),
            F.col("received_at").alias("ended_at"), (F.col("place") - F.col("previous_place") + F.col("previous_events")).alias("events"),
        )
        last = turns.groupBy(*KEY).agg(F.max_by(F.struct("opens", "seq", "received_at", "place", "events"), "place").alias("turn")).where("turn.opens")
        ends = placed.groupBy(*KEY).agg(F.max("place").alias("end"))
        still_open = last.join(ends, KEY).select(
            *KEY, F.col("turn.seq").alias("start_seq"), F.col("turn.received_at").alias("started_at"),
            (F.col("end") - F.col("turn.place") + F.col("turn.events")).alias("events"),
        )
        return closed, still_open

    return step


def read_sessions(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """All sessions found so far (stream, id, start_seq, end_seq, started_at, ended_at, events); open ones have no end."""
    closed = spark.read.parquet(output).select(*SESSION)
    still_open = read_current(spark, f"{checkpoint}/kept")
    return closed.unionByName(still_open, allowMissingColumns=True)
