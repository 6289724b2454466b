"""Event jobs over landed ``id,name`` lines: parsing, quarantine and sequence alerts.

The shipped pattern is an event with id 42 directly followed by an event with
id at least 10. Events are the lines that parse, ordered by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.functions import events as ev
from kelpflow.operators.ordered import Ranges, bucket_bounds
from kelpflow.operators.sequence import match_sequence
from kelpflow.sources.tables import read_table

ALERT_ID = 42
FOLLOW_MIN_ID = 10


def pair_steps() -> list[tuple[str, Column]]:
    return [("a", F.col("id") == ALERT_ID), ("b", F.col("id") >= FOLLOW_MIN_ID)]


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "event_lines")


def events_of(event_lines: DataFrame, on_error: str = "fail") -> DataFrame:
    return ev.parse_event_lines(event_lines.select("seq", "stream", "value"), on_error)


def parse_event_lines(spark: SparkSession, base: str, on_error: str = "drop") -> DataFrame:
    """Typed events (seq, stream, id, name) in drop mode."""
    return events_of(lines(spark, base), on_error=on_error)


def event_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are skipped or bad: (seq, stream, value, reason)."""
    return ev.event_line_rejects(lines(spark, base).select("seq", "stream", "value"))


def seq_bounds(event_lines: DataFrame) -> Ranges:
    """Ranges of seq for spreading the matching, from the raw lines' seq column alone."""
    return bucket_bounds(event_lines.select("seq"), "seq")


def pairs(events: DataFrame, by_stream: bool, bounds: Ranges | None = None) -> DataFrame:
    keys = ["stream"] if by_stream else []
    m = match_sequence(
        events,
        pair_steps(),
        ["seq"],
        ["seq", "id", "name"],
        keys,
        bounds=bounds,
    )
    return m.select(
        *keys,
        F.col("a.seq").alias("first_seq"),
        F.col("a.id").alias("first_id"),
        F.col("a.name").alias("first_name"),
        F.col("b.seq").alias("second_seq"),
        F.col("b.id").alias("second_id"),
        F.col("b.name").alias("second_name"),
    )


def alert_text(first_id: Column, first_name: Column, second_id: Column, second_name: Column) -> Column:
    """``id,name`` of each step joined by a newline; ids in plain decimal."""
    return F.concat(
        first_id.cast("string"), F.lit(","), first_name, F.lit("\n"), second_id.cast("string"), F.lit(","), second_name
    )


def match_event_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Adjacent (42, >=10) event pairs over all streams in seq order."""
    raw = lines(spark, base)
    return pairs(events_of(raw, on_error="drop"), by_stream=False, bounds=seq_bounds(raw))


def match_event_pairs_by_stream(spark: SparkSession, base: str) -> DataFrame:
    """The same pattern with adjacency inside each stream."""
    raw = lines(spark, base)
    return pairs(events_of(raw, on_error="drop"), by_stream=True, bounds=seq_bounds(raw))


def sequence_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every (42, >=10) pair as a two-line alert text, over all streams."""
    p = match_event_pairs(spark, base)
    return p.select(
        "first_seq", "second_seq", alert_text(F.col("first_id"), F.col("first_name"), F.col("second_id"), F.col("second_name")).alias("alert")
    )


def match_event_triples(spark: SparkSession, base: str) -> DataFrame:
    """Three adjacent events: id 42, then id >= 10, then id 42."""
    raw = lines(spark, base)
    m = match_sequence(
        events_of(raw, on_error="drop"),
        [("a", F.col("id") == ALERT_ID), ("b", F.col("id") >= FOLLOW_MIN_ID), ("c", F.col("id") == ALERT_ID)],
        ["seq"],
        ["seq"],
        bounds=seq_bounds(raw),
    )
    return m.select(F.col("a.seq").alias("first_seq"), F.col("b.seq").alias("second_seq"), F.col("c.seq").alias("third_seq"))


def event_id_counts(spark: SparkSession, base: str) -> DataFrame:
    """Parsed events per (stream, id) with the first and last seq."""
    return parse_event_lines(spark, base).groupBy("stream", "id").agg(
        F.count(F.lit(1)).alias("events"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


def sequence_alert_counts_by_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per stream: number of per-stream matches and the first and last completing seq."""
    return match_event_pairs_by_stream(spark, base).groupBy("stream").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("second_seq").alias("first_alert_seq"),
        F.max("second_seq").alias("last_alert_seq"),
    )


def _events_sql() -> str:
    from kelpflow.functions.digits import _FROM, _TO

    digits_from = _FROM.replace("'", "''")
    return f"""
with split as (
  select seq, stream, value, string_split(regexp_replace(value, ',+$', ''), ',') as f from event_lines
), typed as (
  select seq, stream, value, f,
         case when regexp_full_match(f[1], '[+-]?\\p{{Nd}}+')
              then try_cast(translate(f[1], '{digits_from}', '{_TO}') as INTEGER) end as id
  from split
), classified as (
  select seq, stream, value, id, f[2] as name,
         case when value is null or value = '' then 'empty'
              when len(f) <> 2 then 'field_count'
              when id is null then 'bad_id' end as reason
  from typed
)"""


# DuckDB statements stating the event jobs' results over a view named event_lines.
# Digits of every script are mapped to ASCII with the same rule-built table the
# jobs use.
PARSE_EVENT_LINES_SQL = _events_sql() + """
select seq, stream, id, name from classified where reason is null
"""

EVENT_LINE_REJECTS_SQL = _events_sql() + """
select seq, stream, value, reason from classified where reason is not null
"""

EVENT_ID_COUNTS_SQL = _events_sql() + """
select stream, id, count(*)::BIGINT as events, min(seq) as first_seq, max(seq) as last_seq
from classified where reason is null group by stream, id
"""

_PAIRS_SQL = _events_sql() + """
, ev as (select * from classified where reason is null), nx as (
  select KEY_COL seq as first_seq, id as first_id, name as first_name,
         lead(seq) over w as second_seq, lead(id) over w as second_id, lead(name) over w as second_name
  from ev window w as (PARTITION order by seq)
)
select * from nx where first_id = 42 and second_id >= 10
"""

MATCH_EVENT_PAIRS_SQL = _PAIRS_SQL.replace("KEY_COL", "").replace("PARTITION", "")
MATCH_EVENT_PAIRS_BY_STREAM_SQL = _PAIRS_SQL.replace("KEY_COL", "stream,").replace("PARTITION", "partition by stream")

SEQUENCE_ALERTS_SQL = f"""
select first_seq, second_seq,
       first_id::VARCHAR || ',' || first_name || chr(10) || second_id::VARCHAR || ',' || second_name as alert
from ({MATCH_EVENT_PAIRS_SQL}) p
"""

SEQUENCE_ALERT_COUNTS_BY_STREAM_SQL = f"""
select stream, count(*)::BIGINT as alerts, min(second_seq) as first_alert_seq, max(second_seq) as last_alert_seq
from ({MATCH_EVENT_PAIRS_BY_STREAM_SQL}) p group by stream
"""

MATCH_EVENT_TRIPLES_SQL = _events_sql() + """
, ev as (select * from classified where reason is null), nx as (
  select seq as first_seq, id as a, lead(seq) over w as second_seq, lead(id) over w as b,
         lead(seq, 2) over w as third_seq, lead(id, 2) over w as c
  from ev window w as (order by seq)
)
select first_seq, second_seq, third_seq from nx where a = 42 and b >= 10 and c = 42
"""

SEQUENCE_ALERTS_BY_STREAM_SQL = f"""
select stream, first_seq, second_seq,
       first_id::VARCHAR || ',' || first_name || chr(10) || second_id::VARCHAR || ',' || second_name as alert
from ({MATCH_EVENT_PAIRS_BY_STREAM_SQL}) p
"""

# The landed event table: parsed events with their landing time and its UTC day.
EVENTS_TO_TABLE_SQL = _events_sql() + """
select c.seq, c.stream, e.received_at at time zone 'UTC' as received_at, c.id, c.name,
       (e.received_at at time zone 'UTC')::DATE as day
from classified c join event_lines e on e.seq = c.seq
where c.reason is null
"""
