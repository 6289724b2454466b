"""Requests that get no reply in time, found by deadlines that fire as event time moves on.

Each request waits under its stream and the window of time in which it came; a reply goes to every window whose requests
it can answer. Windows are independent of each other, so a busy stream spreads over tasks, and lines may arrive in any
order within the allowed delay. What waits is part of the query's state, so it survives a stop.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kelpflow.functions.events import parse_event_lines

ALERT = "stream string, seq long, id int, received_at timestamp, deadline timestamp"


def unanswered_requests(
    lines: DataFrame, request: str = "ping", reply: str = "pong", limit_seconds: float = 1800, delay_seconds: float = 0,
    window_seconds: float | None = None,
) -> DataFrame:
    """A stream of (stream, seq, id, received_at, deadline): each request without a reply in its stream up to its deadline.

    ``lines`` is a stream with seq, stream, received_at and value. Lines are ordered by (received_at, seq); a reply
    counts from directly after the request up to ``limit_seconds`` later, inclusive. An alert is given out once a line
    of any stream, parsed or not, is later than the deadline by more than ``delay_seconds``; lines that come in later
    than that delay are left out. A task holds one stream's requests of one window (by default as long as the limit).
    Names compare exactly. Times count in milliseconds.
    """
    limit = round(limit_seconds * 1000)
    width = round((window_seconds or limit_seconds) * 1000)
    # Spark drops rows at the watermark, too; one millisecond on top keeps lines that tie with the latest one.
    marked = lines.select("seq", "stream", "received_at", "value", (F.col("received_at") + F.expr("interval 1 millisecond")).alias("_clock"))
    marked = marked.withWatermark("_clock", f"{round(delay_seconds * 1000) + 1} milliseconds")
    events = parse_event_lines(marked, "drop").where(F.col("name").isin(request, reply))
    time, is_reply = F.unix_millis("received_at"), F.col("name") == reply
    first = F.when(is_reply, F.floor((time - limit) / width)).otherwise(F.floor(time / width))
    sent = events.select(
        "stream", F.explode(F.sequence(first, F.floor(time / width))).alias("window"), time.alias("time"), "seq", "id",
        is_reply.alias("is_reply"), (F.col("name") == request).alias("is_request"), "_clock",
    )

    def wait(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stream, window = key[0], int(key[1])
        waiting, replies = ([tuple(x) for x in part] for part in state.get) if state.exists else ([], [])
        for rows in batches:
            if rows.empty:  # only time has moved on
                continue
            asked = rows[rows["is_request"] & (rows["time"] // width == window)]
            waiting += zip(asked["time"].tolist(), asked["seq"].tolist(), asked["id"].tolist())
            answers = rows[rows["is_reply"]]
            replies += zip(answers["time"].tolist(), answers["seq"].tolist())
        replies.sort()

        def answered(row: tuple[int, int, int]) -> bool:
            at = bisect_right(replies, row[:2])
            return at < len(replies) and replies[at][0] <= row[0] + limit

        now = state.getCurrentWatermarkMs()
        waiting = [r for r in waiting if not answered(r)]
        late = [r for r in waiting if r[0] + limit < now]
        waiting = [r for r in waiting if r[0] + limit >= now]
        replies = [r for r in replies if r[0] >= now]  # an earlier request can't come any more
        close = (window + 1) * width + limit
        if waiting or now <= close:
            state.update(([list(r) for r in waiting], [list(r) for r in replies]))
            state.setTimeoutTimestamp(max(now, min([close, *(r[0] + limit for r in waiting)])))
        elif state.exists:
            state.remove()
        if late:
            yield pd.DataFrame(
                {
                    "stream": stream, "seq": [r[1] for r in late], "id": [r[2] for r in late],
                    "received_at": pd.to_datetime([r[0] for r in late], unit="ms"),
                    "deadline": pd.to_datetime([r[0] + limit for r in late], unit="ms"),
                }
            )

    return sent.groupBy("stream", "window").applyInPandasWithState(
        wait, ALERT, "waiting array<array<bigint>>, replies array<array<bigint>>", "append", GroupStateTimeout.EventTimeTimeout
    )


def numbered_socket_lines(lines: DataFrame, stream: str = "socket") -> DataFrame:
    """Lines from a socket (value, timestamp) with the columns of landed event lines.

    ``seq`` is the millisecond of arrival, then the line's place in what arrived together.
    """
    place = F.monotonically_increasing_id().bitwiseAND(0xFFF) * 256 + F.spark_partition_id()
    return lines.select(
        (F.unix_millis("timestamp") * (1 << 20) + place).alias("seq"), F.lit(stream).alias("stream"), F.col("timestamp").alias("received_at"), "value"
    )
