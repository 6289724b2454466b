"""Parsing raw ``id,name`` event lines.

A line is skipped when it is null or empty, or when, after removing all
trailing commas, it does not split on ',' into exactly two fields. A two-field
line is bad when its first field is not an optional sign and decimal digits
(any script) with a 32-bit value. The name is the second field as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpflow.functions.digits import parse_int32
from kelpflow.functions.records import rows_where

EMPTY, FIELD_COUNT, BAD_ID = "empty", "field_count", "bad_id"


def classify_event_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``_reason`` (null for a good line), ``id`` and ``name`` to every line.

    Each step is a projection of its own, so a line is split once and its id read once.
    """
    text = F.col(text_col)
    reason = (
        F.when(text.isNull() | (F.length(text) == 0), F.lit(EMPTY))
        .when(F.size("_fields") != 2, F.lit(FIELD_COUNT))
        .when(F.col("id").isNull(), F.lit(BAD_ID))
    )
    split = lines.withColumn("_fields", F.split(F.regexp_replace(text, r",+\z", ""), ",", -1))
    read = split.withColumns({"id": parse_int32(F.get("_fields", 0)), "name": F.get("_fields", 1)})
    return read.withColumn("_reason", reason).drop("_fields")


def parse_event_lines(lines: DataFrame, on_error: str = "fail", text_col: str = "value") -> DataFrame:
    """Typed events ``(..., id, name)`` from the lines that parse.

    Skipped lines are dropped in both modes. A bad line fails the job under
    ``on_error="fail"`` and is dropped under ``"drop"``.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    classified = classify_event_lines(lines, text_col)
    keep = [c for c in lines.columns if c != text_col]
    if on_error == "drop":
        return rows_where(classified, F.col("_reason").isNull(), [*keep, "id", "name"])
    bad = F.col("_reason") == BAD_ID
    checked_id: Column = F.when(
        bad, F.raise_error(F.concat(F.lit("event line with a bad id: "), F.col(text_col)))
    ).otherwise(F.col("id")).cast("int")
    return (
        classified.where(F.col("_reason").isNull() | bad)
        .select(*keep, checked_id.alias("id"), "name")
    )


def event_line_rejects(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """The lines parsing skips or cannot parse, with ``reason``; the raw text is kept."""
    keep = [c for c in lines.columns if c != text_col]
    bad = rows_where(classify_event_lines(lines, text_col), F.col("_reason").isNotNull(), [*keep, text_col, "_reason"])
    return bad.withColumnRenamed("_reason", "reason")
