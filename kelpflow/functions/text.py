"""Text tokenising and string cleaning as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of these characters after lower-casing; every other
# character (accented letters, CJK, ligatures, punctuation) separates tokens.
WORD_PATTERN = "[a-z0-9_]+"

# Characters a table reader trims from both ends of a string: U+0000 to U+0020.
EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def word_tokens(text: Column) -> Column:
    """The line's tokens, in order, as an array of lower-case ASCII words.

    ``lower`` applies the Unicode default (locale-free) case mapping, so 'İ'
    becomes 'i' plus a combining dot and yields the token 'i'.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def tokenize(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` (0-based) and ``word``.

    Null, empty and separator-only lines give no rows. The split is a
    generator inside the scan's stage, so no shuffle happens here.
    """
    return lines.select(*keep, F.posexplode(word_tokens(F.col(text_col))).alias("position", "word"))


def trim_controls(text: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020; inner text stays."""
    return F.regexp_replace(text, EDGE_CONTROLS, "")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of a timestamp's UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
