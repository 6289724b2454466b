"""Strict JSON checks and typed member access, all as JVM column expressions.

A message value is accepted as JSON when it is valid UTF-8 holding exactly one
JSON value. The text is parsed once into a VARIANT, wrapped in brackets so
that trailing content (a second value, stray characters) makes the parse fail.
The variant parser also rejects duplicate keys at any depth; to tell those
documents apart from broken ones, the same bracketed text is read by the
lenient path parser, after checking that nothing outside double-quoted strings
uses single quotes and that no string holds a raw control character (the two
things that parser tolerates and JSON forbids).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string literal whose characters are all legal (no raw control characters).
# Possessive repeats keep the matcher from recursing once per character.
_STRICT_STRING = r'"(?:[^"\\\x00-\x1f]|\\.)*+"'
# Compact JSON text is consumed string by string, so that no pattern starts
# inside one: first members whose value is null go, with the comma after them,
# then commas that are left before a closing brace.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_NULL_MEMBER = rf"({_STRING})(?!:null[,}}])|{_STRING}:null(?:,|(?=\}}))"
_LAST_COMMA = rf"({_STRING})|,(?=\}})"

_INTEGER_SCHEMAS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


@dataclass(frozen=True)
class ParsedJson:
    """Columns holding the outcome of reading one message value."""

    is_null: Column  # the value itself is null (a tombstone)
    not_json: Column  # not UTF-8, or not exactly one JSON value
    duplicate_key: Column  # valid JSON apart from a repeated key
    top: Column  # kind of the top-level value: object, array, string, number, boolean, null
    root: Column  # the parsed value as a VARIANT (null unless fully valid)


def value_text(value: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def _top_kind_from_text(text: Column) -> Column:
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def with_parsed_json(df: DataFrame, value_col: str, prefix: str = "_j") -> tuple[DataFrame, ParsedJson]:
    """Parse ``value_col`` (BINARY or STRING) strictly, once per row (see module notes).

    The work is split over projections so that the parse and each check run
    once; the returned columns refer to the added ``prefix`` columns.
    """
    text = F.col(value_col).cast("string")
    step1 = df.withColumns(
        {
            f"{prefix}_text": text,
            f"{prefix}_wrapped": F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))),
        }
    )
    t = F.col(f"{prefix}_text")
    wrapped = F.col(f"{prefix}_wrapped")
    root = F.try_variant_get(wrapped, "$[0]", "variant")
    # A text holding "]" may close the added bracket itself; as an object member it cannot.
    as_member = F.concat(F.lit('{"v":'), t, F.lit("}"))
    enclosed = ~F.contains(t, F.lit("]")) | F.try_parse_json(as_member).isNotNull()
    one_value = wrapped.isNotNull() & root.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull() & enclosed
    utf8 = F.is_valid_utf8(t)
    lenient_ok = F.get_json_object(F.concat(F.lit("["), t, F.lit("]")), "$").isNotNull() & F.get_json_object(as_member, "$").isNotNull()
    duplicate = F.when(
        wrapped.isNull(), lenient_ok & ~F.regexp_replace(t, _STRICT_STRING, "").rlike("[\"']")
    ).otherwise(F.lit(False))
    step2 = step1.withColumns(
        {
            f"{prefix}_utf8": F.coalesce(utf8, F.lit(False)),
            f"{prefix}_one": F.coalesce(one_value, F.lit(False)),
            f"{prefix}_dup": F.coalesce(duplicate, F.lit(False)),
            f"{prefix}_top": _top_kind_from_text(t),
            f"{prefix}_root0": root,
        }
    ).drop(f"{prefix}_wrapped")
    is_null = F.col(value_col).isNull()
    u, one, dup = F.col(f"{prefix}_utf8"), F.col(f"{prefix}_one"), F.col(f"{prefix}_dup")
    step3 = step2.withColumn(f"{prefix}_root", F.when(u & one, F.col(f"{prefix}_root0"))).drop(
        f"{prefix}_root0", f"{prefix}_text"
    )
    parsed = ParsedJson(
        is_null=is_null,
        not_json=~is_null & (~u | (~one & ~dup)),
        duplicate_key=~is_null & u & dup,
        top=F.col(f"{prefix}_top"),
        root=F.col(f"{prefix}_root"),
    )
    return step3, parsed


def with_members(
    df: DataFrame, root: Column, names: list[str], prefix: str = "_m", schemas: list[str] | None = None
) -> DataFrame:
    """Add ``<prefix>_<name>`` (member VARIANT) per name and ``<prefix>s_<name>`` (its schema).

    ``schemas`` limits the schema columns to the named members; a schema walks
    the whole value, which matters for large objects.
    """
    step = df.withColumns({f"{prefix}_{n}": member(root, n) for n in names})
    wanted = names if schemas is None else schemas
    return step.withColumns({f"{prefix}s_{n}": F.schema_of_variant(F.col(f"{prefix}_{n}")) for n in wanted})


def member(root: Column, name: str) -> Column:
    """The named member of an object as a VARIANT; SQL null when absent."""
    return F.try_variant_get(root, f'$["{name}"]', "variant")


def kind(v: Column) -> Column:
    """JSON type of a VARIANT value, or SQL null when the value is absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def integer_member(v: Column, s: Column, bits: int, sign: str = "[+-]?") -> tuple[Column, Column]:
    """(value, ok) for a member that must be a JSON integer or a string of digits.

    ``s`` is the member's schema. A string must be ``sign`` then ASCII digits.
    The value must fit in ``bits`` (32 or 64) signed bits. ``ok`` is true when
    the member is absent or converts; fractions, exponents and other types
    are not integers.
    """
    as_text = F.try_variant_get(v, "$", "string")
    number = (
        F.when(s.isin(*_INTEGER_SCHEMAS), F.try_variant_get(v, "$", "bigint"))
        .when((s == "STRING") & as_text.rlike(rf"\A{sign}[0-9]+\z"), as_text.try_cast("bigint"))
    )
    if bits == 32:
        value = F.when(number.between(-(2**31), 2**31 - 1), number.cast("int"))
    else:
        value = number
    return value, v.isNull() | (s == "VOID") | value.isNotNull()


def string_member(v: Column, s: Column) -> tuple[Column, Column]:
    """(value, ok) for a member that must be a JSON string when present."""
    return F.try_variant_get(v, "$", "string"), v.isNull() | (s == "VOID") | (s == "STRING")


def strip_null_members(json_text: Column) -> Column:
    """Drop object members whose value is null, at every depth, from compact JSON.

    Nulls inside arrays stay. Works on the compact text ``to_json`` writes.
    """
    return F.regexp_replace(F.regexp_replace(json_text, _NULL_MEMBER, "$1"), _LAST_COMMA, "$1")
