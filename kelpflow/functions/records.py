"""Decoding and encoding the JSON records carried by the message logs.

Each decoder adds a ``reason`` column (null for a valid message) and typed
columns for the record's members. Key names are case-sensitive and unknown
keys are ignored. ``keep_valid`` applies the error mode: ``"fail"`` stops the
job at the first invalid message, ``"drop"`` skips it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelpflow.functions.jsonval import (
    integer_member,
    string_member,
    strip_null_members,
    value_text,
    with_members,
    with_parsed_json,
)

METRIC_COLUMNS = ["name", "timestamp", "fields", "tags"]
PRODUCT_COLUMNS = [
    "id", "categoryId", "code", "shopId", "shopName", "brandId", "brandName",
    "name", "imageUrl", "status", "type", "tags", "price",
]
STUDENT_COLUMNS = ["id", "name", "password", "age"]


def _first_reason(checks: Sequence[tuple[Column, str]]) -> Column:
    out = None
    for cond, label in checks:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def rows_where(decoded: DataFrame, condition: Column, columns: Sequence[str], otherwise: Column | None = None) -> DataFrame:
    """Keep ``columns`` of the rows where ``condition`` holds.

    The selection is a generator (each row becomes zero or one rows) rather
    than a filter. A filter on ``reason`` would be pushed below the staged
    projections and have every alias inlined, so the JSON parse would run once
    per reference instead of once per row; predicates are never pushed
    through a generator. ``otherwise`` replaces the empty array for rows that
    fail the condition (``raise_error`` to stop the job).
    """
    keep = F.array(F.struct(*[F.col(c) for c in columns]))
    rest = F.array() if otherwise is None else otherwise
    return decoded.select(F.explode(F.when(condition, keep).otherwise(rest)).alias("_row")).select("_row.*")


def keep_valid(decoded: DataFrame, on_error: str, what: str, columns: Sequence[str], valid: Column | None = None) -> DataFrame:
    """Rows that decode; under ``"fail"`` the first invalid row stops the job instead."""
    ok = F.col("reason").isNull() if valid is None else valid
    if on_error == "drop":
        return rows_where(decoded, ok, columns)
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'drop'")
    stop = F.raise_error(F.concat(F.lit(f"invalid {what} message: "), F.col("reason")))
    return rows_where(decoded, ok, columns, stop)


# ---------------------------------------------------------------- metrics


def _m(name: str) -> tuple[Column, Column]:
    return F.col(f"_m_{name}"), F.col(f"_ms_{name}")


def _internal(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_j_") or c.startswith("_m_") or c.startswith("_ms_")]


def decode_metric_values(logs: DataFrame, value_col: str = "value") -> DataFrame:
    """Add reason, name, timestamp_ms (epoch ms), fields MAP<STRING,VARIANT>, tags MAP<STRING,STRING>.

    Reasons, first that applies: tombstone, not_json, duplicate_key,
    not_object, bad_member (name not a string; timestamp not an integer or
    digit string within 64 bits; fields not an object; tags not an object of
    strings).
    """
    parsed_df, p = with_parsed_json(logs, value_col)
    df = with_members(parsed_df, p.root, METRIC_COLUMNS, schemas=["name", "timestamp", "tags"])
    name, name_ok = string_member(*_m("name"))
    ts, ts_ok = integer_member(*_m("timestamp"), 64, "-?")
    fields_v = F.col("_m_fields")
    tags_v, tags_s = _m("tags")
    # An object is exactly what converts to a map; no need to walk its schema.
    fields_map = F.try_variant_get(fields_v, "$", "map<string,variant>")
    fields_ok = fields_v.isNull() | F.is_variant_null(fields_v) | fields_map.isNotNull()
    tag_values = F.try_variant_get(tags_v, "$", "map<string,variant>")
    tags_ok = tags_v.isNull() | (tags_s == "VOID") | (
        tags_s.startswith("OBJECT")
        & F.forall(F.map_values(tag_values), lambda x: F.schema_of_variant(x).isin("STRING", "VOID"))
    )
    reason = _first_reason(
        [
            (p.is_null, "tombstone"),
            (p.not_json, "not_json"),
            (p.duplicate_key, "duplicate_key"),
            (p.top != "object", "not_object"),
            (~(name_ok & ts_ok & fields_ok & tags_ok), "bad_member"),
        ]
    )
    out = df.withColumns(
        {
            "reason": reason,
            "name": name,
            "timestamp_ms": ts,
            "fields": fields_map,
            "tags": F.try_variant_get(tags_v, "$", "map<string,string>"),
        }
    )
    return out.drop(*_internal(out))


def metric_document(name: Column, timestamp_ms: Column, fields: Column, tags: Column) -> Column:
    """The metric as JSON: non-null members among fields, name, tags, timestamp, names sorted.

    Field values keep their JSON types; object members that are null are left
    out at every depth, nulls inside arrays stay.
    """
    doc = F.to_json(F.struct(fields.alias("fields"), name.alias("name"), tags.alias("tags"), timestamp_ms.alias("timestamp")))
    return strip_null_members(doc)


def index_name(prefix: str, name: Column) -> Column:
    """``<prefix>_<name>``, with 'null' standing in for a missing name."""
    return F.concat(F.lit(prefix + "_"), F.coalesce(name, F.lit("null")))


# ---------------------------------------------------------------- products

_PRODUCT_LONGS = ["id", "categoryId", "shopId", "brandId", "price"]
_PRODUCT_INTS = ["status", "type"]
_PRODUCT_STRINGS = ["code", "shopName", "brandName", "name", "imageUrl"]


def decode_product_values(logs: DataFrame, value_col: str = "value") -> DataFrame:
    """Add reason and the thirteen product members.

    Reasons, first that applies: not_json (null value included), not_object,
    duplicate_key, bad_member, then missing_id and missing_price for records
    that cannot feed the price hash. Absent status and type become 0; ``status_given`` and ``type_given`` tell a sent 0
    from that.
    """
    parsed_df, p = with_parsed_json(logs, value_col)
    df = with_members(parsed_df, p.root, PRODUCT_COLUMNS)
    cols: dict[str, Column] = {}
    oks: list[Column] = []
    for m in _PRODUCT_LONGS:
        v, ok = integer_member(*_m(m), 64, "-?")
        cols[m] = v
        oks.append(ok)
    for m in _PRODUCT_INTS:
        v, ok = integer_member(*_m(m), 32, "-?")
        cols[m], cols[f"{m}_given"] = F.coalesce(v, F.lit(0)), v.isNotNull()
        oks.append(ok)
    for m in _PRODUCT_STRINGS:
        v, ok = string_member(*_m(m))
        cols[m] = v
        oks.append(ok)
    tags_v, tags_s = _m("tags")
    cols["tags"] = F.try_variant_get(tags_v, "$", "array<string>")
    oks.append(
        tags_v.isNull()
        | (tags_s == "VOID")
        | (
            tags_s.startswith("ARRAY")
            & F.forall(F.try_variant_get(tags_v, "$", "array<variant>"), lambda x: F.schema_of_variant(x) == "STRING")
        )
    )
    members_ok = oks[0]
    for ok in oks[1:]:
        members_ok = members_ok & ok
    staged = df.withColumns({f"_m_ok": members_ok, **{f"_m_val_{c}": v for c, v in cols.items()}})
    val = {c: F.col(f"_m_val_{c}") for c in cols}
    reason = _first_reason(
        [
            (p.is_null | p.not_json, "not_json"),
            (p.top != "object", "not_object"),
            (p.duplicate_key, "duplicate_key"),
            (~F.col("_m_ok"), "bad_member"),
            (val["id"].isNull(), "missing_id"),
            (val["price"].isNull(), "missing_price"),
        ]
    )
    out = staged.withColumns({"reason": reason, **val})
    return out.drop(*_internal(out))


def product_decode_ok(reason: Column) -> Column:
    """Valid as a product record, whether or not id and price are set."""
    return reason.isNull() | reason.isin("missing_id", "missing_price")


# ---------------------------------------------------------------- students


def decode_student_values(logs: DataFrame, value_col: str = "value") -> DataFrame:
    """Add reason, id, name, password, age.

    Reasons, first that applies: not_json, not_object, duplicate_key, bad_id,
    bad_age, bad_member (name or password not a string), then missing_id and
    missing_age for records that cannot be inserted into the table.
    """
    parsed_df, p = with_parsed_json(logs, value_col)
    df = with_members(parsed_df, p.root, STUDENT_COLUMNS)
    ident, id_ok = integer_member(*_m("id"), 32)
    age, age_ok = integer_member(*_m("age"), 32)
    name, name_ok = string_member(*_m("name"))
    password, pw_ok = string_member(*_m("password"))
    staged = df.withColumns(
        {"_m_id_ok": id_ok, "_m_age_ok": age_ok, "_m_str_ok": name_ok & pw_ok, "_m_vid": ident, "_m_vage": age,
         "_m_vname": name, "_m_vpw": password}
    )
    reason = _first_reason(
        [
            (p.is_null | p.not_json, "not_json"),
            (p.top != "object", "not_object"),
            (p.duplicate_key, "duplicate_key"),
            (~F.col("_m_id_ok"), "bad_id"),
            (~F.col("_m_age_ok"), "bad_age"),
            (~F.col("_m_str_ok"), "bad_member"),
            (F.col("_m_vid").isNull(), "missing_id"),
            (F.col("_m_vage").isNull(), "missing_age"),
        ]
    )
    out = staged.withColumns(
        {"reason": reason, "id": F.col("_m_vid"), "name": F.col("_m_vname"), "password": F.col("_m_vpw"),
         "age": F.col("_m_vage")}
    )
    return out.drop(*_internal(out))


def student_decode_ok(reason: Column) -> Column:
    """Decodes as a student record, whether or not id and age are set."""
    return reason.isNull() | reason.isin("missing_id", "missing_age")


def student_json(row_id: Column, name: Column, password: Column, age: Column) -> Column:
    """A student row as JSON with members in sorted order: age, id, name, password; nulls left out."""
    return F.to_json(F.struct(age.alias("age"), row_id.alias("id"), name.alias("name"), password.alias("password")))


__all__ = [
    "decode_metric_values", "decode_product_values", "decode_student_values", "metric_document", "index_name",
    "keep_valid", "product_decode_ok", "student_decode_ok", "student_json", "value_text",
]
