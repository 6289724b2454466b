"""Per-key running fold with a user-supplied reduce function.

``f(acc, value) -> acc`` is applied left to right in ``order_by``; the first
row of a key seeds the accumulator, and every row emits the accumulator after
it. Rows are hash-partitioned by key and sorted within each partition, and a
pandas worker walks each partition once, so memory stays bounded however
many rows a key has. A general function cannot be split, so all rows of one
key are folded in one task; ``running_reduce_associative`` splits hot keys
when the function is associative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, LongType, StructField, StructType

from kelpflow.operators.ordered import Ranges, bucket_bounds, with_bucket


def running_reduce(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    func: Callable[[Any, Any], Any],
    value_type: DataType,
    out_col: str = "value",
) -> DataFrame:
    """All input columns plus ``out_col``: the key's accumulator after each row."""
    keys = list(key)
    if not keys:
        raise ValueError("running_reduce needs at least one key column")
    schema = StructType([*df.schema.fields, StructField(out_col, value_type)])

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: tuple | None = None
        acc = None
        for pdf in batches:
            out = []
            for k, v in zip(zip(*[pdf[k] for k in keys]), pdf[value_col]):
                if k != current:
                    current, acc = k, v
                else:
                    acc = func(acc, v)
                out.append(acc)
            yield pdf.assign(**{out_col: out})

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return ordered.mapInPandas(fold, schema)


def wrap_int32(n: int) -> int:
    """Two's-complement 32-bit wrap-around of a Python integer."""
    return (n + 2**31) % 2**32 - 2**31


def doubling_reducer(acc: int, _value: int) -> int:
    """The shipped reducer: the accumulator plus itself in 32 bits; the new value is ignored."""
    return wrap_int32(acc + acc)


def _segments(keys: list[str], value_col: str, func, seeded: bool, out_col: str | None):
    """A pandas worker folding sorted rows segment by segment ((key, range) pairs).

    With ``out_col`` every row gets its accumulator (seeded by ``_seed`` when
    ``_has_seed``); without it one total per segment is emitted.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, has = None, None, False
        totals: list[tuple] = []
        for pdf in batches:
            seg_cols = [pdf[k] for k in keys] + [pdf["_bucket"]]
            seeds = zip(pdf["_has_seed"], pdf["_seed"]) if seeded else None
            out = []
            for seg, v in zip(zip(*seg_cols), pdf[value_col]):
                seed = next(seeds) if seeds is not None else (False, None)
                if seg != current:
                    if current is not None and out_col is None:
                        totals.append((*current, acc))
                    current = seg
                    has, acc = bool(seed[0]), seed[1]
                acc = func(acc, v) if has else v
                has = True
                out.append(acc)
            if out_col is not None:
                yield pdf.drop(columns=[c for c in ("_seed", "_has_seed") if c in pdf.columns]).assign(**{out_col: out})
        if out_col is None and current is not None:
            totals.append((*current, acc))
            yield pd.DataFrame(totals, columns=[*keys, "_bucket", "_total"])

    return run


def running_reduce_associative(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    func: Callable[[Any, Any], Any],
    value_type: DataType,
    out_col: str = "value",
    rows_per_bucket: int = 2_000_000,
    bounds: Ranges | None = None,
) -> DataFrame:
    """``running_reduce`` for an associative ``func``, with hot keys split over ranges.

    The first order column is cut into ranges. Each (key, range) segment is
    folded to one total; the totals are folded per key in range order to give
    every segment its starting accumulator; each segment is then folded again
    from that start. Associativity makes the result equal the plain fold, and
    no task holds more than one range of a key.
    """
    from pyspark.sql import functions as F


    keys = list(key)
    order_by = list(order_by)
    b = with_bucket(df, order_by[0], bounds or bucket_bounds(df, order_by[0], rows_per_bucket))
    key_fields = [df.schema[k] for k in keys]
    seg = [*keys, "_bucket"]

    total_schema = StructType([*key_fields, StructField("_bucket", LongType()), StructField("_total", value_type)])
    totals = (
        b.select(*seg, *order_by, value_col)
        .repartition(*seg)
        .sortWithinPartitions(*seg, *order_by)
        .mapInPandas(_segments(keys, value_col, func, False, None), total_schema)
    )

    seed_schema = StructType(
        [*key_fields, StructField("_bucket", LongType()), StructField("_has_seed", BooleanType()), StructField("_seed", value_type)]
    )

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, has = None, None, False
        for pdf in batches:
            rows = []
            for *k, bucket, total in zip(*[pdf[c] for c in keys], pdf["_bucket"], pdf["_total"]):
                k = tuple(k)
                if k != current:
                    current, acc, has = k, None, False
                rows.append((*k, bucket, has, acc))
                acc = func(acc, total) if has else total
                has = True
            yield pd.DataFrame(rows, columns=[*keys, "_bucket", "_has_seed", "_seed"])

    starts = totals.repartition(*keys).sortWithinPartitions(*keys, "_bucket").mapInPandas(seeds, seed_schema)
    joined = b.join(starts, seg)
    out_schema = StructType([*b.schema.fields, StructField(out_col, value_type)])
    folded = (
        joined.repartition(*seg)
        .sortWithinPartitions(*seg, *order_by)
        .select(*b.columns, "_has_seed", "_seed")
        .mapInPandas(_segments(keys, value_col, func, True, out_col), out_schema)
    )
    return folded.drop("_bucket").select(*df.columns, F.col(out_col))
