"""Arrow helpers for operators that read whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DataType, StructField, StructType


def with_fields(schema: StructType, **added: DataType) -> StructType:
    """A copy of ``schema`` with further columns."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in added.items())])


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches at row borders into pieces of about ``max_bytes`` of text, so that memory stays bounded.

    A single row is never cut: a text longer than ``max_bytes`` is a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def word_codes(texts: pa.Array, split: Callable[[pa.Array], pa.Array] = pc.ascii_split_whitespace) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Split texts at white space (ASCII unless said otherwise): row offsets, a code per word, and the words the codes name."""
    lists = split(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = lists.offsets.to_numpy()
    coded = lists.flatten().dictionary_encode()
    return offsets - offsets[0], coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


class WordTable:
    """Values computed once per distinct word and kept between slices, for at most ``limit`` words at a time."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 600_000):
        self.compute, self.limit = compute, limit
        self.index: dict[str, int] = {}
        self.values: np.ndarray | None = None

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.index) > self.limit:
            self.index, self.values = {}, None
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new) or self.values is None:
            missing = [words[i] for i in new.tolist()]
            found, first = self.compute(missing), len(self.index)
            self.index.update(zip(missing, range(first, first + len(missing))))
            self.values = found if self.values is None else np.concatenate([self.values, found])
            at[new] = np.arange(first, first + len(missing))
        return self.values[at]


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive ``values`` between the row offsets; empty rows sum to zero."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[offsets[1:]] - total[offsets[:-1]]
