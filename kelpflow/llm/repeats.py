"""Removes byte strings that occur earlier in the corpus, wherever they are cut out of a text.

Texts are compared by prefix polynomial hashes, which give the hash of any substring in constant time. A full suffix
sort would shuffle every position of the corpus, so suffixes are sampled first: of every ``length`` bytes, the gram
with the least hash is an anchor, and equal strings have equal anchors. Anchors are sorted by gram and surroundings.
Where the surroundings are equal too, everything around a later anchor is a repeat; only where they differ are single
windows hashed and sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.llm.slices import text_slices
from kelpflow.llm.tables import settle

GRAM = 48
CHUNK = 2 << 20
BASE = 0x9E3779B97F4A7C15 | 3
BYTES = np.random.default_rng(5).integers(1 << 63, size=256, dtype=np.uint64)


class Hasher:
    """Hashes of substrings from running sums of ``byte * BASE ** place``, freed of their place afterwards."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def powers(self, count: int) -> None:
        if len(self.up) < count:
            size = max(count, 2 * len(self.up))
            steps = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
            for row in steps:
                row[0] = 1
            self.up, self.down = (np.multiply.accumulate(row) for row in steps)

    def sums(self, data: np.ndarray) -> np.ndarray:
        self.powers(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * self.up[: len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (sums[end] - sums[start]) * self.down[start]
        value ^= value >> np.uint64(32)
        return value * np.uint64(0xD6E8FEB86659FD93)


def sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (least or greatest) over each run of ``width`` values."""
    rows = np.zeros(-(-len(values) // width) * width, values.dtype)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = choose.accumulate(rows, axis=1).ravel()
    back = choose.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return choose(back[:count], ahead[width - 1 : width - 1 + count])


def anchors(hasher: Hasher, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray, length: int):
    """Gram hash, hash of the surroundings, text and place of each anchor of windows that start in first..last - 1."""
    width = length - GRAM + 1
    sums = hasher.sums(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = hasher.between(sums, places, places + GRAM) | np.uint64(1)
    inside = np.zeros(len(data) + 1, np.int64)
    full = last > first
    np.add.at(inside, first[full], 1)
    np.add.at(inside, last[full], -1)
    least = sliding(np.minimum, grams, width)
    least[np.cumsum(inside[: len(least)]) == 0] = 0
    pad = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(sliding(np.maximum, np.concatenate([pad, least, pad]), width) == grams)
    text = np.searchsorted(starts, at, "right") - 1
    left, right = np.maximum(at - (length - GRAM), starts[text]), np.minimum(at + length, ends[text])
    around = hasher.between(sums, left, right) + ((at - left) * 1009 + (right - at)).astype(np.uint64)
    return grams[at], around, text, at - starts[text]


def spread_known(gram: np.ndarray, around: np.ndarray, ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Odd ``gram`` values, replaced by a scattered even one where an earlier row of the same slice is equal.

    Such rows are known to be repeats and need no comparison, so a string that fills the corpus doesn't fill a task.
    """
    order = np.lexsort((place, ids, around, gram))
    gram, around, ids, place = (c[order] for c in (gram, around, ids, place))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (gram[1:] != gram[:-1]) | (around[1:] != around[:-1])
    lead = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    known = (ids != ids[lead]) | (place != place[lead])
    scattered = (ids.view(np.uint64) * np.uint64(BASE) + place.view(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    out = np.empty_like(gram)
    out[order] = np.where(known, scattered & ~np.uint64(1), gram)
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat = pa.compute.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def corpus_anchors(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for part in text_slices(batches, "text", CHUNK):
            data, offsets = text_bytes(part.column("text"))
            if part.num_rows > 1 or len(data) <= 2 * CHUNK:
                jobs = [(0, data, offsets[:-1], offsets[1:], offsets[:-1], offsets[1:] - length + 1)]
            else:  # one long text, in chunks that see the surroundings of their anchors
                jobs = []
                for lo in range(0, len(data), CHUNK):
                    a, b = max(0, lo - length), min(len(data), lo + CHUNK + 2 * length)
                    bounds = [np.array([x]) for x in (0, b - a, lo - a, min(lo + CHUNK, len(data) - length + 1) - a)]
                    jobs.append((a, data[a:b], *bounds))
            for base, *job in jobs:
                if len(job[0]) < length:
                    continue
                gram, around, text, place = anchors(hasher, *job, length)
                ids, place = part.column("id").to_numpy()[text], place + base
                gram = spread_known(gram, around, ids, place)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids), pa.array(place)],
                    names=["gram", "around", "id", "place"],
                )

    return docs.mapInArrow(find, "gram long, around long, id long, place long")


def compare_sorted(rows: DataFrame) -> DataFrame:
    """``id, place, later``: rows that repeat an earlier one, and first rows whose gram has other surroundings too.

    Even grams mark rows that ``spread_known`` found to be repeats. A gram's rows are streamed in order and never held
    together, however many there are.
    """
    order = ["gram", "around", "id", "place"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)  # the first row of the last run, and whether its gram had another run before
        other = False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns])
            unsure = rows[0] & 1 == 1
            known = rows[2:, ~unsure]
            table = np.concatenate([held, rows[:, unsure]], axis=1)
            gram, around, ids, place = table
            fresh = np.ones(table.shape[1], bool)
            fresh[1:] = (gram[1:] != gram[:-1]) | (around[1:] != around[:-1])
            runs = np.flatnonzero(fresh)
            lead = runs[np.cumsum(fresh) - 1]
            later = (ids > ids[lead]) | ((ids == ids[lead]) & (place > place[lead]))
            same = gram[runs[1:]] == gram[runs[:-1]]
            before, after = np.concatenate([[other], same]), np.concatenate([same, [False]])
            mixed = runs[:-1][(before | after)[:-1]]
            at = np.concatenate([np.flatnonzero(later), mixed])
            found = np.concatenate([table[2:, at], known], axis=1)
            repeats = np.concatenate([later[at], np.ones(known.shape[1], bool)])
            yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(repeats)], names=["id", "place", "later"])
            held, other = table[:, runs[-1:]], bool(before[-1])
        if held.shape[1] and other:
            yield pa.RecordBatch.from_arrays([pa.array(held[2]), pa.array(held[3]), pa.array([False])], names=["id", "place", "later"])

    return rows.select(*order).repartition("gram").sortWithinPartitions(*order).mapInArrow(scan, "id long, place long, later boolean")


def window_hashes(docs: DataFrame, length: int) -> DataFrame:
    """Hashes of all windows around the places in ``places``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for part in text_slices(batches, "text", CHUNK):
            data, offsets = text_bytes(part.column("text"))
            sums, lists = hasher.sums(data), part.column("places")
            found, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                places = lists[row].values.to_numpy()
                windows = np.unique(places[:, None] - np.arange(length - GRAM + 1))
                windows = windows[(windows >= 0) & (windows <= hi - lo - length)]
                found.append(windows + lo)
                rows.append(np.full(len(windows), row))
            at, row = np.concatenate(found), np.concatenate(rows)
            ids, place = part.column("id").to_numpy()[row], at - offsets[row]
            gram = spread_known(hasher.between(sums, at, at + length) | np.uint64(1), np.zeros(len(at), np.uint64), ids, place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(ids), pa.array(place)],
                names=["gram", "id", "place"],
            )

    return docs.mapInArrow(build, "gram long, id long, place long")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``doc_id, kept_bytes, n_bytes, n_removed, n_spans`` after removing bytes covered by an earlier string.

    A string is earlier in a document with a smaller id, or further ahead in the same one; strings are judged on
    the input and never cross documents. A null text is empty, and a null id sorts first. Rows that repeat an id
    are taken for one document: each loses what an earlier document holds, and neither loses what they share.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(lowest)).alias("id"), F.col(text).alias("text"))
    found = settle(compare_sorted(corpus_anchors(rows, length)), "anchors")
    unsure = found.where("not later").groupBy("id").agg(F.collect_list("place").alias("places"))
    windows = window_hashes(rows.join(unsure, "id").select("id", "text", "places"), length)
    repeated = compare_sorted(windows.withColumn("around", F.lit(0).cast("long"))).where("later")
    spans = found.where("later").select("id", F.greatest(F.lit(0), F.col("place") - (length - GRAM)).alias("start"), (F.col("place") + length).alias("end")).union(
        repeated.select("id", "place", F.col("place") + length)
    )
    joined = rows.join(spans.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", CHUNK):
            data, offsets = text_bytes(part.column("text"))
            kept, removed, runs = [], [], []
            for row, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                own, starts = data[lo:hi], part.column("starts")[row]
                gone = np.zeros(len(own), bool)
                if starts.is_valid:
                    edges = np.zeros(len(own) + 1, np.int64)
                    np.add.at(edges, np.minimum(starts.values.to_numpy(), len(own)), 1)
                    np.add.at(edges, np.minimum(part.column("ends")[row].values.to_numpy(), len(own)), -1)
                    gone = np.cumsum(edges[:-1]) > 0
                kept.append(own[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=["doc_id", "kept_bytes", "n_bytes", "n_removed", "n_spans"],
            )

    cleaned = joined.select("id", "text", "starts", "ends").mapInArrow(cut, "doc_id long, kept_bytes binary, n_bytes long, n_removed long, n_spans long")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(lowest)))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without byte strings of 100 that occur earlier."""
    cleaned = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
