"""Finds benchmark items in training texts with an inverted index of the items and a pruned BM25 search.

Items of like length form a block of the index. Every passage of every text is a query: a passage's score for any
item of a block is at most the sum of its rare words' best scores there and what frequent words add to one item, and blocks whose bound stays under the
threshold are skipped. What is left is scored exactly, and each item above the threshold is verified by how much of
its question and of its answer the passage repeats word for word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructType

from kelpflow.llm.slices import text_slices, with_fields, word_codes

EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Row offsets, codes and words of texts, in lower case, split at any white space, without the signs around words.

    Items and texts both go through here, so they can't differ in how words are cut or lower-cased.
    """
    offsets, codes, words = word_codes(pc.utf8_lower(texts), pc.utf8_split_whitespace)
    words = [w if w.isascii() and w.isalnum() else EDGES.sub("", w.casefold()) for w in words]
    full = np.fromiter(map(bool, words), bool, len(words))[codes]
    return np.concatenate([[0], np.cumsum(full)])[offsets], codes[full], words


def plain_words(text: str) -> list[str]:
    _, codes, words = lower_words(pa.array([text]))
    return [words[c] for c in codes.tolist()]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's answer is its last line, or the last sentence of a single line; one sentence is both."""
    text = text.strip()
    head, _, tail = text.rpartition("\n")
    if not plain_words(head):
        parts = re.split(r"(?<=[.?!])\s+", text)
        head, tail = " ".join(parts[:-1]), parts[-1]
    question, answer = plain_words(head), plain_words(tail)
    return question or answer, answer or question


def grams(words: list[str], n: int = 3) -> set[tuple[str, ...]]:
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


class ItemStatistics:
    """How many items hold each word, and how long items are, over all items of a benchmark."""

    def __init__(self, shards: Iterable[list[tuple[int, str]]]):
        self.held, self.items, self.words = Counter(), 0, 0
        for items in shards:
            for _, text in items:
                own = plain_words(text)
                self.held.update(set(own))
                self.items += 1
                self.words += len(own)


class ItemIndex:
    """BM25 impacts of each word for each item, as shares of the item's score for its own text."""

    def __init__(
        self, items: list[tuple[int, str]], threshold: float, overlap: float, statistics: ItemStatistics | None = None, k1: float = 1.2, b: float = 0.75
    ):
        self.threshold, self.overlap = threshold, overlap
        words = [plain_words(text) for _, text in items]
        self.ids = [item for item, _ in items]
        self.parts = [[grams(p) for p in question_and_answer(text)] for _, text in items]
        self.terms = {w: i for i, w in enumerate(sorted({w for own in words for w in own}))}
        known = statistics or ItemStatistics([items])
        held = np.array([known.held[w] for w in self.terms], float)
        idf = np.log1p((known.items - held + 0.5) / (held + 0.5))
        mean = known.words / max(1, known.items)
        postings: dict[int, list[tuple[int, int, float]]] = {}
        self.empty = not self.terms
        for i, own in enumerate(words):
            if own:
                terms, times = np.unique([self.terms[w] for w in own], return_counts=True)
                score = idf[terms] * times * (k1 + 1) / (times + k1 * (1 - b + b * len(own) / mean))
                postings.setdefault((len(own) - 1).bit_length(), []).extend(zip(terms.tolist(), [i] * len(terms), (score / score.sum()).tolist()))
        self.blocks = {}
        for size, rows in postings.items():
            rows.sort()
            term, item, impact = (np.array(c) for c in zip(*rows))
            best = np.zeros(len(self.terms) + 1)
            np.maximum.at(best, term, impact)
            starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
            self.blocks[1 << size] = *self.rare_bound(best, starts, item, impact), starts, item, impact

    def rare_bound(self, best: np.ndarray, starts: np.ndarray, item: np.ndarray, impact: np.ndarray) -> tuple[float, np.ndarray]:
        """The most that frequent words add to any one item, and the best scores of all other words.

        Frequent words score for many items, so summing their best scores would bound little; what they can add
        to a single item is far less.
        """
        rare, added = best.copy(), np.zeros(len(self.ids))
        most = 0.0
        for t in np.argsort(-np.diff(starts), kind="stable").tolist():
            own = slice(starts[t], starts[t + 1])
            added[item[own]] += impact[own]
            if added.max() > self.threshold / 2:
                break
            most, rare[t] = added.max(), 0
        return most, rare

    def search(self, terms: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """(row, start, end, item, score) of each passage and item at or above the threshold.

        ``terms`` are the rows' words one after another; words that the index lacks are its last number. A passage
        is twice as long as the block's items and starts at every item length, so it holds any item whole.
        """
        sizes = np.diff(offsets)
        for step, (most, rare, starts, item, impact) in self.blocks.items():
            bound = np.concatenate([[0.0], np.cumsum(rare[terms])])
            count = np.maximum(1, -(-sizes // step) - 1)
            row = np.repeat(np.arange(len(sizes)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            lo = offsets[row] + nth * step
            hi = np.minimum(lo + 2 * step, offsets[row + 1])
            near = np.flatnonzero(most + bound[hi] - bound[lo] >= self.threshold - 1e-9)
            for part in (near[i : i + 20_000] for i in range(0, len(near), 20_000)):
                for at, found in self.candidates(terms, lo[part], hi[part], most, rare, starts, item, impact):
                    own = np.unique(terms[lo[part[at]] : hi[part[at]]])
                    score = sum(impact[k] for t in own[own < len(self.terms)] for k in range(starts[t], starts[t + 1]) if item[k] == found)
                    if score >= self.threshold - 1e-9:
                        yield int(row[part[at]]), int(lo[part[at]]), int(hi[part[at]]), found, float(score)

    def candidates(self, terms, lo, hi, most, rare, starts, item, impact) -> Iterator[tuple[int, int]]:
        """(passage, item) pairs whose rare words alone leave the threshold within reach."""
        size = hi - lo
        passage = np.repeat(np.arange(len(lo)), size)
        held = terms[np.arange(len(passage)) + np.repeat(lo - np.cumsum(size) + size, size)]
        scored = rare[held] > 0
        passage, held = np.divmod(np.unique(passage[scored] * len(rare) + held[scored]), len(rare))
        many = starts[held + 1] - starts[held]
        spots = np.arange(many.sum()) + np.repeat(starts[held + 1] - np.cumsum(many), many)
        pairs, place = np.unique(np.repeat(passage, many) * len(self.ids) + item[spots], return_inverse=True)
        near = pairs[most + np.bincount(place, impact[spots], len(pairs)) >= self.threshold - 1e-9]
        yield from zip((near // len(self.ids)).tolist(), (near % len(self.ids)).tolist())

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float, float, float]]:
        """Verified (row, item id, score, question overlap, answer overlap), the best passage for each row and item."""
        offsets, codes, words = lower_words(texts)
        term = np.fromiter((self.terms.get(w, len(self.terms)) for w in words), np.int64, len(words))
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for row, lo, hi, item, score in self.search(term[codes], offsets):
            passage = [words[c] for c in codes[lo:hi].tolist()]
            shares = []
            for part in self.parts[item]:
                size = len(next(iter(part)))
                shares.append(len(part & grams(passage, size)) / len(part))
            if min(shares) >= self.overlap:
                best[row, item] = max(best.get((row, item), (0.0, 0.0, 0.0)), (score, *shares))
        return [(row, self.ids[item], *found) for (row, item), found in sorted(best.items())]


def item_indexes(
    benchmark: DataFrame, item_id: str, text: str, shard_items: int, threshold: float, overlap: float
) -> Iterator[ItemIndex]:
    """Indexes of about ``shard_items`` items each, so that one stays small. All score words by the whole benchmark."""
    statistics = ItemStatistics(item_shards(benchmark, item_id, text, shard_items))
    for items in item_shards(benchmark, item_id, text, shard_items):
        yield ItemIndex(items, threshold, overlap, statistics)


def item_shards(benchmark: DataFrame, item_id: str, text: str, shard_items: int) -> Iterator[list[tuple[int, str]]]:
    """The items in shards of about ``shard_items``."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text")).where("item is not null and text is not null")
    shards = -(-items.count() // shard_items)
    for shard in range(shards):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).distinct().orderBy("item", "text").collect()]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", threshold: float = 0.6, overlap: float = 0.6, shard_items: int = 20_000,
) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for each document and item it repeats.

    ``score`` is the item's BM25 score for the best passage as a share of its score for its own text. ``overlap``
    is the least share of word triples of the question and of the answer found in the passage. Case, white space
    and signs around words don't matter. Null texts and ids of items, and texts without words, match nothing.
    Repeated rows are searched again.
    """
    schema = with_fields(
        StructType([]), doc_id=docs.schema[doc_id].dataType, item_id=benchmark.schema[item_id].dataType,
        score=DoubleType(), question_overlap=DoubleType(), answer_overlap=DoubleType(),
    )
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark, item_id, item_text, shard_items, threshold, overlap):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text"):
                hits = index.matches(part.column("text"))
                columns = list(zip(*hits)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], item_type),
                     *(pa.array(c, pa.float64()) for c in columns[2:])], names=schema.names,
                )

        found = found.union(rows.mapInArrow(search, schema))
    return found


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    threshold: float = 0.6, overlap: float = 0.6, shard_items: int = 20_000,
) -> DataFrame:
    """``docs`` without the rows that repeat a benchmark item, found as in ``benchmark_matches``; nothing is shuffled."""
    for index in item_indexes(benchmark, item_id, item_text, shard_items, threshold, overlap):

        def keep(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, text):
                clean = np.ones(part.num_rows, bool)
                clean[[hit[0] for hit in index.matches(part.column(text))]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def document_benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """Documents that repeat benchmark items, with the items."""
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    return benchmark_matches(read("documents"), read("benchmark"))
