"""Token counts under a unigram piece model, computed over a trie of the distinct words.

Words that share a prefix share the best segmentation of that prefix, so its score is computed once. The count at a
word's last trie node is the number of tokens in the word's best segmentation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from kelpflow.llm.pieces import PieceIndex, letters, load_pieces, vocabulary_path, word_parts
from kelpflow.llm.slices import WordTable, sum_rows, text_slices, with_fields, word_codes


def rank_scores(pieces: int) -> np.ndarray:
    """Log probabilities by Zipf's law over the vocabulary's rank order; an uncovered character scores lowest."""
    chances = 1 / (np.arange(pieces) + 2.7)
    return np.append(np.log(chances / chances.sum()), -20.0)


class TrieCounter:
    """Tokens of the best segmentation of each word; equal scores take the fewer tokens."""

    def __init__(self, pieces: list[str], scores: np.ndarray | None = None):
        self.index = PieceIndex(pieces)
        self.scores = rank_scores(len(pieces)) if scores is None else scores

    def count_parts(self, parts: list[str]) -> np.ndarray:
        """``parts`` in sorted order: a row's prefix is a new trie node where it differs from the row above."""
        table, sizes = letters(parts)
        rows, width = table.shape
        hashes = self.index.prefix_hashes(table)
        shared = np.zeros(rows, np.int64)
        if rows > 1:
            shared[1:] = np.cumprod(table[1:] == table[:-1], axis=1).sum(axis=1)
        node = np.zeros((width + 1, rows), np.int64)  # the row that holds the node of each row's prefix
        score, count = np.zeros((width + 1, rows)), np.zeros((width + 1, rows), np.int64)
        for end in range(1, width + 1):
            node[end] = np.maximum.accumulate(np.where(shared < end, np.arange(rows), 0))
            new = np.flatnonzero((shared < end) & (sizes >= end))
            best, tokens = np.full(len(new), -np.inf), np.zeros(len(new), np.int64)
            own = hashes[new]
            for n in self.index.by_length:
                if n > end:
                    continue
                ids = self.index.ending(own, end, n)
                at = node[end - n][new]
                value = np.where(ids < 0, -np.inf, score[end - n][at] + self.scores[ids])
                many = count[end - n][at] + 1
                better = (value > best) | ((value == best) & (many < tokens))
                best, tokens = np.where(better, value, best), np.where(better, many, tokens)
            score[end][new], count[end][new] = best, tokens
        return count[sizes, node[sizes, np.arange(rows)]]

    def __call__(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        full = [i for i, w in enumerate(words) if w]
        parts, owner = word_parts([words[i] for i in full])
        order = sorted(range(len(parts)), key=parts.__getitem__)
        for lo in range(0, len(order), 8192):
            rows = order[lo : lo + 8192]
            np.add.at(out, np.array(full)[owner[rows]], self.count_parts([parts[i] for i in rows]))
        return out


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole text.

    Words end at ASCII white space; one of over 63 characters is counted in parts of 64, the word-start mark
    included. A null or empty text has 0 of both. Columns of these two names are replaced.
    """
    pieces = load_pieces(vocabulary)
    kept = docs.drop("n_words", "n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(TrieCounter(pieces))
        for part in text_slices(batches, text):
            offsets, codes, words = word_codes(part.column(text))
            full = np.fromiter(map(bool, words), bool, len(words))
            yield pa.RecordBatch.from_arrays(
                [
                    *part.columns, pa.array(sum_rows(full[codes].astype(np.int64), offsets)),
                    pa.array(sum_rows(table(words)[codes], offsets)),
                ],
                names=[*part.schema.names, "n_words", "n_tokens"],
            )

    return kept.mapInArrow(count, with_fields(kept.schema, n_words=LongType(), n_tokens=LongType()))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words and tokens of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, vocabulary_path()).select("doc_id", "n_words", "n_tokens")
