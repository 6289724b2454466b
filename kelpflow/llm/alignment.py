"""Token alignment between two tokenizers, from products of sparse token-by-byte matrices.

A text's tokens under tokenizer A and under tokenizer B are the rows of two 0/1 matrices whose columns are the text's
bytes. Row i, column j of ``A · Bᵀ`` counts the bytes that token i of A shares with token j of B; the same product over
groups instead of bytes tells which tokens share a group. A group ends where tokens of both end.

A is a byte-level BPE, B a sentencepiece model that writes a space as ``▁``. Neither joins anything across a space that
follows visible text, so texts are cut there and each different part is aligned once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.llm.pieces import byte_symbols
from kelpflow.llm.slices import text_slices
from kelpflow.llm.tables import settle

#: How a byte-level vocabulary parts text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_BORDER = re.compile(r"(?<=\S) (?=.)", re.DOTALL)


@dataclass
class Incidence:
    """A sparse 0/1 matrix by rows: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, ends: np.ndarray) -> Incidence:
        """One row per token, one column per byte; tokens follow each other without gaps."""
        size = int(ends[-1]) if len(ends) else 0
        return cls(np.append(0, ends), np.arange(size), size)

    @classmethod
    def of_labels(cls, labels: np.ndarray, width: int) -> Incidence:
        """One row per token with a single one, in the column of its label."""
        return cls(np.arange(len(labels) + 1), labels, width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.bincount(self.columns, minlength=self.width)
        return Incidence(np.append(0, np.cumsum(sizes)), rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product, row by row: row i adds up the rows of ``other`` that its ones name."""
        sizes = np.diff(other.starts)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), sizes)
        first = other.starts[self.columns] - (np.cumsum(sizes) - sizes)
        columns = other.columns[np.repeat(first, sizes) + np.arange(len(rows))]
        places, values = np.unique(rows * max(1, other.width) + columns, return_counts=True)
        return *np.divmod(places, max(1, other.width)), values


def merge_ranks(byte_bpe: str) -> dict[bytes, int]:
    """The bytes and id of each token of a byte-level BPE file, special tokens left out.

    Merging by the least id gives the same tokens as the file's list of merges only if ids follow that list.
    """
    model, symbols = json.loads(byte_bpe)["model"], byte_symbols()
    made = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if [model["vocab"][token] for token in made] != list(range(len(symbols), len(symbols) + len(made))):
        raise ValueError("the ids of this vocabulary don't follow its merges")
    return {bytes(symbols[c] for c in token): model["vocab"][token] for token in [*symbols, *made]}


class Aligner:
    """Aligns texts part by part, keeping each different part for at most ``limit`` parts."""

    def __init__(self, byte_bpe: str, piece_model: bytes, limit: int = 200_000):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ranks = merge_ranks(byte_bpe)
        self.a = Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = sorted(ranks, key=ranks.__getitem__)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.a_text, self.b_text = (
            np.array([[f"{i}{mark}" for i in range(len(table))] for mark in marks], object)
            for table, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
        )
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the piece vocabulary joins words, so texts can't be cut at spaces")
        self.limit, self.known = limit, {}

    def learn(self, parts: list[str]) -> None:
        """Align parts of which none but a single one ends in white space, so that they can be read as one text."""
        text = " " + " ".join(parts)
        a_ids = np.array(self.a.encode_ordinary(text), np.int64)
        b_ids = np.array(self.b.encode(text[1:]), np.int64)
        if any(b"".join(map(table.__getitem__, ids.tolist())) != text.encode() for table, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            half = len(parts) // 2
            if half:
                self.learn(parts[:half])
                self.learn(parts[half:])
            else:
                self.known[parts[0]] = None
            return
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        rows, columns, _ = Incidence.of_spans(a_ends).times(Incidence.of_spans(b_ends).transposed())
        together = a_ends[rows] == b_ends[columns]
        cuts = a_ends[rows[together]]
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        sharing, _, _ = Incidence.of_labels(a_group, len(cuts)).times(Incidence.of_labels(b_group, len(cuts)).transposed())
        links = (a_ids[rows[together]] * len(self.b_bytes) + b_ids[columns[together]]).astype("<i8").tobytes()
        # Ids as text with what follows them, in the order in which groups list them: A's tokens, then B's.
        a_last, b_last = np.diff(a_group, append=len(cuts)) > 0, np.diff(b_group, append=len(cuts)) > 0
        written = np.append(self.a_text[a_last.astype(int), a_ids], self.b_text[b_last.astype(int), b_ids])
        written = written[np.argsort(np.append(2 * a_group, 2 * b_group + 1), kind="stable")].tolist()
        ends = np.append(0, np.cumsum([len(p.encode()) + 1 for p in parts]))
        a_at, b_at, group_at = (np.searchsorted(x, ends, "right") for x in (a_ends, b_ends, cuts))
        text_at, link_at = (a_at + b_at).tolist(), (8 * group_at).tolist()
        counts = [np.diff(x).tolist() for x in (a_at, b_at, group_at, np.searchsorted(rows, a_at), np.searchsorted(sharing, a_at))]
        groups = ["".join(written[lo:hi]) for lo, hi in zip(text_at, text_at[1:])]
        self.known.update(zip(parts, zip(*counts, groups, [links[lo:hi] for lo, hi in zip(link_at, link_at[1:])])))

    def __call__(self, texts: list[str | None]) -> Iterator[tuple]:
        """Of each text: tokens of A and of B, groups, overlapping pairs, pairs sharing a group, the groups, the links."""
        parts = [PART_BORDER.split(t) if t else [] for t in texts]
        if len(self.known) > self.limit:
            self.known = {}
        new = list({p for own in parts for p in own}.difference(self.known))
        plain = [p for p in new if not p[-1].isspace()]
        for p in set(new).difference(plain):
            self.learn([p])
        for lo in range(0, len(plain), 10_000):
            self.learn(plain[lo : lo + 10_000])
        for own in parts:
            rows = list(map(self.known.__getitem__, own))
            if not rows or None in rows:
                yield 0, 0, 0, 0, 0, "", b""
            else:
                *counts, groups, links = zip(*rows)
                yield *map(sum, counts), "".join(groups)[:-1], b"".join(links)


def align_tokens(docs: DataFrame, byte_bpe_path: str, piece_model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: how its tokens under two tokenizers lie on each other.

    ``alignment`` lists the groups in order as ``a1,a2|b1;a3|b2,b3`` (ids of A, then of B). ``n_overlaps`` counts the
    token pairs that share a byte, ``n_sharing`` those that share a group. ``links`` holds the pairs that end at the
    same byte, as little-endian 64-bit numbers: A's id times B's vocabulary size, plus B's id.

    Both tokenizers read a space and then the whole text. A null or empty text, or one that either tokenizer doesn't
    give back byte by byte, has no tokens: zeros and empty values. Repeated rows are aligned again, a null ``doc_id`` is
    kept, and other columns are not carried.
    """
    with open(byte_bpe_path, encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(piece_model_path, "rb") as file:
        piece_model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_bpe, piece_model)
        for part in text_slices(batches, "text", 2 << 20):
            a, b, groups, overlaps, sharing, alignment, links = zip(*aligner(part.column("text").to_pylist()))
            counts = [pa.array(x, pa.int64()) for x in (a, b, groups, overlaps, sharing)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *counts, pa.array(alignment, pa.string()), pa.array(links, pa.binary())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "n_sharing", "alignment", "links"],
            )

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        align, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_overlaps long, n_sharing long, alignment string, links binary"
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: ``link``, ``count``. Counted per slice, then added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "links"):
            links, counts = np.unique(np.frombuffer(b"".join(part.column("links").to_pylist()), "<i8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], names=["link", "count"])

    return aligned.select("links").mapInArrow(count, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def weigh_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """``aligned`` with ``n_best``, the links whose pair is the most frequent one of its B id, and ``count_sum``.

    The counts go to every task. Of two tokens that end together, one is the end of the other, so there are at most as
    many pairs as the two vocabularies have bytes, however large the corpus is.
    """
    counted = link_counts(aligned).toPandas().sort_values("link")
    links, counts = counted["link"].to_numpy(np.int64), counted["count"].to_numpy(np.int64)
    most = np.zeros(b_size, np.int64)
    np.maximum.at(most, links % b_size, counts)
    best = counts == most[links % b_size]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "links"):
            own = part.column("links").to_pylist()
            ends = np.append(0, np.cumsum([len(x) // 8 for x in own]))
            at = np.searchsorted(links, np.frombuffer(b"".join(own), "<i8"))
            sums = [np.append(0, np.cumsum(x[at].astype(np.int64))) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(x[ends[1:]] - x[ends[:-1]]) for x in sums)], names=[*part.schema.names, "n_best", "count_sum"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema)
    return aligned.mapInArrow(weigh, f"{fields}, n_best long, count_sum long")


def document_token_alignments(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens under a byte-level BPE and a piece vocabulary, aligned, with a digest of the groups."""
    from sentencepiece import SentencePieceProcessor

    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_tokens(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("alignment", 256)).otherwise("").alias("groups_sha256")
    stored = settle(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "n_sharing", digest, "links"), "alignment")
    weighed = weigh_links(stored, SentencePieceProcessor(model_file=pieces).get_piece_size())
    return weighed.select(
        "doc_id", "n_a", "n_b", "n_groups", F.octet_length("links").cast("long").__truediv__(8).cast("long").alias("n_links"),
        "n_best", "count_sum", "groups_sha256", "n_overlaps", "n_sharing",
    )
