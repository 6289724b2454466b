"""Packing without padding: every document is cut into pieces whose lengths are powers of two.

A piece is a training sequence of its own, so no sequence crosses documents. Sequences of one length form a
bucket, and a batch is drawn from one bucket, so nothing is padded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.llm.pieces import byte_symbols
from kelpflow.llm.slices import text_slices, word_codes

#: Marks the borders between words that are encoded together; a word holding it is encoded alone.
MARK = "!"


def word_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Bytes and id of each token of a vocabulary with word ends, a word end written as a line end.

    The ids are the order of merging: bytes, bytes that end a word, then the merges.
    """
    model, symbols, end = json.loads(tokenizer_json)["model"], byte_symbols(), "</w>"
    made = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    tokens = [*symbols, *(c + end for c in symbols), *made]
    if model["end_of_word_suffix"] != end or [model["vocab"].get(t) for t in tokens] != list(range(len(tokens))):
        raise ValueError("the ids of this vocabulary don't follow its merges")
    return {bytes(symbols[c] for c in t.removesuffix(end)) + b"\n" * t.endswith(end): i for i, t in enumerate(tokens)}


class WordEncoder:
    """Token ids of white-space separated words, each encoded once and kept for at most ``limit`` words.

    The tokenizer drops white space and never joins across it, so a text's ids are its words' ids in order.
    """

    def __init__(self, tokenizer_json: str, limit: int = 600_000):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.limit, self.known = limit, {"": b""}
        self.mark = self.ids(MARK)[0]
        ranks = {token: i for token, i in word_ranks(tokenizer_json).items() if token != b"\n\n"}
        self.letters = Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[i for token, i in ranks.items() if token.endswith(b"\n")]] = True

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def learn_letters(self, words: list[str]) -> None:
        """Words of lower-case letters up to U+00FF, which the tokenizer neither changes nor cuts before merging."""
        ids = np.array(self.letters.encode_ordinary("\n".join([*words, ""])), np.uint32)
        cuts = [0, *(np.flatnonzero(self.ends_word[ids]) + 1).tolist()]
        self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(words, cuts, cuts[1:]))

    def learn(self, words: list[str]) -> None:
        alone = [w for w in words if MARK in w]
        self.known.update((w, np.array(self.ids(w), np.uint32).tobytes()) for w in alone)
        joined = [w for w in words if MARK not in w] if alone else words
        for lo in range(0, len(joined), 2000):
            part = joined[lo : lo + 2000]
            ids = np.array(self.ids(f" {MARK} ".join(part)), np.uint32)
            cuts = [-1, *np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            self.known.update((w, ids[a + 1 : b].tobytes()) for w, a, b in zip(part, cuts, cuts[1:]))

    @staticmethod
    def stem(word: str) -> tuple[str, str]:
        """Letters and the final stops or commas after them: the tokenizer always parts the two."""
        head = word.rstrip(".,")
        if head.isalpha():
            return (head.lower() if max(head) <= "ÿ" else head), word[len(head) :]
        return word, ""

    def __call__(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known = {"": b""}
        known = self.known
        new = [w for w in words if w not in known]
        stems = [self.stem(w) for w in new]
        missing = {x for pair in stems for x in pair}.difference(known)
        letters = [w for w in missing if w.isalpha() and max(w) <= "ÿ" and w == w.lower()]
        self.learn_letters(letters)
        self.learn(list(missing.difference(letters)))
        known.update((w, known[a] + known[b]) for w, (a, b) in zip(new, stems))
        return list(map(known.__getitem__, words))


def text_ids(texts: pa.Array, encode: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a slice of texts in one array, and the row offsets into it."""
    offsets, codes, words = word_codes(texts)
    ids = encode(words)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), np.frombuffer(b"".join(ids), np.uint32))
    ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    return lists.take(pa.array(codes)).flatten().to_numpy(), ends[offsets]


def binary_pieces(tokens: int, longest: int) -> list[int]:
    """Lengths that add up to ``tokens``: as many of the longest as fit, then the powers of two of the rest."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", longest: int = 4096, end_id: int = 2,
) -> DataFrame:
    """One row per training sequence: its document, place, token ids and length bucket.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers. ``longest`` is a power of two. Every
    document ends with ``end_id``, so a null or empty text gives one sequence of one token. Repeated rows are
    packed again, a null ``doc_id`` is kept, and other columns are not carried.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer_json)
        for part in text_slices(batches, "text", 4 << 20):
            ids, ends = text_ids(part.column("text"), encode)
            rows, starts, sizes, pieces = [], [], [], []
            for row, (lo, hi) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                own = ids[lo:hi].astype("<u4").tobytes() + end_id.to_bytes(4, "little")
                start = 0
                for size in binary_pieces(hi - lo + 1, longest):
                    rows.append(row)
                    starts.append(start)
                    sizes.append(size)
                    pieces.append(own[4 * start : 4 * (start + size)])
                    start += size
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array((np.diff(ends) + 1)[rows], pa.int64()), pa.array(pieces, pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    id_type = docs.schema[doc_id].dataType.simpleString()
    pieces = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    )
    return pieces.select(
        "*", F.log2("length").cast("int").alias("bucket"), F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Write the sequences with one folder per length, ready to be drawn in batches of equal length."""
    packed.write.partitionBy("bucket").parquet(folder)


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document packed into sequences of up to 4096 tokens, with a checksum of each sequence's ids."""
    packed = pack_documents(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
