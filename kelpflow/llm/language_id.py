"""Language identification by unigram piece models, summed over every segmentation of each word.

Each language has a probability for every piece of one fixed public vocabulary. A word's probability is the sum
over all ways to cut it into pieces, found with a forward pass, so no single tokenisation decides. A text's score
is the sum of its words' log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from kelpflow.llm.pieces import PieceIndex, letters, load_pieces, vocabulary_path, word_parts
from kelpflow.llm.slices import WordTable, sum_rows, text_slices, with_fields, word_codes

#: Sums are kept in range by scaling every character with exp(LIFT); the scale leaves no trace in the result.
LIFT = 3.0
#: Log probability of a character that the vocabulary lacks, the same in every language.
UNKNOWN = -9.0
UNDETERMINED = "und"


class SegmentationModel:
    """Piece probabilities per language, fitted by expectation-maximisation on counted words."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.pieces, self.languages, self.index = pieces, languages, PieceIndex(pieces)
        self.chances = np.full((len(pieces) + 2, len(languages)), 1 / max(1, len(pieces)))
        self.set_fixed()
        self.block = max(16, 8192 // max(1, len(languages)))  # words worked on together

    def set_fixed(self) -> None:
        self.chances[-2], self.chances[-1] = np.exp(UNKNOWN), 0  # an unknown character; no piece

    def lattice(self, parts: list[str]):
        index = self.index
        table, sizes = letters(parts)
        hashes = index.prefix_hashes(table)
        for end in range(1, table.shape[1] + 1):
            for n in index.by_length:
                if n <= end:
                    yield end, n, index.ending(hashes, end, n), sizes >= end

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = 2) -> None:
        """``counts`` holds a row per word and a column per language."""
        parts, owner = word_parts(words)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        counts = counts[owner]
        order = np.argsort(sizes, kind="stable")
        blocks = [order[lo : lo + self.block] for lo in range(0, len(order), self.block)]
        for _ in range(rounds):
            seen = sum(self.expected([parts[i] for i in rows.tolist()], counts[rows]) for rows in blocks) + 0.01
            self.chances = seen / seen[:-2].sum(axis=0)
            self.set_fixed()

    def expected(self, parts: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each language uses each piece, over all segmentations weighted by their probability."""
        steps = [(e, n, ok := np.flatnonzero((ids >= 0) & inside), ids[ok]) for e, n, ids, inside in self.lattice(parts)]
        sizes, every = np.fromiter(map(len, parts), np.int64, len(parts)), np.arange(len(parts))
        ahead = np.zeros((int(sizes.max()) + 1, len(parts), len(self.languages)))
        back, seen = np.zeros_like(ahead), np.zeros_like(self.chances)
        ahead[0], back[sizes, every] = 1, 1
        for end, n, rows, ids in steps:
            ahead[end, rows] += ahead[end - n, rows] * self.chances[ids] * np.exp(LIFT * n)
        whole = np.maximum(ahead[sizes, every], 1e-300)
        for end, n, rows, ids in reversed(steps):
            use = self.chances[ids] * np.exp(LIFT * n) * back[end, rows]
            share = ahead[end - n, rows] * use / whole[rows] * counts[rows]
            back[end - n, rows] += use
            for k in range(len(self.languages)):
                seen[:, k] += np.bincount(ids, share[:, k], len(seen))
        return seen

    def scorer(self):
        """A function from words to their log probability in each language; words without letters score 0."""
        index = self.index
        lifted = {n: self.chances * np.exp(LIFT * n) for n in index.by_length}

        def score_parts(parts: list[str]) -> np.ndarray:
            table, sizes = letters(parts)
            hashes = index.prefix_hashes(table)
            ahead = np.zeros((table.shape[1] + 1, len(parts), len(self.languages)))
            ahead[0] = 1
            for end in range(1, table.shape[1] + 1):
                for n in index.by_length:
                    if n <= end:
                        ahead[end] += ahead[end - n] * lifted[n][index.ending(hashes, end, n)]
            return np.log(np.maximum(ahead[sizes, np.arange(len(parts))], 1e-300)) - LIFT * sizes[:, None]

        def score(words: list[str]) -> np.ndarray:
            out = np.zeros((len(words), len(self.languages)))
            at = [i for i, w in enumerate(words) if any(map(str.isalpha, w))]
            parts, owner = word_parts([words[i] for i in at])
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            order = np.argsort(sizes, kind="stable")
            for lo in range(0, len(order), self.block):  # words of like length together, so that little is padding
                rows = order[lo : lo + self.block]
                np.add.at(out, np.array(at)[owner[rows]], score_parts([parts[i] for i in rows.tolist()]))
            return out

        return score


def train(
    labelled: DataFrame, text: str, lang: str, order: Column, vocabulary: str,
    documents_per_language: int = 500, words_per_language: int = 50_000,
) -> SegmentationModel:
    """Fit the model on a bounded sample: about ``documents_per_language`` texts of each language.

    ``order`` gives each row a hash; the lowest hashes are taken. Each language brings its ``words_per_language`` most
    frequent words of the sample, and one task fits all languages on them.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = labelled.groupBy(F.col(lang).alias("lang")).count().orderBy("lang").collect()
    languages = [r["lang"] for r in sizes]
    pieces = load_pieces(vocabulary)
    model = SegmentationModel(pieces, languages)
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, documents_per_language / r["count"]))])
    sample = labelled.where(F.pmod(order, F.lit(1_000_000)) < share[F.col(lang)] * 1_000_000)
    words = sample.select(F.col(lang).alias("lang"), F.explode(F.split(F.lower(F.col(text)), r"[ \t-\r]+")).alias("word"))
    counted = words.where("word != ''").groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counted = counted.withColumn("_place", place).where(F.col("_place") <= words_per_language).drop("_place")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b.to_pandas() for b in batches]
        fitted = SegmentationModel(pieces, languages)
        if rows:
            table = pd.concat(rows).pivot_table(index="word", columns="lang", values="count", fill_value=0)
            table = table.reindex(columns=languages, fill_value=0)
            fitted.fit(table.index.tolist(), table.to_numpy(float))
        yield pa.RecordBatch.from_arrays([pa.array([fitted.chances.tobytes()], pa.binary())], names=["chances"])

    row = counted.repartition(1).mapInArrow(fit, "chances binary").first()
    model.chances = np.frombuffer(row["chances"]).reshape(model.chances.shape)
    return model


def identify_language(docs: DataFrame, model: SegmentationModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the winner's share of the likelihood, 0 to 1).

    Whole texts are read. A null text, one without letters, or a model without languages gives ``und`` and 0.0;
    a tie goes to the language that sorts first. Columns of these two names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    languages = model.languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.scorer())
        for part in text_slices(batches, text):
            offsets, codes, words = word_codes(pa.compute.utf8_lower(part.column(text)))
            if languages:
                letter = np.fromiter((any(map(str.isalpha, w)) for w in words), bool, len(words))
                rows = sum_rows(table(words)[codes], offsets)
                best = rows.argmax(axis=1)
                score = 1 / np.exp(rows - rows.max(axis=1, keepdims=True)).sum(axis=1)
                known = sum_rows(letter[codes].astype(np.int64), offsets) > 0
            else:
                best, score, known = (np.zeros(part.num_rows, t) for t in (int, float, bool))
            names = [languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                names=[*part.schema.names, "lang_pred", "score"],
            )

    return kept.mapInArrow(predict, with_fields(kept.schema, lang_pred=StringType(), score=DoubleType()))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_model(docs: DataFrame, vocabulary: str | None = None) -> SegmentationModel:
    return train(docs.where(~held_out()), "text", "lang", F.xxhash64("doc_id"), vocabulary or vocabulary_path())


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, with the documents that training left out marked."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = identify_language(docs.select("doc_id", "text"), document_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
