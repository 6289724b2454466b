"""From raw documents to training sequences, in five stages that each write a table and read it back.

Each stage takes ``(spark, docs, base)`` and works on all that the one before it kept. All but the last return the
columns of ``docs``. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.llm import decontaminate, language_id, line_dedup, near_dedup, packing
from kelpflow.llm.tables import settle


def drop_undetermined(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out documents without a language: null texts and those without a letter."""
    model = language_id.document_model(docs)
    if not model.languages:  # nothing to learn from: every text would be undetermined
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}  # the model's columns take these names
    found = language_id.identify_language(docs.withColumnsRenamed(own), model)
    found = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Removes lines that an earlier document or line has, and documents that lose all of theirs."""
    kept = line_dedup.remove_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles, and one row of each document."""
    gone = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leaves out documents that repeat a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences with lengths that are powers of two."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("language ID", drop_undetermined),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, base), "corpus")
    return docs
