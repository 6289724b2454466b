"""Removes lines that repeat an earlier line, up to one edited character; short lines must be equal.

Two strings are one edit apart exactly if deleting one character from either or both, at the same place, makes them
equal. Deleting characters from every line of a corpus would be too much, so whole blocks are deleted first: lines
that agree outside one block share a hashed key, and only inside blocks that several lines share are single
characters deleted. Groups of equal keys are only ever reduced to their earliest line, never paired up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.llm.tables import settle


def plain(line: Column) -> Column:
    """What lines are compared by: lower case, without white space around."""
    return F.lower(F.btrim(line, F.lit(" \t\r\f\v\u00a0\u3000")))


def numbered_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line that isn't blank, with two hashes."""
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", plain(F.col("line")).alias("line")).where("line != ''")
    return lines.select("*", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))


def without_block(key: Column, line: Column, blocks: int) -> Column:
    """The line with one of its blocks deleted, for each block: the hash of the rest, and the block.

    Blocks are laid out for the line's length and for one less, so that lines whose lengths differ by one agree.
    """

    def cut(shorter: Column, block: Column) -> Column:
        size = F.length(line)
        base = size - shorter
        start, end = F.floor(base * block / blocks).cast("int"), F.floor(base * (block + 1) / blocks).cast("int")
        after = base - end
        rest = F.xxhash64(key, base, block, F.substring(line, F.lit(1), start), F.substring(line, size - after + 1, after))
        return F.struct(rest.alias("key"), F.substring(line, start + 1, size - after - start).alias("block"))

    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    return F.flatten(F.transform(F.array(F.lit(0), F.lit(1)), lambda shorter: F.transform(every, lambda block: cut(shorter, block))))


def half_keys(line: Column) -> Column:
    """Hashes of the line with either half deleted, laid out as in ``without_block``."""
    size = F.length(line)
    halves = []
    for shorter in (0, 1):
        base = size - shorter
        half = F.shiftright(base, 1)
        halves.append(F.xxhash64(base, F.substring(line, half + shorter + 1, base - half)))
        halves.append(F.xxhash64(base, F.lit(1), F.substring(line, F.lit(1), half)))
    return F.array(*halves)


def shared(rows: DataFrame) -> DataFrame:
    """Rows whose ``key`` occurs with at least two different lines."""
    keys = rows.groupBy("key").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low != high").select("key")
    return rows.join(keys, "key", "left_semi")


def without_character(block: Column) -> Column:
    """Variants of a block as (seek, kind, place, rest); two blocks are one edit apart if one's seek is the other's kind."""
    variant = lambda seek, kind, place, rest: F.struct(
        F.lit(seek).alias("seek"), F.lit(kind).alias("kind"), place.alias("place"), rest.alias("rest")
    )
    rest = lambda i: F.concat(F.substring(block, F.lit(1), i - 1), F.substring(block, i + 1, F.length(block)))
    places = F.when(F.length(block) > 0, F.sequence(F.lit(1), F.length(block))).otherwise(F.array().cast("array<int>"))
    return F.concat(
        F.array(variant("deleted", "whole", F.lit(0), block)),
        F.transform(places, lambda i: variant("whole", "deleted", F.lit(0), rest(i))),
        F.transform(places, lambda i: variant("replaced", "replaced", i, rest(i))),
    )


def near_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Distinct lines with an earlier one at an edit distance of one: ``a, b, kept`` (the earlier line's place)."""
    keyed = distinct.select("a", "b", "first", F.explode("keys").alias("key"))
    found = shared(keyed).select("a", "b", "first").distinct()
    texts = settle(lines.select("a", "b", "line").join(found, ["a", "b"]).dropDuplicates(["a", "b"]), "near-lines")
    rows = texts.select("a", "b", "first", F.lit(0).cast("long").alias("key"), F.col("line").alias("block"))
    for _ in range(2):
        cut = rows.select("a", "b", "first", F.explode(without_block(F.col("key"), F.col("block"), 16)).alias("cut"))
        rows = settle(shared(cut.select("a", "b", "first", "cut.*")), "near-lines")
    variants = rows.select("a", "b", "first", "key", F.explode(without_character(F.col("block"))).alias("v")).select(
        "a", "b", "first", "v.seek", "v.kind", F.xxhash64("key", "v.place", "v.rest").alias("key")
    )
    earliest = variants.groupBy("key", F.col("kind").alias("seek")).agg(F.min("first").alias("kept"))
    pairs = variants.join(earliest, ["key", "seek"]).where("kept < first").groupBy("a", "b").agg(F.min("kept").alias("kept"))
    both = pairs.join(texts.select("a", "b", "line"), ["a", "b"]).join(
        texts.select(F.col("first").alias("kept"), F.col("line").alias("kept_line")), "kept"
    )
    return both.where(F.levenshtein("line", "kept_line", 1) >= 0).groupBy("a", "b").agg(F.min("kept").alias("kept"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 16) -> DataFrame:
    """Lines to remove: ``doc_id, line_no, a`` (the line's hash) and an earlier line ``kept_doc_id, kept_line_no``.

    Lines are compared without case and outer white space. A line is a repeat if a line with a smaller document
    id, or an earlier line of the same document, equals it up to one inserted, deleted or replaced character.
    Lines of fewer than ``least`` characters, where one character can change the meaning, repeat only equal lines.
    Blank lines are never repeats, and a null text has no lines. A null id sorts first. Rows that repeat a document, id included, tie with it, so both keep their lines.
    """
    lines = numbered_lines(docs, doc_id, text)
    keys = F.when(F.length("line") >= least, half_keys(F.col("line")))
    distinct = settle(
        lines.select("a", "b", F.struct("doc_id", "line_no").alias("place"), keys.alias("keys")).groupBy("a", "b").agg(
            F.min("place").alias("first"), F.max("place").alias("last"), F.max("keys").alias("keys")
        ), "lines",
    )
    near = near_lines(lines, distinct).withColumnRenamed("kept", "near")
    marked = distinct.select("a", "b", "first", "last").join(near, ["a", "b"], "left").where("near is not null or first != last")
    marked = marked.select("a", "b", F.coalesce("near", "first").alias("kept"))
    places = lines.select("a", "b", "doc_id", "line_no").join(marked, ["a", "b"]).where(F.struct("doc_id", "line_no") > F.col("kept"))
    return places.select(
        "doc_id", "line_no", "a", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no")
    )


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = 16) -> DataFrame:
    """``docs`` without their repeated lines; a document that loses its last non-blank line is left out.

    Documents without repeats are returned as they are, null and empty texts included. All columns are kept.
    """
    gone = repeated_lines(docs, doc_id, text, least).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_set(F.concat_ws(":", "line_no", "a")).alias("__gone")
    )
    lines = F.split(docs[text], "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("__gone", F.concat_ws(":", i, F.xxhash64(plain(line))))), "\n")
    joined = docs.join(gone, docs[doc_id].eqNullSafe(gone["__id"]), "left")
    left = joined.withColumn(text, F.when(F.isnull("__gone"), docs[text]).otherwise(kept))
    return left.where(F.isnull("__gone") | F.col(text).rlike(r"\S")).select(*docs.columns)


def document_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every repeated line of the documents, with the earlier line it repeats."""
    return repeated_lines(spark.read.parquet(f"{base}/documents.parquet")).drop("a")
