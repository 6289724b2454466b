"""Chat formatting of logged conversations, without the snapshots that longer ones contain.

Chat services log a conversation again after each turn. A rolling hash of every turn prefix shows which conversation
is the beginning of a longer one; an anti-join keeps the longest, which is then rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Turns that are hashed and rendered together. A longer conversation continues in further segments.
SEGMENT = 256


def turn_hash(seed: int) -> Column:
    """A hash of one turn in which null and empty differ."""
    return F.xxhash64(F.lit(seed), "turn", F.isnull("role"), "role", F.isnull("text"), "text")


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per conversation and turn number: hash and length of all turns so far, and of the whole conversation.

    A prefix hash is the exclusive or of its turns' hashes, each of which holds its turn number. Segments are
    hashed on their own and then joined to the sums of the segments before them, so a long conversation spreads.
    """
    steps = turns.select("conv_id", "segment", "turn", turn_hash(1).alias("a"), turn_hash(2).alias("b")).distinct()
    steps = steps.groupBy("conv_id", "segment", "turn").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n")
    )
    inside = Window.partitionBy("conv_id", "segment").orderBy("turn")
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = steps.groupBy("conv_id", "segment").agg(*[F.bit_xor(c).alias(c) for c in "ab"], F.sum("n").alias("n")).select(
        "conv_id", "segment", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in "ab"],
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_n"),
        *[F.bit_xor(c).over(whole).alias(f"all_{c}") for c in "ab"], F.sum("n").over(whole).alias("all_n"),
    )
    rolling = steps.select(
        "conv_id", "segment", *[F.bit_xor(c).over(inside).alias(c) for c in "ab"], F.sum("n").over(inside).alias("n")
    )
    return rolling.join(segments, ["conv_id", "segment"]).select(
        "conv_id", *[F.col(c).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in "ab"], (F.col("n") + F.col("before_n")).alias("n"),
        "all_a", "all_b", "all_n",
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that are no beginning of a longer one; of equal ones, the smallest id."""
    prefixes = with_prefix_hashes(turns)
    whole = prefixes.where("n = all_n").groupBy("a", "b", "n").agg(F.min("conv_id").alias("conv_id"))
    return whole.join(prefixes.where("n < all_n").select("a", "b", "n").distinct(), ["a", "b", "n"], "left_anti").select("conv_id")


def format_chats(turns: DataFrame) -> DataFrame:
    """Maximal conversations as chat text: ``conv_id, segment, n_turns, chat``.

    Every turn becomes ``<|role|>``, a line break, its text and ``<|end|>``; these marks are broken up inside
    texts. A conversation of over 256 turns has several segments, to be read in order. Exact repeats of a turn
    count once, several texts under one turn number are kept in the order of role and text, a null role is
    rendered as ``unknown``, a null text as an empty one, and a null turn number comes first. Turns without a
    ``conv_id`` belong to no conversation and are left out. Other columns are not carried.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    turns = turns.withColumn("segment", F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-1)))
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))

    def render(turn: Column) -> Column:
        text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
        return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), text, F.lit("<|end|>\n"))

    return kept.groupBy("conv_id", "segment").agg(ordered.alias("turns")).select(
        "conv_id", "segment", F.size("turns").cast("long").alias("n_turns"), F.array_join(F.transform("turns", render), "").alias("chat")
    )


def formatted_conversations(spark: SparkSession, base: str) -> DataFrame:
    """All logged conversations, rendered once each in their longest form."""
    return format_chats(spark.read.parquet(f"{base}/conversations.parquet"))
