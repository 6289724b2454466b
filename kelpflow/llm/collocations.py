"""Phrases whose words belong together, from exact counts kept in counting quotient filters.

Words get numbers, and an n-gram's numbers are packed into one key. An invertible permutation spreads the keys evenly;
the leading bits of a permuted key (its quotient) are stored only as the length of a run, the rest (its remainder) in
full. A filter is therefore compact and loses nothing: every n-gram can be read back with its exact count. Filters are
sorted, so those of different tasks are merged like sorted lists.

A phrase is at most as frequent as each of its parts. So words rarer than the least phrase count get no number, and
phrases of three and four words are counted only where each two neighbours are frequent together. Tasks look pairs up in
a table of bits that never outgrows a fixed size. Different pairs may share a bit; that costs some counting and changes no
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpflow.llm.slices import text_slices, word_codes
from kelpflow.llm.tables import settle
from kelpflow.operators.ordered import rank_within

LONGEST = 4
#: Frequent pairs are marked in at most 2 to this power bits (16 MB), put together from sections of 2 to the power below.
PAIR_BITS, SECTION_BITS = 27, 19
#: Slices of texts that are written, and so read back, together; each takes some megabytes.
SLICES_TOGETHER = 8
FILTER = "shard long, size long, runs binary, remainders binary, counts binary, large binary"


class PhraseKeys:
    """Packs up to four word numbers of ``bits`` bits each (0 for none) into a permuted key, and back.

    A key is two unsigned numbers, ``high`` and ``low``, filled from the left.
    """

    def __init__(self, words: int):
        self.bits = max(1, words.bit_length())
        if self.bits > 31:
            raise ValueError("over two billion frequent words; raise the least count")
        self.half, self.free = np.uint64(2 * self.bits), np.uint64(64 - 2 * self.bits)

    def mixed(self, part: np.ndarray, salt: int) -> np.ndarray:
        part = (part + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
        return ((part ^ (part >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> self.free

    def pack(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one, two, three, four = words.astype(np.uint64).T
        x, y = one << np.uint64(self.bits) | two, three << np.uint64(self.bits) | four
        x = x ^ self.mixed(y, 1)
        y = y ^ self.mixed(x, 2)
        x = x ^ self.mixed(y, 3)
        y = y << self.free
        return x << self.free | y >> self.half, y << self.free

    def unpack(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        x, y = high >> self.free, (high << self.half | low >> self.free) >> self.free
        x = x ^ self.mixed(y, 3)
        y = y ^ self.mixed(x, 2)
        x = x ^ self.mixed(y, 1)
        mask = np.uint64((1 << self.bits) - 1)
        return np.stack([x >> np.uint64(self.bits), x & mask, y >> np.uint64(self.bits), y & mask], axis=1).astype(np.int64)


Counted = tuple[np.ndarray, np.ndarray, np.ndarray]  # high, low, count; sorted by the first two


def merged(filters: list[Counted]) -> Counted:
    high, low, counts = (np.concatenate(x) for x in zip(*filters))
    order = np.argsort(high, kind="stable")
    if ((high[order[1:]] == high[order[:-1]]) & (low[order[1:]] < low[order[:-1]])).any():
        order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[: len(high)])
    return high[first], low[first], np.add.reduceat(counts[order], first) if len(first) else counts


def write_filter(counted: Counted, shard_bits: int, key_bits: int) -> tuple[int, bytes, bytes, bytes, bytes]:
    """A filter as bytes: size, run length of each quotient, remainders, counts up to 255, and larger counts in full.

    The leading ``shard_bits`` of all keys are the same and left out.
    """
    high, low, counts = counted
    quotient_bits = len(high).bit_length()
    runs = np.bincount((high << np.uint64(shard_bits)) >> np.uint64(64 - quotient_bits), minlength=1 << quotient_bits)
    known = np.uint64(shard_bits + quotient_bits)
    rest = np.stack([high << known | low >> np.uint64(64) - known, low << known], axis=1).astype(">u8").view(np.uint8)
    kept = max(0, key_bits - int(known) + 7) // 8
    return (
        len(high), runs.astype(np.min_scalar_type(int(runs.max()))).tobytes(), rest[:, :kept].tobytes(),
        np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes(),
    )


def read_filter(shard: int, size: int, runs: bytes, remainders: bytes, counts: bytes, large: bytes, shard_bits: int) -> Counted:
    quotient_bits = size.bit_length()
    lengths = np.frombuffer(runs, f"u{len(runs) >> quotient_bits}")
    quotients = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    rest = np.zeros((size, 16), np.uint8)
    kept = np.frombuffer(remainders, np.uint8).reshape(size, -1)
    rest[:, : kept.shape[1]] = kept
    known = np.uint64(shard_bits + quotient_bits)
    high, low = rest.view(">u8").astype(np.uint64).T
    start = np.uint64(shard) << np.uint64(64 - shard_bits) if shard_bits else np.uint64(0)
    low, high = high << np.uint64(64) - known | low >> known, start | quotients << np.uint64(64) - known | high >> known
    full = np.frombuffer(counts, np.uint8).astype(np.int64)
    full[full == 255] = np.frombuffer(large, "<i8")
    return high, low, full


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice of texts: its different (language, word) pairs with counts, and the texts as places in that list.

    Places start at 1; 0 stands between pieces of text that no phrase crosses.
    """
    for part in text_slices(batches, "text", 4 << 20):
        text = pc.replace_substring_regex(pc.ascii_lower(part.column("text")), r"[.,;:!?\n-\r]+", " . ")
        offsets, codes, words = word_codes(text)
        langs = pc.fill_null(part.column("lang"), "und").dictionary_encode()
        keys = np.repeat(langs.indices.to_numpy(), np.diff(offsets)).astype(np.int64) * len(words) + codes
        border = np.fromiter((w == "." for w in words), bool, len(words))[codes]
        real = np.fromiter((w not in (".", "") for w in words), bool, len(words))[codes]
        found, places, counts = np.unique(keys[real], return_inverse=True, return_counts=True)
        sequence = np.zeros(len(codes), "<u4")
        sequence[real] = places + 1
        ends = np.zeros(len(codes) + 1, bool)
        ends[offsets] = True  # a document ends here, so a 0 goes in front
        kept = real | border
        sequence = np.insert(sequence[kept], np.append(0, np.cumsum(kept))[np.flatnonzero(ends)], 0)
        lang, word = np.divmod(found, max(1, len(words)))
        listed = pa.StructArray.from_arrays(
            [langs.dictionary.take(pa.array(lang)), pa.array(words, pa.string()).take(pa.array(word)), pa.array(counts, pa.int64())],
            names=["lang", "word", "n"],
        )
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed), pa.array([sequence.tobytes()], pa.binary())],
            names=["words", "sequence"],
        )


def phrases_in(words: np.ndarray, shortest: int, longest: int, joined: np.ndarray) -> Iterator[np.ndarray]:
    """All runs of ``shortest`` to ``longest`` word numbers without a 0 inside, as rows of four.

    ``joined`` tells for each place whether its word and the next may stand in one phrase.
    """
    padded, joined = np.append(words, np.zeros(LONGEST, words.dtype)), np.append(joined, np.zeros(LONGEST, bool))
    whole = words > 0
    for n in range(2, longest + 1):
        whole = whole & (padded[n - 1 : n - 1 + len(words)] > 0) & joined[n - 2 : n - 2 + len(words)]
        if n >= shortest:
            at = np.flatnonzero(whole)
            table = np.zeros((len(at), LONGEST), words.dtype)
            for i in range(n):
                table[:, i] = padded[at + i]
            yield table


def to_numbers(texts: pa.Table, known: pa.Table) -> pa.Table:
    """A slice's texts as word numbers, 0 for words that are not ``known`` (their places in the slice's list and numbers)."""
    sequences = [np.frombuffer(x.as_py(), "<u4") for x in texts.column("sequence")]
    table = np.zeros(1 + max((int(x.max(initial=0)) for x in sequences), default=0), "<u4")
    if len(sequences):
        table[known.column("pos").to_numpy() + 1] = known.column("id").to_numpy()
    return pa.table({"sequence": pa.array([table[x].tobytes() for x in sequences], pa.binary())})


def pair_bit(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """The place of each pair of word numbers among 2 to the power ``bits``."""
    key = (first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (((key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64)


def mark_pairs(pairs: DataFrame, size: int) -> np.ndarray:
    """A table of bits in which all ``size`` pairs are marked: 16 to 32 bits a pair, up to the fixed most."""
    bits = min(PAIR_BITS, max(3, (16 * size).bit_length()))
    section = min(bits, SECTION_BITS)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = pair_bit(batch.column("first").to_numpy(), batch.column("second").to_numpy(), bits)
            yield pa.RecordBatch.from_arrays([pa.array(at >> section), pa.array(at & ((1 << section) - 1))], names=["section", "place"])

    def pack(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        marked = np.zeros(1 << section, np.uint8)
        marked[table.column("place").to_numpy()] = 1
        return pa.table({"section": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(marked, bitorder="little").tobytes()], pa.binary())})

    split = pairs.select(F.col("phrase")[0].alias("first"), F.col("phrase")[1].alias("second"))
    found = split.mapInArrow(places, "section long, place long").groupBy("section").applyInArrow(pack, "section long, bits binary")
    whole = np.zeros((1 << bits - section, 1 << section - 3), np.uint8)
    for row in found.toLocalIterator():
        whole[row["section"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.reshape(-1)


def frequent_pairs(words: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """For each place whether its word and the next are marked."""
    at = pair_bit(words[:-1], words[1:], (8 * len(marks)).bit_length() - 1)
    return np.append(marks[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0, np.zeros(min(1, len(words)), bool))


def count_phrases(
    texts: DataFrame, keys: PhraseKeys, least: int, phrases: int, shortest: int, longest: int, marks: Broadcast | None = None,
    held: int = 1_500_000,
) -> DataFrame:
    """``phrase`` (word numbers) and ``a`` of every phrase of these lengths that occurs at least ``least`` times.

    With ``marks``, only phrases whose neighbours are all marked pairs are counted. ``phrases`` is about how many there
    are in all. A task keeps one filter of about ``held`` n-grams at a time. Filters are split at fixed key borders into
    so many shards that a merged one stays near that size.
    """
    shard_bits, key_bits = max(0, (phrases // held).bit_length()), 4 * keys.bits

    def split(counted: Counted) -> pa.RecordBatch:
        shards = (counted[0] >> np.uint64(64 - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(counted[0]), np.int64)
        cuts = np.append(0, np.cumsum(np.bincount(shards, minlength=1 << shard_bits))).tolist()
        rows = [(i, *write_filter(tuple(x[lo:hi] for x in counted), shard_bits, key_bits)) for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
        names = ["shard", "size", "runs", "remainders", "counts", "large"]
        return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    schema = pa.schema([("shard", pa.int64()), ("size", pa.int64()), *((x, pa.binary()) for x in ("runs", "remainders", "counts", "large"))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Counted] = []
        for batch in batches:
            for sequence in batch.column("sequence"):
                words = np.frombuffer(sequence.as_py(), "<u4")
                joined = frequent_pairs(words, marks.value) if marks else np.ones(len(words), bool)
                for found in phrases_in(words, shortest, longest, joined):
                    waiting.append(merged([(*keys.pack(found), np.ones(len(found), np.int64))]))
                    if sum(len(x[0]) for x in waiting) > held:
                        waiting = [merged(waiting)]
                        if len(waiting[0][0]) > held // 2:
                            yield split(waiting.pop())
        if waiting:
            yield split(merged(waiting))

    def add_up(table: pa.Table) -> pa.Table:
        high, low, counts = merged([read_filter(**row, shard_bits=shard_bits) for row in table.to_pylist()])
        often = counts >= least
        words = keys.unpack(high[often], low[often])
        used = words > 0
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(used.sum(axis=1))), pa.int32()), pa.array(words[used]))
        return pa.table({"phrase": lists, "a": counts[often]})

    return texts.mapInArrow(count, FILTER).groupBy("shard").applyInArrow(add_up, "phrase array<long>, a long")


def best_collocations(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrase, a, l, r, score`` of the phrases that no longer phrase stands for.

    A cut's score is ``2000000 * a / (l + r)``, rounded down, from the counts of the part before and after it; a phrase
    keeps its weakest cut. It goes if a longer phrase holds it and is at least four fifths as frequent.
    """
    counts = phrases.unionByName(words.select(F.array("id").alias("phrase"), F.col("n").alias("a")))
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cut = cut.withColumns({"first": F.slice("phrase", 1, F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k"))})
    cut = cut.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = cut.withColumn("score", score).groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = [(i, n) for n in range(2, LONGEST) for i in range(1, LONGEST - n + 2)]
    inner = F.array(*[F.when((F.size("phrase") > n) & (F.size("phrase") >= i + n - 1), F.slice("phrase", i, n)) for i, n in spans])
    longer = phrases.where(F.size("phrase") > 2).select(F.explode(F.array_compact(inner)).alias("phrase"), "a")
    longer = longer.groupBy("phrase").agg(F.max("a").alias("most"))
    kept = scored.join(longer, "phrase", "left").where("most is null or 100 * most < 80 * a")
    return kept.select("phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased in A to Z and end at spaces and tabs; no phrase crosses ``.,;:!?`` or a line end. ``a`` counts
    the phrase, ``l`` and ``r`` the two sides of its weakest cut, ``n`` all words of the language. A null language is
    ``und``, a null text is empty. Ties go to the more frequent phrase, then to the one that sorts first. Repeated rows
    count again.
    """
    spark = docs.sparkSession
    cut = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    numbered = cut.mapInArrow(number_words, "words array<struct<lang string, word string, n long>>, sequence binary")
    numbered = settle(numbered.withColumn("slice", F.monotonically_increasing_id()), "collocations", SLICES_TOGETHER)
    listed = numbered.select("slice", F.posexplode("words").alias("pos", "w")).select("slice", "pos", "w.*")
    totals = listed.groupBy("lang").agg(F.sum("n").alias("n"))
    often = listed.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    often = settle(often.withColumn("_hash", F.pmod(F.xxhash64("lang", "word"), F.lit(1 << 40))), "collocations")
    size, total = often.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ranked = rank_within(often, ["_hash", "lang", "word"])
    words = settle(ranked.select((F.col("_rank") + 1).alias("id"), "lang", "word", "n"), "collocations")

    known = listed.join(words.select("id", "lang", "word"), ["lang", "word"]).select(F.col("slice").alias("of"), "pos", "id")
    texts = numbered.select("slice", "sequence").groupBy("slice").cogroup(known.groupBy("of")).applyInArrow(to_numbers, "sequence binary")
    texts = settle(texts, "collocations", SLICES_TOGETHER)

    keys = PhraseKeys(size)
    pairs = settle(count_phrases(texts, keys, least, total, 2, 2), "collocations")
    different, often = pairs.agg(F.count("*"), F.coalesce(F.sum("a"), F.lit(0))).first()
    marks = mark_pairs(pairs, different)
    likely = often + int((total - often) * np.bitwise_count(marks).sum(dtype=np.int64) / (8 * len(marks)))
    marks = spark.sparkContext.broadcast(marks)
    longer = settle(count_phrases(texts, keys, least, (LONGEST - 2) * likely, 3, LONGEST, marks), "collocations")
    phrases = pairs.unionByName(longer)

    found = best_collocations(phrases, words).select("*", F.posexplode("phrase").alias("pos", "id")).join(words.drop("n"), "id")
    text_of = F.concat_ws(" ", F.transform(F.sort_array(F.collect_list(F.struct("pos", "word"))), lambda w: w["word"]))
    named = found.groupBy("phrase", "a", "l", "r", "score", "lang").agg(text_of.alias("_text")).drop("phrase").withColumnRenamed("_text", "phrase")
    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its parts, so no task sorts a whole language.
    named = named.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for keys in (["lang", "_part"], ["lang"]):
        named = named.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first)).cast("long")).where(F.col("rank") <= top)
    return named.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return mine_collocations(spark.read.parquet(f"{base}/documents.parquet"))
