"""Word jobs over landed text lines: tokens, totals, running counts and rankings.

Tokens are maximal runs of a-z, 0-9 and _ in the lower-cased line; their order
is (line_no, position). Counts are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelpflow.functions.text import tokenize, word_tokens
from kelpflow.operators.keyed import doubling_value, keyed_count, running_count
from kelpflow.operators.ordered import bucket_bounds
from kelpflow.operators.sketches import approx_distinct, heavy_hitters
from kelpflow.sources.tables import read_table

# Lines per bucket when a running count is split by line ranges; a hot word is
# spread over one task per bucket.
LINES_PER_BUCKET = 20_000


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def tokens_of(text_lines: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    return tokenize(text_lines, "value", keep).withColumn("position", F.col("position").cast("int"))


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per token: line_no, position (0-based in its line), word."""
    return tokens_of(lines(spark, base))


def word_totals(text_lines: DataFrame) -> DataFrame:
    """Occurrences per word over the given lines (word, total)."""
    return keyed_count(tokens_of(text_lines, ()), ["word"], "total")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Total occurrences of each word over all lines: partial counts, one shuffle by word."""
    return word_totals(lines(spark, base))


def word_count_by_stream(spark: SparkSession, base: str) -> DataFrame:
    """Word totals per source stream (stream, word, total)."""
    return keyed_count(tokens_of(lines(spark, base), ("stream",)), ["stream", "word"], "total")


def top_words(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The n most frequent words, ties by word in code point order, ranked from 1.

    The limit is a top-k per task followed by one merge of k rows per task.
    """
    top = word_count(spark, base).orderBy(F.col("total").desc(), F.col("word")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "total")


def running_word_counts(text_lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET, earlier: DataFrame | None = None) -> DataFrame:
    """(line_no, position, word, count): count is the word's occurrences so far, on top of ``earlier`` (word, total)."""
    bounds = bucket_bounds(text_lines, "line_no", lines_per_bucket)
    toks = tokens_of(text_lines)
    return running_count(toks, ["word"], ["line_no", "position"], "count", bounds=bounds, earlier=earlier)


def word_running_count(spark: SparkSession, base: str) -> DataFrame:
    """For every token, the running total of its word in (line_no, position) order."""
    return running_word_counts(lines(spark, base)).select("line_no", "position", "word", "count")


def word_reduce(spark: SparkSession, base: str) -> DataFrame:
    """The shipped doubling reducer per word: 2^(n-1) in 32 bits at the n-th occurrence."""
    counted = running_word_counts(lines(spark, base))
    return counted.select("line_no", "position", "word", doubling_value(F.col("count")).alias("value"))


def word_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """First line of each word, that line's landing time and how many lines contain it.

    Each line contributes each distinct word once, so the count of lines needs
    no distinct aggregate and the job is one partial aggregate and one shuffle.
    """
    per_line = lines(spark, base).select(
        "line_no", "received_at", F.explode(F.array_distinct(word_tokens(F.col("value")))).alias("word")
    )
    return per_line.groupBy("word").agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by("received_at", "line_no").alias("first_received_at"),
        F.count(F.lit(1)).alias("lines"),
    )


def distinct_words_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct words per stream (HyperLogLog++)."""
    toks = tokens_of(lines(spark, base), ("stream",))
    return toks.groupBy("stream").agg(approx_distinct(F.col("word")).cast("long").alias("distinct_words"))


def top_words_approx(spark: SparkSession, base: str) -> DataFrame:
    """Words above 1% of all tokens, with estimates within 0.1%, from bounded summaries; at most 100 words.

    No more than 99 words can exceed 1%, so the limit only takes words that lie below it.
    """
    found = heavy_hitters(tokens_of(lines(spark, base), ()), "word", support=0.01)
    return found.orderBy(F.desc(found.columns[1]), "word").limit(100)


# DuckDB statement stating word_count's result over a view named text_lines.
# DuckDB lower-cases 'İ' to a bare 'i', while the Unicode default mapping gives
# 'i' plus U+0307, so the statement spells that mapping out first.
WORD_COUNT_SQL = """
select w as word, count(*)::BIGINT as total
from (select unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) as w
      from text_lines)
group by w
"""

# DuckDB statement stating word_count_by_stream's result.
WORD_COUNT_BY_STREAM_SQL = """
select stream, w as word, count(*)::BIGINT as total
from (select stream, unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) as w
      from text_lines)
group by stream, w
"""


def running_reduce_user_function(spark: SparkSession, base: str) -> DataFrame:
    """A per-word running fold with a Python reduce function: (line_no, position, word, value).

    Each token is (word, 1) and the user function is integer addition. Being
    associative, it is folded by ranges of line_no, so a word holding a large
    share of all tokens is spread over many tasks; the result equals
    word_running_count. A function that is not associative, such as the
    shipped doubling reducer, goes through ``operators.fold.running_reduce``
    instead, which folds each word in one task.
    """
    import operator

    from pyspark.sql.types import LongType

    from kelpflow.operators.fold import running_reduce_associative

    text = lines(spark, base)
    bounds = bucket_bounds(text, "line_no", LINES_PER_BUCKET)
    toks = tokens_of(text).withColumn("one", F.lit(1).cast("long"))
    folded = running_reduce_associative(toks, ["word"], ["line_no", "position"], "one", operator.add, LongType(), "value", bounds=bounds)
    return folded.select("line_no", "position", "word", "value")


def word_totals_incremental_merge(spark: SparkSession, base: str, slices: int = 4) -> DataFrame:
    """A stored word-total table built by merging consecutive line_no slices, each once.

    The first slice is offered a second time at the end to show that a
    repeated slice changes nothing.
    """
    from kelpflow.operators.merge import merge_slice, read_totals
    from kelpflow.session import run_folder

    text = lines(spark, base)
    row = text.agg(F.min("line_no"), F.max("line_no")).first()
    store = run_folder(spark, "word_totals_incremental_merge")
    if row[0] is None:
        return read_totals(spark, store)
    lo, hi = int(row[0]), int(row[1]) + 1
    step = max(1, -(-(hi - lo) // slices))
    ranges = [(s, min(hi, s + step)) for s in range(lo, hi, step)]
    for s, e in [*ranges, ranges[0]]:
        part = text.where((F.col("line_no") >= s) & (F.col("line_no") < e))
        merge_slice(spark, store, s, e, word_totals(part))
    return read_totals(spark, store)


def land_socket_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines landed with an arrival sequence, replayable by later jobs.

    A live job reads a socket (``kelpflow.sources.socket.read_socket``); here
    the text lines are replayed through a file stream in their place.
    """
    from kelpflow.session import run_folder
    from kelpflow.sources.tables import stream_table
    from kelpflow.streaming.landing import land_lines
    from kelpflow.streaming.runner import drain

    folder = run_folder(spark, "land_socket_lines")
    src = stream_table(spark, base, "text_lines").select("value", F.col("received_at").alias("timestamp"))
    drain(land_lines(src, f"{folder}/out", f"{folder}/checkpoint", available_now=True))
    return spark.read.parquet(f"{folder}/out").select("line_no", "received_at", "value")

# DuckDB statements stating top_words' and word_first_seen's results.
TOP_WORDS_SQL = f"""
select row_number() over (order by total desc, word)::INTEGER as rank, word, total
from ({WORD_COUNT_SQL}) t
order by total desc, word
limit 100
"""

WORD_FIRST_SEEN_SQL = """
with t as (select distinct line_no, received_at,
                  unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) as word
           from text_lines)
select word, min(line_no) as first_line_no, arg_min(received_at, line_no) at time zone 'UTC' as first_received_at,
       count(*)::BIGINT as lines
from t group by word
"""

# DuckDB statements stating tokenize_lines', word_running_count's and word_reduce's results.
_TOKENS_SQL = """
select line_no, (generate_subscripts(w, 1) - 1)::INTEGER as position, unnest(w) as word
from (select line_no, regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[a-z0-9_]+') as w
      from text_lines)
"""

TOKENIZE_LINES_SQL = _TOKENS_SQL

WORD_RUNNING_COUNT_SQL = f"""
select line_no, position, word, row_number() over (partition by word order by line_no, position)::BIGINT as count
from ({_TOKENS_SQL}) t
"""

WORD_REDUCE_SQL = f"""
select line_no, position, word,
       (case when count <= 31 then (1::BIGINT << (count - 1)::INTEGER) when count = 32 then -2147483648 else 0 end)::INTEGER as value
from ({WORD_RUNNING_COUNT_SQL}) r
"""

RUNNING_REDUCE_USER_FUNCTION_SQL = f"""
select line_no, position, word, count as value from ({WORD_RUNNING_COUNT_SQL}) r
"""
