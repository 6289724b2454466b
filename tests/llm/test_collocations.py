"""Phrase mining against plain counts, and filters that give back every key."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kelpflow.llm import collocations as C


def by_loops(rows, least, top):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            own = [w for w in re.split("[ \t]+", piece) if w]
            words[lang] += len(own)
            counts.update((lang, *own[i : i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {
        (p[0], *p[i : i + n]) for p, a in often.items() for n in range(2, len(p) - 1) for i in range(1, len(p) - n + 1)
        if 100 * a >= 80 * counts[(p[0], *p[i : i + n])]
    }
    found = defaultdict(list)
    for p, a in often.items():
        sides = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, _, (left, right) = min((2000000 * a // sum(s), k, s) for k, s in enumerate(sides))
        if p not in covered:
            found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)
    )


def test_phrases_match_plain_counts(spark):
    # Invented lines: ties, words that start alike, controls below the space, other scripts, pieces, copies.
    rows = [("A b c d a b. C d;a\tb  c d\r\nÉa éa Éa\x01 éa", "en"), ("ab x ab\x02 x ab-c x", None), (None, "en"), ("", "de"), ("New york city, new YORK", "de")]
    rows += [("to be or not to be", "en")] * 5 + rows[:2] * 2 + [("w " * 3000, "fr")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, score int").repartition(3)
    for least, top in ((1, 1000), (3, 4)):
        got = sorted(tuple(r) for r in C.mine_collocations(docs, least=least, top=top).collect())
        assert got == by_loops(rows, least, top)


@pytest.mark.parametrize("bits", [3, 27])
def test_any_table_of_pairs_gives_the_same_phrases(spark, monkeypatch, bits):
    """With eight bits nearly every pair looks frequent; the table must not outgrow them, nor change a count."""
    monkeypatch.setattr(C, "PAIR_BITS", bits)
    rng = np.random.default_rng(bits)  # invented lines of a few words
    rows = [(" ".join(f"w{i}" for i in rng.zipf(1.5, 12) % 40), "en") for _ in range(300)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(tuple(r) for r in C.mine_collocations(docs, least=4).collect()) == by_loops(rows, 4, 2000)
    pairs = spark.createDataFrame([([i, i % 9 + 1],) for i in range(1, 200)], "phrase array<long>")
    marks = C.mark_pairs(pairs, 199)
    assert len(marks) == (1 if bits == 3 else 512)
    followed = np.array([[i, i % 9 + 1, 0] for i in range(1, 200)], "<u4").ravel()
    assert C.frequent_pairs(followed, marks)[::3].all() and not C.frequent_pairs(followed, marks)[-1]


def test_stored_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()]
    got = sorted(tuple(r) for r in C.document_collocations(spark, sf001).collect())
    assert got == by_loops(rows, 30, 2000) and len(got) > 100


def test_no_documents(spark):
    assert C.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("words", [1, 5, 60_000, 70_000, 2**31 - 1])
def test_filters_lose_nothing(words):
    rng = np.random.default_rng(words)
    table = rng.integers(0, words, (5000, 4), endpoint=True)
    table[::7, 2:] = 0
    keys = C.PhraseKeys(words)
    assert (keys.unpack(*keys.pack(table)) == table).all()
    counted = C.merged([(*keys.pack(table), rng.integers(1, 400, len(table)))])
    assert len(counted[0]) == len(np.unique(table, axis=0))
    for bits in (0, 3):
        shards = (counted[0] >> np.uint64(61)).astype(int) if bits else np.zeros(len(counted[0]), int)
        for shard in np.unique(shards).tolist():
            own = tuple(x[shards == shard] for x in counted)
            back = C.read_filter(shard, *C.write_filter(own, bits, 4 * keys.bits), shard_bits=bits)
            assert all((a == b).all() for a, b in zip(own, back))
