"""Near-duplicate documents and repeated byte strings against brute force."""

import random
import re

import numpy as np

from kelpflow.llm import near_dedup, repeats


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(sets):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            x, y = sets[i], sets[j]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def check(docs, size):
    sets = {r["doc_id"]: shingles(r["text"], size) for r in docs.collect()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(docs, size=size).collect()}
    assert got == {i: (len(sets[i]), c, c == i) for i, c in components(sets).items()}
    return got


def test_near_duplicates_of_edited_texts(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None, 1), (1, "", 1), (2, " \n", 1), (3, "One", 1), (4, "one ", 1), (5, "É x", 1), (6, "é x", 1)]
    for base in range(12):
        text = rng.choices(words, k=rng.choice((6, 40, 300)))
        for copy in range(rng.choice((1, 3, 60))):
            own = list(text)
            for _ in range(rng.randrange(1 + len(own) // 15)):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append((1000 * base + copy + 10, " ".join(own), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    assert sum(not kept for _, _, kept in check(docs, 2).values()) > 20
    monkeypatch.setattr(near_dedup, "LEAF", 24)  # groups of 60 copies are compared in parts
    check(docs, 2)


def test_copies_are_linked_through_a_source_with_a_middle_id(spark):
    rng = random.Random(5)
    source = [f"w{i}" for i in range(200)]
    rows = [(500, " ".join(source))]
    for copy in (i for i in range(1001) if i != 500):
        own = list(source)
        for at in rng.sample(range(5, 195), 8):
            own[at] = f"new{rng.randrange(10**9)}"
        rows.append((copy, " ".join(own)))
    sets = [shingles(text, 2) for _, text in rows]
    alike = lambda x, y: len(x & y) / len(x | y)
    assert min(alike(sets[0], s) for s in sets) >= 0.8 and sum(alike(sets[1], s) >= 0.8 for s in sets) < 100
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {r["component_id"] for r in found} == {0} and [r["doc_id"] for r in found if r["kept"]] == [0]


def test_shared_values_are_counted_alike_in_matrices_and_lists(monkeypatch):
    rng = np.random.default_rng(6)
    ours, theirs = ([np.unique(rng.integers(0, 300, rng.integers(1, 60)).astype(np.uint64)) for _ in range(n)] for n in (40, 33))
    want = [[len(np.intersect1d(x, y)) for y in theirs] for x in ours]
    for limits in ((4096, 2048, 4_000_000), (3, 5, 7), (50, 16, 1000)):
        for name, value in zip(("WIDELY_SHARED", "COLUMNS", "PAIRS"), limits):
            monkeypatch.setattr(near_dedup, name, value)
        assert near_dedup.shared_counts(ours, theirs).tolist() == want


def test_near_duplicates_of_stored_documents(spark, sf0001):
    check(spark.read.parquet(f"{sf0001}/documents.parquet"), 2)


def removed(rows, length=100):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    return out


def check_repeats(docs):
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in repeats.remove_repeats(docs).collect()}
    want = removed([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert got == want
    return got


def test_repeated_strings(spark, monkeypatch):
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdé \n", k=n)) for n in (60, 99, 100, 101, 130, 400)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, passages[5]]
    for _ in range(60):
        parts = [rng.choice([*passages, "".join(rng.choices("abcdé", k=rng.randrange(90)))]) for _ in range(rng.randrange(1, 6))]
        cut = [p[rng.randrange(5) :] for p in parts]
        texts.append("".join(cut))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, place int")
    assert any(n for _, n, _, _ in check_repeats(docs).values())
    monkeypatch.setattr(repeats, "CHUNK", 150)
    check_repeats(docs)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeats_within_a_slice_are_spread():
    gram, around = np.array([7, 7, 9, 7, 7, 7], np.uint64), np.array([1, 1, 1, 2, 1, 1], np.uint64)
    ids, place = np.array([5, 3, 3, 8, 3, 3]), np.array([0, 4, 4, 0, 9, 4])
    out = repeats.spread_known(gram, around, ids, place)
    assert (out % 2 == 0).tolist() == [True, False, False, False, True, False]  # one row given twice repeats nothing
    assert len(set(out.tolist())) == 4


def test_repeated_strings_of_stored_documents(spark, sf0001):
    check_repeats(spark.read.parquet(f"{sf0001}/documents.parquet"))
