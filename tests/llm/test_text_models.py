"""Language identification, packing and token counts against whole-text encodes, brute force and held-out labels."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelpflow.llm import language_id, packing, token_counts
from kelpflow.llm.pieces import load_pieces, vocabulary_path

# Invented texts, odd ones included.
TEXTS = [
    None, "", " \n\t ", "!!! 123", "It's a test's end, isn't it? WE'LL see...", "Ünïcödé ｆull Σας İstanbul ǅ 42nd",
    "a\x1cb\x85c <|endoftext|> d!e ! f", "x" * 300 + " tail", "the and of " * 3000, "été déjà,", "the and of " * 3000,
]


def table(spark, texts=TEXTS):
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long, length string")


def test_packing_gives_back_every_token_id(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    got = {}
    rows = packing.pack_documents(table(spark), packing.tokenizer_path()).orderBy("doc_id", "start").collect()
    for r in rows:
        assert r["length"] & (r["length"] - 1) == 0 and r["length"] <= 4096 and r["bucket"] == r["length"].bit_length() - 1
        assert len(got.setdefault(r["doc_id"], [])) == r["start"] and r["offset"] == 0
        got[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        assert len(np.frombuffer(r["ids"], "<u4")) == r["length"]
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(TEXTS)}


def test_packing_of_stored_documents(spark, sf0001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = {}
    for r in packing.pack_documents(docs, packing.tokenizer_path()).orderBy("doc_id", "start").collect():
        got[r["doc_id"]] = got.get(r["doc_id"], b"") + bytes(r["ids"])
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        assert got[r["doc_id"]] == np.array(ids, "<u4").tobytes()


def test_longest_sequence_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack_documents(table(spark), packing.tokenizer_path(), longest=1000)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.document_languages(spark, sf001).join(docs, "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*"))
    share, rows = right.first()
    assert rows > 150 and share > 0.97


def test_texts_without_letters_are_undetermined(spark):
    pieces = vocabulary_path()
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = language_id.train(labelled, "text", "lang", F.xxhash64("text"), pieces)
    rows = language_id.identify_language(table(spark), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:4]] == ["und"] * 4 and [r["score"] for r in rows[:4]] == [0.0] * 4
    assert rows[8]["lang_pred"] == "en" and all(0 <= r["score"] <= 1 for r in rows)
    empty = language_id.train(labelled.limit(0), "text", "lang", F.xxhash64("text"), pieces)
    assert {r["lang_pred"] for r in language_id.identify_language(table(spark), empty).collect()} == {"und"}


def segmentations(word):
    for k in range(len(word)):
        for cuts in combinations(range(1, len(word)), k):
            yield [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]


def test_forward_sum_covers_every_segmentation():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "aba"]
    model = language_id.SegmentationModel(pieces, ["p", "q"])
    model.fit(["abab", "ba"], np.array([[3.0, 0.0], [0.0, 2.0]]))
    words = ["abab", "a", "abcab", "ba"]
    want = np.zeros((len(words), 2))
    for i, word in enumerate(words):
        for parts in segmentations("▁" + word):
            ids = [pieces.index(p) if p in pieces else len(pieces) if len(p) == 1 else -1 for p in parts]
            if -1 not in ids:
                want[i] += np.prod(model.chances[ids], axis=0)
    np.testing.assert_allclose(model.scorer()(words), np.log(want), rtol=1e-9)


def test_token_counts_match_brute_force():
    pieces = load_pieces(vocabulary_path())
    at, scores = {p: i for i, p in enumerate(pieces)}, token_counts.rank_scores(len(pieces))
    words = sorted(["thereof", "there", "the", "zu", "été", "日本", "a", "", "hotel,", "42"])

    def best(word):
        found = (0.0, 0)
        for parts in segmentations("▁" + word) if word else []:
            ids = [at.get(p, len(pieces) if len(p) == 1 else None) for p in parts]
            if None not in ids:
                found = max(found if found[1] else (-np.inf, 0), (sum(scores[ids]), -len(ids)))
        return -found[1]

    assert token_counts.TrieCounter(pieces)(words).tolist() == [best(w) for w in words]


def test_token_counts_of_odd_texts(spark):
    rows = token_counts.count_tokens(table(spark), vocabulary_path()).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_tokens"]) for r in rows[:3]] == [(0, 0)] * 3
    assert rows[8]["n_words"] == 9000 and rows[8]["n_tokens"] == rows[10]["n_tokens"] == 9000
    assert "TOKENIZER_DIR" in os.environ


def test_words_of_letters_get_the_tokenizers_ids():
    rng = np.random.default_rng(5)
    letters = list("abcdefghijklmnopqrstuvwxyzäöüßéñçµªºABCÄÉ") + ["ing", "tion", "the", "ÿ"]
    words = sorted({"".join(rng.choice(letters, rng.integers(1, 12))) for _ in range(20_000)})
    with open(packing.tokenizer_path(), encoding="utf-8") as file:
        encode = packing.WordEncoder(file.read())
    want = [np.array(e.ids, np.uint32).tobytes() for e in encode.tokenizer.encode_batch(words, add_special_tokens=False)]
    assert encode(words) == want and encode(words[::-1]) == want[::-1]


def test_every_language_can_be_predicted(spark):
    # 201 invented languages, each with a word of its own; the last ones are rare.
    own = [p[1:] for p in load_pieces(vocabulary_path()) if p.startswith("▁") and p[1:].isalpha() and len(p) > 5][:201]
    rows = [(f"shared words and {own[i]} {own[i]}", f"l{i:03}") for i in range(201) for _ in range(1 + (i < 190))]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(labelled, "text", "lang", F.xxhash64("text"), vocabulary_path(), words_per_language=10)
    assert len(model.languages) == 201
    docs = spark.createDataFrame([(200, own[200]), (3, f"words {own[3]}")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs, model).collect()} == {200: "l200", 3: "l003"}
