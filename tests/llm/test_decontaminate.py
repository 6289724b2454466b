"""Benchmark search: planted items are found, everything else is left alone."""

from kelpflow.llm import decontaminate


def test_planted_items(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    texts = {r["item_id"]: r["text"] for r in items.collect()}
    filler = " ".join(f"filler{i}" for i in range(333))
    rows, want = [(None, filler, 1.0), (-1, None, 1.0), (-2, "", 1.0), (-3, filler * 20, 1.0)], set()
    for i, text in texts.items():
        rows += [(3 * i, f"{filler} {text}\n{filler}", 1.0), (3 * i + 1, filler[: 8 * i] + "\n" + text.upper().replace(" ", "\n  ") + "!", 1.0)]
        rows.append((3 * i + 2, " ".join(sorted(text.split())[: len(text.split()) // 2]) + filler, 1.0))
        want |= {(3 * i, i), (3 * i + 1, i)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    for shard in (20_000, 15):
        got = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_matches(docs, items, shard_items=shard).collect()}
        assert got == want
    left = {r["doc_id"] for r in decontaminate.remove_contaminated(docs, items).collect()}
    assert left == {r[0] for r in rows} - {d for d, _ in want}
    assert decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0


def test_stored_documents_match_a_plain_search(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet").collect()
    squeeze = lambda text: " " + " ".join(decontaminate.plain_words(text or "")) + " "
    items = {r["item_id"]: squeeze(r["text"]) for r in read("benchmark")}
    want = {(r["doc_id"], i) for r in read("documents") for i, t in items.items() if t in squeeze(r["text"])}
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.document_benchmark_matches(spark, sf001).collect()}
    assert want and got == want


def test_spaces_case_and_shards_make_no_difference(spark):
    # Items made up for the test: no-break and ideographic spaces, Greek with a final sigma.
    items = [
        (1, "What stands on the hill　above the old town?\nA tower of grey stone"), (2, "Ποιος είναι ο λόγος της μεγάλης σιωπής;\nΟ φόβος του λαού"),
        (3, "Which river runs past the mill and the bridge?\nThe slow green one"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [t for _, t in items] + [t.upper() for _, t in items] + [" ".join(t.split()) for _, t in items] + ["Nothing of the kind stands here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [
        sorted((r["doc_id"], r["item_id"], round(r["score"], 9)) for r in decontaminate.benchmark_matches(docs, benchmark, shard_items=n).collect())
        for n in (100, 1)
    ]
    assert found[0] == found[1] and [r[:2] for r in found[0]] == [(i, i % 3 + 1) for i in range(9)]
