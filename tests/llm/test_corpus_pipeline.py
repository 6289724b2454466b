"""The corpus pipeline and its stages on small invented tables."""

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "x", len(t or "")) for i, t in texts], COLUMNS)


def test_unlabelled_corpus_keeps_every_text_with_a_letter(spark):
    docs = table(spark, enumerate([None, "", "12 !?", "A clean text.", "1\n2 été", "日本"]))
    left = corpus_pipeline.drop_undetermined(spark, docs, "")
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {3, 4, 5}


def test_a_document_loaded_twice_is_kept_once(spark):
    texts = ["one two three four five six seven", "a text of its own with other words", "another text under the same id"]
    docs = table(spark, [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[0]), (4, None), (4, None)])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"] or "") for r in left.collect()) == [(1, texts[0]), (2, texts[1]), (2, texts[2]), (4, "")]


@pytest.mark.parametrize("rows", [12, 0])
def test_stages_keep_clean_documents_and_their_columns(spark, scratch, rows):
    item = "Which river runs past the mill and the old stone bridge?\nThe slow green one"
    texts = [f"Text {i} tells of a{i} b{i} c{i} d{i} e{i} f{i} g{i} and ends here{i}." for i in range(10)] + [item, "12 !?"]
    docs = [(i, t, "en", i / 8, f"mine{i}", None) for i, t in enumerate(texts)][:rows]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, score double, lang_pred string, component_id string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns, name
    want = {tuple(r) for r in docs.collect() if r["doc_id"] < 10}
    assert {tuple(r) for r in left.collect()} == want
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r[0] for r in want}
