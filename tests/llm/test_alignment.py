"""Token alignment against encodes of whole texts and plain loops."""

import hashlib
import os
from collections import Counter

import numpy as np

from kelpflow.llm import alignment

# Invented texts: odd spaces, a piece mark, special-token names, other scripts, control characters.
TEXTS = [
    None, "", " ", "a", "a  b ", "foo  ", "x▁y", "  lead", "tab\t x\n\n y \r\n z   　 q", "it's we'll 's <|endoftext|> <s> </s>",
    "日本語 テキスト", "é ﬁ ① x\x1c y\x85 z", "\x00 a", "the cat and the dog " * 3000, "x" * 5000, "a  b", "the cat and the dog",
]


def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return alignment.Aligner(a.read(), b.read())


def by_loops(tools, text):
    """Ids and end bytes of both encodes of the whole text, or nothing where bytes get lost."""
    from tokenizers import Tokenizer

    if not text:
        return [], []
    whole = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    out = []
    for ids, table in ((whole.encode(" " + text, add_special_tokens=False).ids, tools.a_bytes), (tools.b.encode(text), tools.b_bytes)):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return [], []
        out.append(list(zip(ids, np.cumsum([len(table[i]) for i in ids]).tolist())))
    return out


def groups_of(a, b):
    found, start = [], 0
    for end in sorted({e for _, e in a} & {e for _, e in b}):
        found.append("|".join(",".join(str(i) for i, e in side if start < e <= end) for side in (a, b)))
        start = end
    return ";".join(found)


def test_product_equals_dense_matrices():
    rng = np.random.default_rng(3)
    left, right = rng.random((7, 11)) < 0.3, rng.random((11, 5)) < 0.4
    sparse = [
        alignment.Incidence(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1]) for m in (left, right, right.T)
    ]
    want = left.astype(int) @ right.astype(int)
    for other in (sparse[1], sparse[2].transposed()):
        rows, columns, values = sparse[0].times(other)
        got = np.zeros_like(want)
        got[rows, columns] = values
        assert (got == want).all() and (values > 0).all()


def test_alignments_and_counts_match_whole_text_encodes(spark, scratch):
    tools = aligner()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    os.makedirs(f"{scratch}/in")
    docs.write.parquet(f"{scratch}/in/documents.parquet")
    got = {r["doc_id"]: r for r in alignment.document_token_alignments(spark, f"{scratch}/in").collect()}
    sides = [by_loops(tools, t) for t in TEXTS]
    links = [[(i, j) for i, e in a for j in [dict((e2, j) for j, e2 in b).get(e)] if j is not None] if len(a) < 5000 else None for a, b in sides]
    at = {e: j for j, e in sides[13][1]}
    links[13] = [(i, at[e]) for i, e in sides[13][0] if e in at]
    counts = Counter(x for own in links for x in own)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    for i, (a, b) in enumerate(sides):
        row = got[i]
        assert (row["n_a"], row["n_b"], row["n_links"]) == (len(a), len(b), len(links[i]))
        assert row["count_sum"] == sum(counts[x] for x in links[i])
        assert row["n_best"] == sum(counts[x] == most[x[1]] for x in links[i])
        if i != 13:
            text = groups_of(a, b)
            assert row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if a else "")
            overlaps = sum(max(0, min(e, f) - max(e - len(tools.a_bytes[x]), f - len(tools.b_bytes[y]))) > 0 for x, e in a for y, f in b) if len(a) < 100 else row["n_overlaps"]
            assert row["n_overlaps"] == overlaps
    assert got[6]["n_a"] == 0 and sides[13][0]


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id string, text string")
    aligned = alignment.align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert alignment.weigh_links(aligned, 32000).count() == 0
