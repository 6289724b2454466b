"""The grid order join and the components against brute force."""

import numpy as np
from pyspark.sql import functions as F

from kelpflow.llm import embedding_dedup
from kelpflow.llm.components import connected_components


def brute(ids, vectors, least):
    ok = [v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    points = {i: np.array(v, float) / np.linalg.norm(v) for i, v, k in zip(ids, vectors, ok) if k}
    names = sorted(points)
    table = np.array([points[i] for i in names])
    near = table @ table.T >= least
    np.fill_diagonal(near, False)
    label = np.arange(len(names))
    for _ in names:
        new = np.minimum(label, np.where(near, label, len(names)).min(axis=1))
        if (new == label).all():
            break
        label = new
    want = {i: (0, i) for i in ids}
    want.update({i: (int(near[k].sum()), names[label[k]]) for k, i in enumerate(names)})
    return want


def check(table):
    rows = table.collect()
    want = brute([r["vec_id"] for r in rows], [r["embedding"] for r in rows], 0.9)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_vectors(table).collect()}
    assert got == want
    return got


def bend(k):
    return lambda x, i: (x * (1 + 0.12 * k * (i % 5 - 2))).cast("float")


def test_stored_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    moved = [
        table.select((F.col("vec_id") + 10_000 * k).alias("vec_id"), F.transform("embedding", bend(k)).alias("embedding")) for k in range(4)
    ]
    links = [n for n, _ in check(moved[0].union(moved[1]).union(moved[2]).union(moved[3])).values()]
    assert max(links) >= 3


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0, 0.0], [2.0, 0.0, 0.0], [1.0, 0.0, 0.0], [0.9, 0.4, 0.0], [0.5, 0.8, 0.0], [0.0, 0.0, 0.0], [nan, 1.0, 0.0], [inf, 1.0, 0.0], [None, 1.0, 0.0], [], None]
    rows = [(10 - i, v, "x") for i, v in enumerate(vectors)]
    check(spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies string"))
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(259, 3), (5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in [3, 7, *range(200, 260)]}}
