"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are scaled to length one, so a cosine bound is a distance bound. They are sorted by their grid cells on the
leading principal dimensions and cut into blocks. Two blocks are compared only if the boxes around them are near
enough, and inside a pair of blocks the same test is repeated on ever shorter intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.llm.components import connected_components
from kelpflow.llm.tables import settle

BLOCK, LEAF = 2048, 256
#: Slack for rounding when boxes are compared; pairs themselves are checked in double precision.
SLACK = 1e-6


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, count: int = 6, sample: int = 4000) -> np.ndarray:
    """Leading principal axes of about ``sample`` vectors. They only steer the order, so any sample gives right links."""
    share = min(1.0, sample / max(1, vectors.count()))
    rows = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("vector").limit(2 * sample).collect()
    if not rows:
        return np.zeros((1, 0))
    points = unit(np.array([r["vector"] for r in rows]))
    _, axes = np.linalg.eigh(np.cov(points.T).reshape(points.shape[1], -1))
    return axes[:, ::-1][:, :count]


def near_pairs(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, least: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with a cosine of at least ``least``, by recursion over intervals of both sequences."""
    reach, found = 2 - 2 * least + SLACK, []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, n = todo.pop()
        gap = np.maximum(0, np.maximum(pa_[i:j].min(0) - pb[k:n].max(0), pb[k:n].min(0) - pa_[i:j].max(0)))
        if (gap * gap).sum() > reach:
            continue
        if max(j - i, n - k) <= LEAF:
            x, y = np.nonzero(a[i:j] @ b[k:n].T >= least)
            found.append((x + i, y + k))
        elif j - i >= n - k:
            todo += [(i, (i + j) // 2, k, n), ((i + j) // 2, j, k, n)]
        else:
            todo += [(i, j, k, (k + n) // 2), (i, j, (k + n) // 2, n)]
    return found


def roots(x: np.ndarray, y: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each node the smallest id that the links ``x``-``y`` connect it to."""
    label = ids.copy()
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        if (new == label).all():
            return label
        label = new


def grid_blocks(vectors: DataFrame, axes: np.ndarray, least: float) -> DataFrame:
    """Vectors in epsilon grid order, as blocks with their ids, weights, raw vectors and box."""
    side = float(np.sqrt(2 - 2 * least))
    dims = axes.shape[1]
    inner = np.ascontiguousarray(axes)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit(np.stack(batch.column("vector").to_numpy(zero_copy_only=False)))
            cell = np.floor(points @ inner / side).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cell), pa.list_(pa.int32()))], names=[*batch.schema.names, "cell"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                part = batch.slice(lo, BLOCK)
                raw = np.stack(part.column("vector").to_numpy(zero_copy_only=False))
                place = unit(raw) @ inner
                ids, weights = (part.column(c).to_numpy() for c in ("id", "copies"))
                yield pa.RecordBatch.from_pylist([{
                    "block": int(ids[0]), "ids": ids.tobytes(), "copies": weights.tobytes(), "rows": raw.astype("<f8").tobytes(),
                    "low": place.min(0).tolist(), "high": place.max(0).tolist(),
                }], schema=pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("ids", "copies", "rows")), *((c, pa.list_(pa.float64())) for c in ("low", "high"))]))

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.mapInArrow(cells, f"id long, copies long, vector {kind}, cell array<int>")
    order = [F.get("cell", i) for i in range(dims)] + [F.col("id")]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(blocks, "block long, ids binary, copies binary, rows binary, low array<double>, high array<double>")


def block_pairs(blocks: DataFrame, least: float) -> DataFrame:
    """Pairs of blocks (``one <= two``) whose boxes lie within reach; they meet in a shared cell of the first axis."""
    side, reach = float(np.sqrt(2 - 2 * least)), 2 - 2 * least + SLACK
    cell = lambda column, shift: F.floor(F.coalesce(F.get(column, 0), F.lit(0.0)) / side).cast("long") + shift
    one = blocks.select(F.col("block").alias("one"), F.col("low").alias("l1"), F.col("high").alias("h1"), F.explode(F.sequence(cell("low", 0), cell("high", 0))).alias("cell"))
    two = blocks.select(F.col("block").alias("two"), F.col("low").alias("l2"), F.col("high").alias("h2"), F.explode(F.sequence(cell("low", -1), cell("high", 1))).alias("cell"))
    gaps = F.zip_with(F.zip_with("l1", "h2", lambda a, b: a - b), F.zip_with("l2", "h1", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)
    return one.join(two, "cell").where((F.col("one") <= F.col("two")) & (distance <= reach)).select("one", "two").distinct()


def join_blocks(pairs: DataFrame, blocks: DataFrame, axes: np.ndarray, least: float) -> DataFrame:
    """Per pair of blocks and linked vector: the number of links, and the smallest vector it is connected to there."""
    side = lambda n: blocks.select(F.col("block").alias(("one", "two")[n]), *[F.col(c).alias(f"{c}{n}") for c in ("ids", "copies", "rows")])
    both = pairs.join(side(0), "one").join(side(1), "two")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = [np.frombuffer(row[f"ids{n}"], np.int64) for n in (0, 1)]
                copies = np.concatenate([np.frombuffer(row[f"copies{n}"], np.int64) for n in (0, 1)])
                points = [unit(np.frombuffer(row[f"rows{n}"], "<f8").reshape(len(ids[n]), -1)) for n in (0, 1)]
                found = near_pairs(*points, *[p @ axes for p in points], least)
                x, y = (np.concatenate([f[n] for f in found]) if found else np.zeros(0, np.int64) for n in (0, 1))
                if row["one"] == row["two"]:
                    x, y = x[x < y], y[x < y]
                y, every = y + len(ids[0]), np.concatenate(ids)
                links = np.bincount(x, copies[y], len(every)) + np.bincount(y, copies[x], len(every))
                has = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every[has]), pa.array(links[has].astype(np.int64)), pa.array(roots(x, y, every)[has])], names=["id", "links", "root"]
                )

    return both.mapInArrow(compare, "id long, links long, root long")


def near_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row: links join vectors with a cosine of at least ``least``.

    Equal vectors are compared once and counted as often as they occur. Vectors that are null, empty or zero, or
    hold null or non-finite parts, link with nothing, and so does a row without an id. Vectors of different
    lengths are compared only with their like. A component is named after its smallest id.
    """
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("size", F.when(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull(), F.size("vector")))
    keyed = rows.withColumns({"a": F.xxhash64("vector"), "b": F.xxhash64(F.lit(1), "vector")})
    distinct = settle(
        keyed.where("size is not null").groupBy("a", "b", "size").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
        ), "vectors",
    )
    found = None
    for size in [r["size"] for r in distinct.select("size").distinct().collect()]:
        own = distinct.where(F.col("size") == size).select("id", "copies", "vector")
        axes = principal_axes(own)
        blocks = settle(grid_blocks(own, axes, least), "vectors")
        part = join_blocks(block_pairs(blocks, least), blocks, axes, least)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = settle(found, "vectors")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select("a", "b", "size", "copies", "links", F.coalesce("component", "id").alias("component"))
    joined = keyed.join(classes, ["a", "b", "size"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
