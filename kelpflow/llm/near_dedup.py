"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Each tree sends a document down a path of minwise tokens: similar documents choose the same tokens. Enough independent
trees are grown that a pair at the similarity bound shares no node of the first depth about once in 40,000. Nodes with
few documents are compared exhaustively. Larger ones branch further, which links most of a dense group at little cost;
what is still apart is then compared with the whole node. Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpflow.llm.components import connected_components
from kelpflow.llm.slices import text_slices, word_codes
from kelpflow.llm.tables import settle

TOKENS, TREES, DEPTHS = 128, 20, (4, 8, 12)
#: Nodes of at most LEAF documents are compared at once; larger ones in blocks, after their first document has met all.
LEAF = 64
#: A task that compares part of a large node holds about so many documents, and shingles, on either side.
SIDE, SIDE_SHINGLES = 1024, 4_000_000
#: A value held by more pairs of sets than this is counted in a matrix; so many columns, or pairs, are worked on at once.
WIDELY_SHARED, COLUMNS, PAIRS = 4096, 2048, 4_000_000
#: The estimate from 128 minwise tokens falls this far under the truth about once in 5,000.
MARGIN = 0.125
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``size`` words; a shorter text is one shingle."""
    offsets, codes, words = word_codes(pc.ascii_lower(texts))
    named = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    full = np.fromiter(map(bool, words), bool, len(words))[codes]
    offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
    hashes = named[codes[full]]
    rolled = hashes.copy()
    for k in range(1, size):
        rolled[: len(rolled) - k] = mixed(rolled[: len(rolled) - k]) + hashes[k:]
    out = []
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if hi - lo >= size:
            out.append(np.unique(rolled[lo : hi - size + 1]))
        else:
            whole = np.uint64(hi - lo)
            for h in hashes[lo:hi]:
                whole = mixed(np.array([whole]))[0] + h
            out.append(np.array([whole] if hi > lo else [], np.uint64))
    return out


def least_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that is not empty, its least value under each of TOKENS random orders."""
    factors = np.random.default_rng(11).integers(1 << 31, size=(TOKENS, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), TOKENS), np.uint32)
    for k, (a, b) in enumerate(factors):
        order = values * a
        order ^= order >> np.uint32(15)
        out[:, k] = np.minimum.reduceat(order * b, starts)
    return out


def tree_paths(least: np.ndarray) -> np.ndarray:
    """Node names per document: for each tree, one for each depth in DEPTHS."""
    rng, out = np.random.default_rng(12), np.empty((len(least), TREES, len(DEPTHS)), np.uint64)
    for tree in range(TREES):
        node = np.full(len(least), tree + 1, np.uint64)
        for depth, token in enumerate(rng.permutation(TOKENS)[: DEPTHS[-1]].tolist(), 1):
            node = mixed(node + least[:, token].astype(np.uint64) * MIX)
            if depth in DEPTHS:
                out[:, tree, DEPTHS.index(depth)] = node
    return out.view(np.int64)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: size and hash of its shingle set, a sketch of its minwise tokens, and its tree paths."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column("text"), size)
            full = [i for i, s in enumerate(sets) if len(s)]
            tokens, paths, names = [None] * len(sets), [None] * len(sets), [None] * len(sets)
            if full:
                least = least_tokens([sets[i] for i in full])
                for i, row, own in zip(full, (least & 255).astype(np.uint8), tree_paths(least)):
                    tokens[i], paths[i], names[i] = row.tobytes(), own.ravel(), xxhash.xxh128_digest(sets[i].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()),
                 pa.array(tokens, pa.binary()), pa.array(paths, pa.list_(pa.int64()))], names=["id", "n_shingles", "name", "tokens", "paths"],
            )

    return docs.mapInArrow(build, "id long, n_shingles long, name binary, tokens binary, paths array<long>")


def leaves(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, id`` for every node that is small enough to be compared exhaustively, and for the large first nodes.

    A node that stays large at the last depth holds a dense group. Each of its documents gets a node of its own with
    the group's first document. That links much of the group; ``links_across`` compares all that it leaves apart.
    """
    levels = len(DEPTHS)
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("paths", t * levels + 1, levels))
    rows, found = distinct.select("id", F.explode(trees).alias("path")), []
    for level in range(levels):
        rows = rows.withColumn("node", F.get("path", level))
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
        rows = settle(rows.join(sizes, "node"), "leaves")
        found.append(rows.where(F.col("size") <= LEAF).select("node", "id"))
        if level == 0:
            large = rows.where(F.col("size") > LEAF).select("node", "id")
        rows = rows.where(F.col("size") > LEAF).select("id", "path", "first") if level == levels - 1 else rows.where(F.col("size") > LEAF).select("id", "path")
    pair = F.xxhash64(F.get("path", levels - 1), "id").alias("node")
    found += [rows.select(pair, "id"), rows.select(pair, F.col("first").alias("id"))]
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out, large


def likely_pairs(nodes: DataFrame, distinct: DataFrame, least: float) -> DataFrame:
    """Pairs of documents in one leaf whose sketches agree well enough: ``a, b, estimate`` with ``a < b``."""
    members = nodes.join(distinct.select("id", "tokens"), "id").groupBy("node").agg(F.collect_set(F.struct("id", "tokens")).alias("m"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("m")
            flat, ends = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            ids = flat.field("id").to_numpy()
            tokens = np.frombuffer(b"".join(flat.field("tokens").to_pylist()), np.uint8).reshape(len(ids), TOKENS)
            out = [[], [], []]
            for lo, hi in zip(ends[:-1].tolist(), ends[1:].tolist()):
                x, y = np.triu_indices(hi - lo, 1)
                alike = (tokens[lo + x] == tokens[lo + y]).mean(axis=1)
                near = np.flatnonzero(alike >= least)
                a, b = ids[lo + x[near]], ids[lo + y[near]]
                for column, values in zip(out, (np.minimum(a, b), np.maximum(a, b), alike[near])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if c else []) .cast(t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64()))], names=["a", "b", "estimate"])

    return members.select("m").mapInArrow(compare, "a long, b long, estimate double").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Pairs with ``100 * shared >= least * united`` on their full shingle sets."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("hashes").alias(f"set_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, two))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= least * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def shared_counts(ours: list[np.ndarray], theirs: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``ours`` shares with each of ``theirs``.

    Values that many sets hold are counted by products of 0/1 matrices, the others by listing who shares them.
    """
    rows = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (ours, theirs)]
    values, codes = np.unique(np.concatenate([*ours, *theirs]), return_inverse=True)
    codes = np.split(codes, [len(rows[0])])
    pairs = np.bincount(codes[0], minlength=len(values)) * np.bincount(codes[1], minlength=len(values))
    out = np.zeros((len(ours), len(theirs)))
    common = np.flatnonzero(pairs > WIDELY_SHARED)
    for lo in range(0, len(common), COLUMNS):
        column = np.full(len(values), -1)
        column[common[lo : lo + COLUMNS]] = np.arange(len(common[lo : lo + COLUMNS]))
        sides = []
        for row, code, n in zip(rows, codes, out.shape):
            held = column[code]
            side = np.zeros((n, COLUMNS), np.float32)
            side[row[held >= 0], held[held >= 0]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    seldom = (pairs > 0) & (pairs <= WIDELY_SHARED)
    (x, own), (y, other) = ((row[seldom[code]], code[seldom[code]]) for row, code in zip(rows, codes))
    order = np.argsort(other, kind="stable")
    y, other = y[order], other[order]
    first, last = np.searchsorted(other, own), np.searchsorted(other, own, "right")
    before = np.concatenate([[0], np.cumsum(last - first)])
    lo = 0
    while lo < len(x):
        hi = max(lo + 1, int(np.searchsorted(before, before[lo] + PAIRS, "right")) - 1)
        n = (last - first)[lo:hi]
        at = np.arange(n.sum()) + np.repeat(first[lo:hi] - (before[lo:hi] - before[lo]), n)
        out += np.bincount(np.repeat(x[lo:hi], n) * len(theirs) + y[at], minlength=out.size).reshape(out.shape)
        lo = hi
    return out


def links_across(large: DataFrame, groups: DataFrame, distinct: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Links ``a, b`` that join what is still apart within each large node.

    Every document outside a node's largest group is compared with all documents of the node, on full shingle sets.
    Each task compares one block of the former with one of the latter and returns only links that join something new.
    """
    rows = large.join(distinct.select("id", "n_shingles"), "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    rows = rows.select("node", "id", "n_shingles", F.coalesce("component", "id").alias("group"))
    parts = rows.groupBy("node", "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    order = F.struct("n", "group")
    nodes = parts.groupBy("node").agg(
        F.max_by("group", order).alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"),
        (F.sum("n") - F.max("n")).alias("n_apart"), (F.sum("shingles") - F.max_by("shingles", order)).alias("shingles_apart"),
    ).where("n_apart > 0")
    blocks = lambda n, shingles: F.ceil(F.greatest(F.col(n) / SIDE, F.col(shingles) / SIDE_SHINGLES)).cast("int")
    nodes = nodes.select("node", "main", blocks("n", "shingles").alias("all"), blocks("n_apart", "shingles_apart").alias("apart"))
    rows = rows.join(nodes, "node")
    each, own = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)), lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    seeking = rows.where("group != main").select("node", own("apart").alias("x"), each("all").alias("y"), "id", F.lit(True).alias("seeks"))
    sought = rows.select("node", each("apart").alias("x"), own("all").alias("y"), "id", F.lit(False).alias("seeks"))

    def compare(part: pa.Table) -> pa.Table:
        seeks, ids = part.column("seeks").to_numpy(), part.column("id").to_numpy()
        hashes = [np.frombuffer(v.as_buffer(), np.uint64) for v in part.column("hashes")]
        ours, theirs = np.flatnonzero(seeks), np.flatnonzero(~seeks)
        a, b = [], []
        if len(ours) and len(theirs):
            sizes = np.array([len(h) for h in hashes])
            shared = shared_counts([hashes[i] for i in ours], [hashes[i] for i in theirs])
            near = 100 * shared >= least * (sizes[ours][:, None] + sizes[theirs] - shared)
            joined = np.arange(len(theirs))
            for i in np.flatnonzero(near.any(axis=1)):
                found = np.flatnonzero(near[i])
                names, first = np.unique(joined[found], return_index=True)
                a += [ids[ours[i]]] * len(names)
                b += ids[theirs[found[first]]].tolist()
                if len(names) > 1:
                    joined[np.isin(joined, names)] = names[0]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return seeking.union(sought).join(sets, "id").groupBy("node", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, least: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: documents linked at a similarity of ``least`` percent or more.

    Words end at ASCII white space, and A-Z are lower-cased. A text of fewer than ``size`` words is one shingle;
    without words it has none and is linked with nothing, as is a row without an id. Equal sets are compared once.
    Rows that repeat an id are taken for one document. ``kept`` marks the smallest id of each component.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    built = settle(sketches(rows, size), "sketches")
    distinct = settle(
        built.where("name is not null and id is not null").groupBy("name").agg(
            F.min("id").alias("id"), F.any_value("n_shingles").alias("n_shingles"),
            F.any_value("tokens").alias("tokens"), F.any_value("paths").alias("paths"),
        ), "sketches",
    )
    small, large = leaves(distinct)
    likely = settle(likely_pairs(small, distinct, least / 100 - MARGIN), "pairs")
    members = likely.select(F.explode(F.array("a", "b")).alias("id")).union(large.select("id")).distinct()

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(part.column("text"), size)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], names=["id", "hashes"])

    sets = settle(rows.join(members, "id", "left_semi").mapInArrow(full_sets, "id long, hashes binary").dropDuplicates(["id"]), "sets")
    best = F.max_by("a", F.struct(F.least("estimate", F.lit(0.9)), -F.col("a")))  # one likely partner each links most of a group
    links = settle(confirmed(likely.groupBy("b").agg(best.alias("a")), sets, least), "links")
    groups = connected_components(links)
    group = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    apart = likely.join(group("a"), "a", "left").join(group("b"), "b", "left").where(
        F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    )
    copies = built.where("name is not null and id is not null").select("id", "name").join(
        distinct.select("name", F.col("id").alias("first")), "name"
    )
    across = links_across(large, groups, distinct, sets, least)
    groups = connected_components(links.union(confirmed(apart, sets, least)).union(across))
    found = copies.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("component")
    ).groupBy("id").agg(F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return built.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), size=2)
