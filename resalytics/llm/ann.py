"""Nearest neighbours by inner product from navigable small-world graphs, one per shard.

The vectors are dealt into shards of bounded size by a hash of their id. Each
shard becomes a hierarchical small-world graph (Malkov and Yashunin, 2016),
stored as one row of flat arrays: the vectors, their ids and, per layer, a
matrix of neighbour positions. The index is a table like any other, written
once and searched often. A search walks every shard's graph with the queries in
blocks and merges the shards' best by score.

Inner products become distances by one more component that brings all vectors
of a shard to the same length, so the graph works for vectors of any length.
Equal vectors share a node, which keeps their ids; without that, thousands of
copies would link only to each other. Inserts and searches run in batches, so
each step is a few array operations for many vectors at once.

Defined results: vectors that are NULL, all zero, or hold NULL or non-finite
components take no part on either side; shorter vectors count as filled up with
zeros; a query is never its own neighbour; with fewer candidates than asked
for, all of them are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resalytics.llm.embedding_dedup import stack, usable
from resalytics.session import materialize

SHARD_ROWS = 8192
LINKS = 16
BUILD_BEAM = 96
SEARCH_BEAM = 128
INSERT_BATCH = 256
QUERY_BLOCK = 1024
#: Beam entries expanded per step of a batched walk.
STRIDE = 4

INDEX = "shard int, nodes int, width int, vectors binary, ids array<array<long>>, layers array<binary>, degrees array<int>"


def _walk(vectors, neighbours, targets, starts, beam):
    """Best-first search of one layer for many targets at once.

    `neighbours` is the layer's matrix of positions, -1 where there is none.
    Returns positions and squared distances, nearest first, padded with -1.
    """
    n, rows = len(targets), np.arange(len(targets))[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True  # position -1
    found = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    found[:, : starts.shape[1]] = starts
    far[:, : starts.shape[1]] = _distances(vectors, targets, starts)
    seen[rows, starts] = True
    expanded = found < 0
    active = np.arange(n)
    while len(active):
        waiting = np.where(expanded[active], np.inf, far[active])
        stride = min(STRIDE, beam)
        chosen = np.argpartition(waiting, stride - 1, axis=1)[:, :stride]
        worth = np.take_along_axis(waiting, chosen, 1) < np.inf
        some = worth.any(1)
        active, chosen, worth = active[some], chosen[some], worth[some]
        if not len(active):
            break
        expanded[active[:, None], chosen] = True
        at = np.where(worth, found[active[:, None], chosen], -1)
        new = np.where(at[:, :, None] >= 0, neighbours[at], -1).reshape(len(active), -1)
        new.sort(1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        width = max(1, int((new >= 0).sum(1).max()))
        new = -np.partition(-new, width - 1, axis=1)[:, :width] if width < new.shape[1] else new
        distance = _distances(vectors, targets[active], new)
        pool = np.concatenate([found[active], new], 1)
        pool_far = np.concatenate([far[active], distance], 1)
        pool_done = np.concatenate([expanded[active], new < 0], 1)
        best = np.argpartition(pool_far, beam - 1, axis=1)[:, :beam]
        found[active] = np.take_along_axis(pool, best, 1)
        far[active] = np.take_along_axis(pool_far, best, 1)
        expanded[active] = np.take_along_axis(pool_done, best, 1)
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)


def _distances(vectors, targets, positions):
    """Squared distances of each target to its row of positions; infinite at -1."""
    gap = vectors[positions]
    gap -= targets[:, None]
    return np.where(positions >= 0, np.einsum("ijk,ijk->ij", gap, gap), np.inf).astype(np.float32)


def _spread(vectors, candidates, distance, links):
    """For each row, up to `links` of its candidates (nearest first) in different directions.

    A candidate nearer to one already chosen than to the row's own vector adds
    no direction and is passed over; free places go to the nearest passed over.
    """
    n, width = candidates.shape
    among = vectors[candidates]
    squares = np.einsum("ijk,ijk->ij", among, among)
    between = squares[:, :, None] + squares[:, None, :] - 2 * (among @ among.transpose(0, 2, 1))
    chosen = np.zeros((n, width), bool)
    for k in range(width):
        covered = ((between[:, k] < distance[:, k, None]) & chosen).any(1)
        chosen[:, k] = ~covered & (candidates[:, k] >= 0) & (chosen.sum(1) < links)
    rank = np.where(candidates < 0, 3 * width, np.where(chosen, 0, width) + np.arange(width))
    order = np.argsort(rank, axis=1, kind="stable")[:, :links]
    picked = np.take_along_axis(candidates, order, 1)
    return np.pad(picked, ((0, 0), (0, links - picked.shape[1])), constant_values=-1)


def _link_back(vectors, neighbours, sources, picked):
    """Add the reverse of the new links, keeping each node's spread-out nearest where it has too many."""
    target, source = picked.ravel(), np.repeat(sources, picked.shape[1])
    target, source = target[target >= 0], source[target >= 0]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    degree = neighbours.shape[1]
    extra = np.full((len(nodes), counts.max(initial=0)), -1)
    extra[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
    together = np.concatenate([neighbours[nodes], extra], 1)
    distance = _distances(vectors, vectors[nodes], together)
    order = np.argsort(distance, axis=1, kind="stable")
    together, distance = np.take_along_axis(together, order, 1), np.take_along_axis(distance, order, 1)
    full = (together >= 0).sum(1) > degree
    neighbours[nodes[~full]] = together[~full, :degree]
    for some in np.array_split(np.flatnonzero(full), -(-full.sum() // INSERT_BATCH) or 1):
        if len(some):
            neighbours[nodes[some]] = _spread(vectors, together[some], distance[some], degree)


def build_graph(vectors: np.ndarray, links: int = LINKS, beam: int = BUILD_BEAM) -> list[np.ndarray]:
    """Neighbour matrices of the layers over `vectors`, the full bottom layer first.

    The vectors come in random order, so a layer holds the first ones of them:
    each layer above has one node in `links` of the layer below.
    """
    n = len(vectors)
    sizes = [n]
    while sizes[-1] > 4 * links:
        sizes.append(sizes[-1] // links)
    layers = [np.full((size, 2 * links if depth == 0 else links), -1) for depth, size in enumerate(sizes)]
    start = 1
    while start < n:
        batch = np.arange(start, min(n, start + min(start, INSERT_BATCH)))
        entry = np.zeros((len(batch), 1), int)
        for layer in reversed(layers):
            inside = batch < len(layer)
            known = min(start, len(layer))
            found, distance = _walk(vectors[:known], layer[:known], vectors[batch], entry, beam if inside.any() else 1)
            entry = found[:, :1]
            if not inside.any():
                continue
            # Members of the batch do not find each other in the graph yet.
            own = batch[inside]
            peers = np.where(own[None, :] < own[:, None], own[None, :], -1)
            together = np.concatenate([found[inside], peers], 1)
            distance = np.concatenate([distance[inside], _distances(vectors, vectors[own], peers)], 1)
            order = np.argsort(distance, axis=1, kind="stable")[:, :beam]
            together, distance = np.take_along_axis(together, order, 1), np.take_along_axis(distance, order, 1)
            picked = _spread(vectors, together, distance, links)
            layer[own, :links] = picked
            _link_back(vectors, layer, own, picked)
        start = int(batch[-1]) + 1
    return layers


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], targets: np.ndarray, beam: int) -> np.ndarray:
    """Positions of up to `beam` vectors near each target, -1 where there are fewer."""
    entry = np.zeros((len(targets), 1), int)
    for layer in reversed(layers[1:]):
        entry = _walk(vectors[: len(layer)], layer, targets, entry, 1)[0]
    return _walk(vectors, layers[0], targets, entry, beam)[0]


def _level(rows: np.ndarray) -> np.ndarray:
    """One more component that gives all rows the length of the longest."""
    squares = np.einsum("ij,ij->i", rows, rows)
    return np.column_stack([rows, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))]).astype(np.float32)


def build_index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row of flat arrays per shard of `vectors` (`vec_id`, `embedding`), written once.

    A node keeps the `k` + 1 smallest ids of its equal vectors: no search for
    `k` neighbours can return more of them, its own query left out.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    distinct = materialize(
        rows.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part"))
        .agg(F.min("vec_id").alias("least"), F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids"))
        .groupBy("embedding")
        .agg(F.min("least").alias("node"), F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"))
    )
    shards = -(-distinct.count() // shard_rows) or 1

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node").sample(frac=1, random_state=0)
        rows = stack(shard["embedding"])
        layers = build_graph(_level(rows))
        return pd.DataFrame(
            {
                "shard": [shard["shard"].iloc[0]],
                "nodes": [len(rows)],
                "width": [rows.shape[1]],
                "vectors": [rows.tobytes()],
                "ids": [[list(map(int, ids)) for ids in shard["ids"]]],
                "layers": [[layer.astype(np.int32).tobytes() for layer in layers]],
                "degrees": [[layer.shape[1] for layer in layers]],
            }
        )

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    return materialize(dealt.groupBy("shard").applyInPandas(build, INDEX))


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = SEARCH_BEAM) -> DataFrame:
    """The `k` indexed vectors of largest inner product with each of `queries` (`vec_id`, `embedding`).

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, computed in
    double precision on the original vectors; equal scores go to the smaller id.
    """
    asked = queries.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    # Every block of queries visits every shard: both sides are bounded packages.
    packed = (
        asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        .groupBy("block")
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
        .select("block", F.col("asked.vec_id").alias("asked_ids"), F.col("asked.embedding").alias("asked_vectors"))
    )
    shards = [row["shard"] for row in index.select("shard").collect()]
    visits = packed.withColumn("shard", F.explode(F.array(*map(F.lit, shards)).cast("array<int>"))).join(index, "shard")

    def search(visit: pd.DataFrame) -> pd.DataFrame:
        row = visit.iloc[0]
        rows = np.frombuffer(row["vectors"]).reshape(row["nodes"], row["width"])
        layers = [np.frombuffer(b, np.int32).reshape(-1, d).astype(int) for b, d in zip(row["layers"], row["degrees"])]
        asked = stack(pd.Series(list(row["asked_vectors"])))[:, : rows.shape[1]]
        asked = np.pad(asked, ((0, 0), (0, rows.shape[1] - asked.shape[1])))
        # A query has no extra component, and its length does not matter to the order.
        level = _level(rows)
        longest = np.sqrt(np.einsum("ij,ij->i", level, level).max())
        lengths = np.linalg.norm(asked, axis=1, keepdims=True)
        targets = np.pad(asked / lengths * longest, ((0, 0), (0, 1))).astype(np.float32)
        found = search_graph(level, layers, targets, max(beam, k + 1))
        results = []
        for query, vector, near in zip(row["asked_ids"], asked, found):
            near = near[near >= 0]
            scores = np.einsum("ij,j->i", rows[near], vector)
            best = [
                (-score, vec_id)
                for position, score in zip(near, scores.tolist())
                for vec_id in row["ids"][position]
                if vec_id != query
            ]
            results += [(query, vec_id, -score) for score, vec_id in sorted(best)[:k]]
        return pd.DataFrame(results, columns=["query_id", "vec_id", "score"])

    candidates = visits.groupBy("block", "shard").applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
