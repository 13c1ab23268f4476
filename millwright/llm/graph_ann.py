"""Approximate nearest neighbours by inner product, on robustly pruned graphs.

Vectors are dealt into shards by a hash of their id. Within a shard each distinct
vector is a node with directed edges to near but diverse nodes: greedy searches propose
neighbours, and a candidate is dropped when a neighbour already kept is much nearer to
it than the node itself. A beam search walks each shard's graph for every query, and the
shards' answers are merged by exact score.

Inner products become distances by one more dimension that gives all vectors the length
of the longest; queries have 0 there.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.common import stored

#: How much nearer to a kept neighbour a candidate may be before it is dropped.
RELAXATION = 1.2
#: Nodes that search at the same time while a graph is built.
BATCH = 512
#: Distances between candidates held at once while pruning.
PAIRS_AT_ONCE = 1 << 22


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes met for each query, nearest first, and their squared distances.

    Every step opens the nearest node not opened yet of each query, until all nodes
    in its beam are open. Missing places hold -1 and infinity.
    """
    n = len(queries)
    lengths = (points**2).sum(axis=1)
    rows = np.arange(n)
    beam = np.full((n, width), -1)
    far = np.full((n, width), np.inf, np.float32)
    opened = np.ones((n, width), bool)
    begin = slice(0, len(starts))
    beam[:, begin], opened[:, begin] = starts, False
    far[:, begin] = lengths[starts] - 2 * queries @ points[starts].T
    met = np.zeros((n, len(points)), bool)
    met[:, starts] = True
    live = rows
    while len(live):
        nearest = np.where(opened[live], np.inf, far[live]).argmin(axis=1)
        opened[live, nearest] = True
        found = edges[beam[live, nearest]]
        new = (found >= 0) & ~met[live[:, None], found]
        r, c = np.nonzero(new)
        met[live[r], found[r, c]] = True
        distance = np.full(found.shape, np.inf, np.float32)
        near = points[found]
        distance[new] = (lengths[found] - 2 * np.einsum("ijk,ik->ij", near, queries[live]))[new]
        all_far = np.concatenate([far[live], distance], axis=1)
        order = np.argpartition(all_far, width - 1, axis=1)[:, :width]
        order = np.take_along_axis(order, np.take_along_axis(all_far, order, 1).argsort(axis=1), 1)
        far[live] = np.take_along_axis(all_far, order, 1)
        beam[live] = np.take_along_axis(np.concatenate([beam[live], np.where(new, found, -1)], axis=1), order, 1)
        opened[live] = np.take_along_axis(np.concatenate([opened[live], ~new], axis=1), order, 1) | np.isinf(far[live])
        live = live[~opened[live].all(axis=1)]
    beam[np.isinf(far)] = -1
    return beam, far + (queries**2).sum(axis=1)[:, None]


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each node from its candidates (-1: none)."""
    kept = np.full((len(nodes), degree), -1)
    at_once = max(1, PAIRS_AT_ONCE // candidates.shape[1] ** 2)
    for begin in range(0, len(nodes), at_once):
        some, choice = nodes[begin : begin + at_once], candidates[begin : begin + at_once]
        near = points[choice]
        # All points have the same length, so inner products order them like distances.
        length = float((points[0] ** 2).sum())
        between = 2 * (length - near @ near.transpose(0, 2, 1))
        own = 2 * (length - np.einsum("ijk,ik->ij", near, points[some]))
        own[(choice < 0) | (choice == some[:, None])] = np.inf
        rows = np.arange(len(some))
        for place in range(degree):
            best = own.argmin(axis=1)
            alive = np.isfinite(own[rows, best])
            if not alive.any():
                break
            kept[begin : begin + at_once][alive, place] = choice[rows, best][alive]
            own[RELAXATION**2 * between[rows, best] <= own] = np.inf
            own[choice == choice[rows, best][:, None]] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Edges of every node (-1: none) and the nodes where searches start.

    Several starts, drawn at random, keep a dense group of near copies from
    holding a search.
    """
    n = len(points)
    random = np.random.default_rng(seed)
    edges = random.integers(0, n, (n, degree)) if n > 1 else np.full((n, degree), -1)
    starts = random.permutation(n)[: width // 2]
    # The second pass searches a graph that the first has already made navigable.
    for nodes in np.array_split(np.concatenate([random.permutation(n) for _ in range(2)]), -(-2 * n // BATCH)):
        proposed, _ = beam_search(points, edges, points[nodes], starts, width)
        edges[nodes] = prune(points, nodes, np.concatenate([proposed, edges[nodes]], axis=1), degree)
        # Each new edge is offered in the other direction too.
        source, target = np.repeat(nodes, degree), edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = target.argsort(kind="stable")
        targets, begins, counts = np.unique(target[order], return_index=True, return_counts=True)
        place = np.arange(len(order)) - np.repeat(begins, counts)
        offered = np.full((len(targets), counts.max(initial=1)), -1)
        offered[np.repeat(np.arange(len(targets)), counts), place] = source[order]
        edges[targets] = prune(points, targets, np.concatenate([edges[targets], offered], axis=1), degree)
    return edges, starts


def build_shard(rows: pd.DataFrame, longest: float, degree: int, width: int) -> dict:
    """A shard's graph over its distinct vectors, as arrays.

    ``ids`` are in order of vector, then id; ``first`` is where each node's begin.
    """
    ids, vectors = rows.id.to_numpy(), np.stack(rows.v)
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)]))
    nodes = vectors[first]
    edges, starts = build_graph(lifted(nodes, longest), degree, width)
    return {"ids": ids, "first": first, "nodes": nodes, "edges": edges, "starts": starts}


def lifted(nodes: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more dimension that gives all of them the same length."""
    return np.column_stack([nodes, np.sqrt(np.maximum(longest**2 - (nodes**2).sum(axis=1), 0))]).astype(np.float32)


def search_shard(shard: dict, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int, width: int) -> pd.DataFrame:
    """The ``k`` best vectors of a shard for each query: query_id, vec_id, score.

    Of equal vectors the k + 1 smallest ids are enough: no more can be among the k
    nearest of a query that may be one of them.
    """
    ids, first, nodes = shard["ids"], shard["first"], shard["nodes"]
    copies = np.diff(np.append(first, len(ids)))
    points, parts = lifted(nodes, longest), []
    for some in np.array_split(np.arange(len(queries)), -(-len(queries) // BATCH)):
        asked = np.column_stack([queries[some], np.zeros(len(some))]).astype(np.float32)
        found, _ = beam_search(points, shard["edges"], asked, shard["starts"], width)
        r, c = np.nonzero(found >= 0)
        node = found[r, c]
        # Row by row, so that equal vectors get equal scores.
        score = (nodes[node] * queries[some][r]).sum(axis=1)
        taken = np.minimum(copies[node], k + 1)
        each = np.repeat(np.arange(len(node)), taken)
        place = np.arange(len(each)) - np.repeat(np.cumsum(taken) - taken, taken)
        rows = pd.DataFrame({"query_id": query_ids[some][r][each], "vec_id": ids[first[node][each] + place], "score": score[each]})
        rows = rows[rows.query_id != rows.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        parts.append(rows.groupby("query_id").head(k))
    return pd.concat(parts)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    shard_rows: int = 8_000,
    query_rows: int = 8_000,
    degree: int = 32,
    width: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``is_query`` holds.

    Every row but the query's own is a candidate. Returns query_id, rank (from 1),
    vec_id and score, in double precision on the vectors as given; ties go to the
    smaller id. Vectors that are null, zero or empty, or hold null or non-finite
    components, take no part, nor do rows without an id or with another number of
    components than most. Rows that repeat an id are candidates each.

    A task holds one shard of about ``shard_rows`` vectors and one block of about
    ``query_rows`` queries. A wider beam (``width``) finds more and takes longer.
    """
    usable = "size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(v, x -> x != 0)"
    columns = {"id": vectors[id_column].cast("long"), "v": vectors[vector_column].cast("array<double>"), "query": F.coalesce(is_query, F.lit(False))}
    rows = stored(vectors.select(*(c.alias(n) for n, c in columns.items())).where("id IS NOT NULL").where(usable), "vectors")
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == size["size"])
    length = F.expr("sqrt(aggregate(v, 0D, (s, x) -> s + x * x))")
    longest, asked = rows.agg(F.max(length), F.count_if("query")).first()
    shards, blocks = -(-size["count"] // shard_rows), max(1, -(-asked // query_rows))
    parts = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def build(keys: tuple, own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [keys[0]], "graph": [pickle.dumps(build_shard(own, longest, degree, width))]})

    def search(keys: tuple, graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        shard = pickle.loads(graph.graph[0])
        return search_shard(shard, queries.id.to_numpy(), np.stack(queries.v), longest, k, width)

    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    placed = rows.select("id", "v", deal(shards, 0).alias("shard"))
    graphs = stored(placed.groupBy("shard").applyInPandas(build, "shard int, graph binary"), "graphs")
    queries = rows.where("query").select("id", "v", deal(blocks, 1).alias("block"), parts(shards).alias("shard"))
    pairs = graphs.select("shard", "graph", parts(blocks).alias("block")).groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
