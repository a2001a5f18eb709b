"""Approximate nearest neighbours through learned, balanced partitions.

A neighbour graph over a bounded sample is cut into equally large parts with
few edges between them (recursive spectral bisection). A small classifier then
learns which parts hold a vector's neighbours. It gives every vector its part,
and sends every query to the most probable parts, where candidates are ranked
by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgelens.llm.lineage import cut


class Router(NamedTuple):
    """Two-layer classifier from a vector to the probability of each part."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    out: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _softmax(_with_one(np.tanh(_with_one((x - self.centre) * self.scale) @ self.hidden)) @ self.out)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    k = min(k, len(x) - 1)
    norms, out = (x * x).sum(1), []
    for first in range(0, len(x), 512):
        d = norms[None] - 2 * x[first : first + 512] @ x.T
        d[np.arange(len(d)), np.arange(first, first + len(d))] = np.inf
        out.append(np.argpartition(d, k - 1, axis=1)[:, :k])
    return np.vstack(out)


def balanced_parts(graph: np.ndarray, levels: int, seed: int = 0) -> np.ndarray:
    """Halve the graph ``levels`` times along its smoothest non-constant vector, always at the median."""
    rng, part = np.random.default_rng(seed), np.zeros(len(graph), int)
    for _ in range(levels):
        split = np.zeros(len(graph), int)
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            if len(own) < 2:
                continue
            place = np.full(len(graph), -1)
            place[own] = np.arange(len(own))
            ends = place[graph[own]]
            a, b = np.nonzero(ends >= 0)[0], ends[ends >= 0]
            degree = 1.0 + np.bincount(a, minlength=len(own)) + np.bincount(b, minlength=len(own))
            v = rng.standard_normal(len(own))
            for _ in range(100):
                v -= (v * degree).sum() / degree.sum()
                v /= np.abs(v).max() + 1e-300
                near = v + np.bincount(a, v[b], len(own)) + np.bincount(b, v[a], len(own))
                v = 0.5 * (v + near / degree)
            split[own[np.argsort(v, kind="stable")[len(own) // 2 :]]] = 1
        part = 2 * part + split
    return part


def fit_router(x: np.ndarray, levels: int, k: int = 10, width: int = 64, steps: int = 600, seed: int = 0) -> Router:
    """Partition a sample of vectors and learn where each vector's neighbours lie."""
    x = np.asarray(x, float)
    parts = 1 << levels
    centre = x.mean(0) if len(x) else np.zeros(x.shape[1])
    scale = 1 / (np.sqrt(((x - centre) ** 2).mean()) + 1e-12) if len(x) else 1.0
    rng = np.random.default_rng(seed)
    weights = [
        rng.standard_normal((x.shape[1] + 1, width)) / np.sqrt(x.shape[1]),
        np.zeros((width + 1, parts)),
    ]
    if len(x) > parts:
        graph = neighbour_graph(x, k)
        part = balanced_parts(graph, levels, seed)
        target = np.eye(parts)[part]
        target = 0.5 * target + 0.5 * target[graph].mean(1)
        inputs = _with_one((x - centre) * scale)
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), 512)
            h = _with_one(np.tanh(inputs[rows] @ weights[0]))
            error = (_softmax(h @ weights[1]) - target[rows]) / len(rows)
            back = (error @ weights[1].T)[:, :-1] * (1 - h[:, :-1] ** 2)
            for w, g, (m, s) in zip(weights, (inputs[rows].T @ back, h.T @ error), moments, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Router(centre, scale, *weights)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, zero, or hold null or non-finite components."""
    e = F.col("embedding")
    finite = F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.select("vec_id", e.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & e.isNotNull() & finite & F.exists(e, lambda v: v != 0)
    )


def nearest_in(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> pd.DataFrame:
    """Exact ``k`` nearest ids for each query, each by its nearest row of ``x``.

    Ties go to the smaller id, and a query's own id is left out.
    """
    norms, found, last = (x * x).sum(1), [], len(x) - 1
    for first in range(0, len(q), 256):
        some = q[first : first + 256]
        rough = norms[None] - 2 * some @ x.T
        for i, (row, own) in enumerate(zip(rough, query_ids[first : first + 256], strict=True)):
            slack, keep = 1e-9 * (1 + norms.max() + (some[i] ** 2).sum()), min(k, last)
            while True:
                # One row more than wanted, for the query itself, and all that rounding could have misplaced.
                near = np.flatnonzero((row <= np.partition(row, keep)[keep] + slack) & (ids != own))
                if keep == last or len(np.unique(ids[near])) >= k:
                    break
                # Rows that share an id took the places of others.
                keep = min(2 * keep + 1, last)
            score = np.sqrt(((x[near] - some[i]) ** 2).sum(1))
            order = np.lexsort((ids[near], score))
            best = order[np.sort(np.unique(ids[near][order], return_index=True)[1])[:k]]
            found.append((np.full(len(best), own), ids[near][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    levels: int = 4,
    mass: float = 0.999,
    sample: int = 4096,
    block: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of the ``queries`` by Euclidean distance.

    Both tables have vec_id and embedding; ``queries`` may be rows of
    ``vectors``. The router is fitted on ``sample`` vectors with the smallest
    hash; every vector is indexed. A query visits its most probable parts until
    they hold ``mass`` of the probability. Parts are searched in blocks of
    about ``block`` vectors, so a part that holds most rows is many tasks' work.

    Vectors of another length than the sample's commonest take no part. Of rows
    that share a vec_id the nearest one counts. Returns query_id, rank, vec_id
    and score; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()["embedding"]
    sizes = picked.map(len)
    dim = int(sizes.mode()[0]) if len(sizes) else 1
    fitted = fit_router(np.stack(picked[sizes == dim]) if len(sizes) else np.zeros((0, dim)), levels, k)
    router = spark.sparkContext.broadcast(fitted)

    def routed(visit_all: bool):
        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    p = router.value.probabilities(np.stack(batch["embedding"]))
                    order = np.argsort(-p, axis=1, kind="stable")
                    ranked = np.take_along_axis(p, order, 1)
                    visits = ((np.cumsum(ranked, 1) - ranked) < mass).sum(1) if visit_all else np.ones(len(p), int)
                    yield batch.assign(parts=[o[:n] for o, n in zip(order, visits, strict=True)])

        return route

    schema = "vec_id long, embedding array<double>, parts array<int>"
    same = F.size("embedding") == dim
    index = cut(
        rows.where(same).mapInPandas(routed(False), schema).select("vec_id", "embedding", F.col("parts")[0].alias("part"))
    )
    visits = cut(
        asked.where(same)
        .mapInPandas(routed(True), schema)
        .select("vec_id", "embedding", F.explode("parts").alias("part"))
    )
    # One row per part on each side: how many blocks its vectors and its queries fill.
    spread = (
        index.groupBy("part")
        .agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("row_blocks"))
        .join(visits.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("query_blocks")), "part")
    )
    slot = F.xxhash64("vec_id", F.lit("block"))
    left = (
        index.join(F.broadcast(spread), "part")
        .withColumn("row_block", F.pmod(slot, "row_blocks").cast("int"))
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
        .select("part", "row_block", "query_block", "vec_id", "embedding")
    )
    right = (
        visits.join(F.broadcast(spread), "part")
        .withColumn("query_block", F.pmod(slot, "query_blocks").cast("int"))
        .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)))
        .select("part", "row_block", "query_block", "vec_id", "embedding")
    )

    def nearest(here: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if here.empty or wanted.empty:
            return nearest_in(np.zeros(0, int), np.zeros((0, 1)), np.zeros(0, int), np.zeros((0, 1)), k)
        ids, asking = here["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
        return nearest_in(ids, np.stack(here["embedding"]), asking, np.stack(wanted["embedding"]), k)

    keys = ["part", "row_block", "query_block"]
    found = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInPandas(nearest, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return search(vectors, vectors.where("vec_id % 100 = 0"))
