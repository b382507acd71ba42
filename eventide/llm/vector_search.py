"""Nearest vectors through learned partitions.

The neighbour graph of a sample is cut into partitions of about equal size that
keep neighbours together. A small classifier learns from it which partitions the
neighbours of a vector lie in. It files every vector under its likeliest
partition and sends each query to several, where cosines are computed exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import stage

BLOCK_ROWS = 4000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """The nearest ``neighbours`` of each unit vector, found block by block."""
    out = np.empty((len(vectors), neighbours), np.int64)
    for start in range(0, len(vectors), 512):
        near = vectors[start:start + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        out[start:start + 512] = np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours]
    return out


def balanced_cut(vectors: np.ndarray, graph: np.ndarray, parts: int, slack: float = 0.1,
                 sweeps: int = 12) -> np.ndarray:
    """A part for each vector, with few graph edges between parts.

    Halves along the main direction give equal parts; then vectors move to where
    most of their neighbours are, those that gain most first, as long as no part
    grows over the average by more than ``slack``.
    """
    part = np.zeros(len(vectors), np.int64)
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        groups.sort(key=len)
        own = groups.pop()
        middle = vectors[own] - vectors[own].mean(axis=0)
        order = own[np.argsort(middle @ np.linalg.eigh(middle.T @ middle)[1][:, -1], kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for i, own in enumerate(groups):
        part[own] = i
    most = int(np.ceil(len(vectors) / parts * (1 + slack)))
    size = np.bincount(part, minlength=parts)
    rows = np.arange(len(vectors))
    for _ in range(sweeps):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(rows, graph.shape[1]), part[graph].ravel()), 1)
        best = votes.argmax(axis=1)
        gain = votes[rows, best] - votes[rows, part]
        moved = 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if size[best[i]] < most:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A softmax classifier from vectors to partitions, and how many to probe."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        return np.argsort(-(unit(vectors) @ self.weights + self.bias), axis=1, kind="stable")


def fit_router(vectors: np.ndarray, parts: int = 16, neighbours: int = 10, recall: float = 0.95,
               steps: int = 300) -> Router:
    """Learns on all but a fifth of the sample; there it measures how many
    partitions hold the share ``recall`` of the true neighbours."""
    vectors = unit(np.asarray(vectors, float))
    parts = max(1, min(parts, len(vectors) // 50))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] if vectors.ndim == 2 else 1, 1)), np.zeros(1), 1)
    graph = neighbour_graph(vectors, neighbours)
    part = balanced_cut(vectors, graph, parts)
    goal = np.zeros((len(vectors), parts))
    np.add.at(goal, (np.repeat(np.arange(len(vectors)), neighbours), part[graph].ravel()), 1 / (neighbours + 2))
    goal[np.arange(len(vectors)), part] += 2 / (neighbours + 2)
    held = np.arange(len(vectors)) % 5 == 0
    x, y = vectors[~held], goal[~held]
    state = np.zeros((x.shape[1] + 1, parts))
    first, second = np.zeros_like(state), np.zeros_like(state)
    x = np.hstack([x, np.ones((len(x), 1))])
    for step in range(1, steps + 1):  # Adam on the cross entropy
        logits = x @ state
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = x.T @ (chance / chance.sum(axis=1, keepdims=True) - y) / len(x) + 1e-5 * state
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        state -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    router = Router(state[:-1], state[-1], parts)
    order = router.rank(vectors)
    filed = order[:, 0]
    place = np.argsort(order[held], axis=1)  # at which probe each partition comes
    needed = np.take_along_axis(place, filed[graph[held][:, :5]], axis=1).ravel()
    router.probes = int(np.searchsorted(np.cumsum(np.bincount(needed, minlength=parts)), recall * len(needed))) + 1
    return router


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` as doubles, without vectors that are null, empty,
    zero, or hold nulls, infinities or NaN."""
    values = F.col(vector).cast("array<double>")
    square = F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x)  # null and NaN spread
    return (vectors.select(F.col(key).alias("id"), values.alias("vector"), square.alias("square"))
            .where("id is not null and square > 0 and square < double('infinity')").drop("square"))


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            sample_rows: int = 8192, parts: int = 16) -> DataFrame:
    """The ``k`` nearest vectors found for each query, which is a row that
    ``is_query`` (over ``id``) holds for.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in
    double precision; equal scores go by the smaller id, and a query doesn't find
    rows of its own id. An id is found once, however many rows have it, with the
    best score among them. The router is fitted on at most ``sample_rows`` vectors;
    every vector is filed. Vectors must have one length; unusable ones take no
    part (see ``usable``). No vectors: an empty result.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, key, vector)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    router = fit_router(np.array([r.vector for r in sample]) if sample else np.zeros((0, 1)), parts)

    def file(batches):
        for batch in batches:
            flat = batch.column(1)
            order = (router.rank(flat.flatten().to_numpy().reshape(len(flat), -1))[:, :router.probes]
                     if len(flat) else np.zeros((0, 1), int))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order.tolist(), pa.list_(pa.int32()))],
                                             names=["id", "vector", "parts"])

    kind = rows.schema["id"].dataType.simpleString()
    filed = stage(spark, rows.mapInArrow(file, f"id {kind}, vector array<double>, parts array<int>"), "filed")
    # partitions are cut into blocks, so that none is more than one task can hold
    sizes = filed.groupBy(F.col("parts")[0].alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    queries = filed.where(is_query)
    asked = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.explode("parts").alias("part"))
    asks = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("turns"))
    plan = F.broadcast(sizes.join(asks, "part"))  # one row per partition
    share = lambda c, n: F.pmod(F.xxhash64(c), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = (filed.select("id", "vector", F.col("parts")[0].alias("part")).join(plan, "part")
              .withColumn("block", share("id", "blocks")).withColumn("turn", every("turns")))
    asked = asked.join(plan, "part").withColumn("turn", share("query_id", "turns")).withColumn("block", every("blocks"))

    def compare(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored) and len(asked):
            ids, have = stored["id"].to_numpy(), np.stack(stored["vector"])
            order = np.argsort(ids, kind="stable")
            ids, have = ids[order], have[order]
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))  # where each id begins
            norms = np.sqrt((have * have).sum(axis=1))
            scaled = have / norms[:, None]
            for query, vector in zip(asked["query_id"], asked["query"]):
                rough = scaled @ (vector / np.sqrt((vector * vector).sum()))
                rough[ids == query] = -np.inf
                tops = rough if len(first) == len(ids) else np.maximum.reduceat(rough, first)
                edge = np.partition(tops, -k)[-k] if len(tops) > k else -2.0
                # near ties are scored again, in a way that equal vectors get equal scores
                near = np.flatnonzero(rough >= max(edge - 1e-9, -2.0))
                score = (have[near] * vector).sum(axis=1) / (norms[near] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((ids[near], -score))
                if len(first) < len(ids):
                    best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])]
                best = best[:k]
                out += [(query, ids[near[i]], float(score[i])) for i in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    cells = ["part", "block", "turn"]
    found = (stored.select("id", "vector", *cells).groupBy(*cells)
             .cogroup(asked.select("query_id", "query", *(F.col(c).alias(c) for c in cells)).groupBy(*cells))
             .applyInPandas(compare, f"query_id {kind}, vec_id {kind}, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
