"""Exact search for the vectors with the largest inner products.

Candidates are dealt into shards, each a KD-tree: median splits of the widest
dimension, with a tight bounding box around every node.  A query visits the
nodes of a shard in the order of the largest inner product that their boxes
allow, and stops at boxes below the k-th best score so far.  That score is passed
on: every query first searches one shard, and takes its k-th score to the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtriage.sources.store import new_output_path
from regtriage.workers import ship_package

SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF_ROWS = 256
_LOWEST = np.iinfo(np.int64).min


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing components count as 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


class KdTree:
    """Nodes in arrays: bounding box, rows, smallest id, and children (0 for a leaf)."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.arange(len(ids))
        self.low, self.high, self.rows, self.children, self.least = [], [], [], [], []

        def build(start: int, stop: int) -> int:
            own = points[order[start:stop]]
            low, high = own.min(axis=0), own.max(axis=0)
            node = len(self.rows)
            self.low.append(low)
            self.high.append(high)
            self.rows.append((start, stop))
            self.least.append(ids[order[start:stop]].min())
            self.children.append((0, 0))
            if stop - start > LEAF_ROWS and (high > low).any():
                middle = (stop - start) // 2
                widest = np.argmax(high.astype(float) - low)
                order[start:stop] = order[start:stop][np.argpartition(own[:, widest], middle)]
                self.children[node] = (build(start, start + middle), build(start + middle, stop))
            return node

        build(0, len(order))
        self.ids, self.points = ids[order], points[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def search(self, own_id: int, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but ``own_id``; ones below ``floor`` may be missing."""
        bounds = np.maximum(query * self.low, query * self.high).sum(axis=1)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        queue = [(-int(bounds[0]), 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            least = floor if len(ids) < k else max(floor, int(scores[-1]))
            if -bound < least:
                break
            if len(ids) == k and -bound == scores[-1] and self.least[node] > ids[-1]:
                continue
            if self.children[node][0]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-int(bounds[child]), child))
                continue
            start, stop = self.rows[node]
            found = self.points[start:stop] @ query
            keep = (found >= least) & (self.ids[start:stop] != own_id)
            ids = np.concatenate([ids, self.ids[start:stop][keep]])
            scores = np.concatenate([scores, found[keep]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def _searcher(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(queries):
            width = max(map(len, [*candidates["vector"], *queries["query"]]))
            # Rows that repeat a vec_id are in the same shard, and the one with the smallest vector counts.
            candidates = candidates.sort_values("vector", key=lambda v: v.map(tuple)) if candidates["vec_id"].duplicated().any() else candidates
            candidates = candidates.drop_duplicates("vec_id")
            tree = KdTree(candidates["vec_id"].to_numpy(), matrix(candidates["vector"], width))
            for query_id, floor, query in zip(queries["query_id"], queries["floor"], matrix(queries["query"], width)):
                ids, scores = tree.search(query_id, query, k, floor)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def scaled_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector): each component times ``scale``, rounded down.

    Rows whose vector is null or holds a null, infinite or not-a-number component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k rows with the largest inner products.

    Both tables have the columns vec_id and vector (integers).  A row is no match
    for the query with its own id.  Equal scores go by the smaller vec_id; a query
    with fewer than k candidates gets all.  Of rows that repeat a vec_id only the one
    with the smallest vector counts.  Shorter vectors count as padded with 0.
    Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards = 1 + vectors.count() // SHARD_ROWS
    blocks = 1 + queries.count() // QUERY_ROWS
    shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), block.alias("block"))
    every_block, every_shard = (F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>") for n in (blocks, shards))

    def searched(tasks: DataFrame, chosen: Callable[[Column, Column], Column]) -> DataFrame:
        """Search queries (with the shard to search and the score to reach) in the chosen pairs of shard and block."""
        candidates = vectors.select("vec_id", "vector", shard.alias("shard")).withColumn(
            "block", F.explode(F.filter(every_block, lambda b: chosen(F.col("shard"), b)))
        )
        return (
            candidates.groupBy("shard", "block").cogroup(tasks.groupBy("shard", "block"))
            .applyInPandas(_searcher(k), "query_id long, vec_id long, score long")
        )

    # Block b first searches shard b modulo the number of shards.
    path = new_output_path(spark, "first-shard")
    first = asked.withColumn("shard", F.col("block") % shards).withColumn("floor", F.lit(_LOWEST))
    searched(first, lambda s, b: b % shards == s).write.parquet(path)
    found = spark.read.parquet(path)
    if shards > 1:
        reached = found.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
        others = F.filter(every_shard, lambda s: F.col("block") % shards != s)
        tasks = asked.join(reached, "query_id", "left").select(
            "query_id", "query", "block", F.explode(others).alias("shard"),
            F.when(F.col("n") == k, F.col("least")).otherwise(F.lit(_LOWEST)).alias("floor"),
        )
        found = found.unionByName(searched(tasks, lambda s, b: b % shards != s))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
