"""Nearest vectors by inner product, with vantage-point trees.

One added coordinate makes all vectors equally long, which turns the largest inner product
into the smallest Euclidean distance. Vectors are dealt into shards; each shard's tree is
searched by whole blocks of queries at once. A subtree is skipped when ``stretch`` times the
least distance that the triangle inequality allows in it exceeds the distance of the query's
k-th best so far; ``stretch`` 1 makes the search exact.

Equal vectors are one tree entry that keeps its smallest ids, which is all that a top-k result
can hold of them. Scores are recomputed from the original vectors in double precision.

Defined results: vectors that are NULL, empty, zero, or hold a NULL or non-finite component take no part;
vectors of different lengths never meet; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.tables import stored

SHARD_ROWS = 20_000
BLOCK_ROWS = 5_000
LEAF = 256


@dataclass
class Node:
    """A vantage point with the median distance that parts its subtrees, or a leaf's rows."""

    rows: np.ndarray
    centre: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build(points: np.ndarray, rows: np.ndarray, random: np.random.Generator) -> Node:
    if len(rows) <= LEAF:
        return Node(rows)
    centre = points[random.choice(rows)]
    distance = np.linalg.norm(points[rows] - centre, axis=1)
    order = np.argsort(distance, kind="stable")
    half = len(rows) // 2
    return Node(rows, centre, float(distance[order[half]]), build(points, rows[order[:half]], random), build(points, rows[order[half:]], random))


class Search:
    """Keeps each query's k best rows while whole groups of queries walk down a tree."""

    def __init__(self, points: np.ndarray, queries: np.ndarray, k: int, stretch: float):
        self.points, self.queries, self.stretch = points, queries, stretch
        self.distance = np.full((len(queries), k), np.inf)
        self.row = np.full((len(queries), k), -1, np.int64)

    def visit(self, node: Node, who: np.ndarray) -> None:
        """Search below ``node`` for the queries ``who``."""
        if not len(who):
            return
        if node.centre is None:
            self._compare(node.rows, who)
            return
        away = np.linalg.norm(self.queries[who] - node.centre, axis=1)
        near = away < node.radius
        self.visit(node.inner, who[near])
        self.visit(node.outer, who[~near])
        least = np.abs(away - node.radius) * self.stretch
        open_ = least <= self.distance[who].max(axis=1)
        self.visit(node.outer, who[near & open_])
        self.visit(node.inner, who[~near & open_])

    def _compare(self, rows: np.ndarray, who: np.ndarray) -> None:
        points, queries = self.points[rows], self.queries[who]
        square = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * queries @ points.T
        distance = np.concatenate([self.distance[who], np.sqrt(np.maximum(square, 0))], axis=1)
        row = np.concatenate([self.row[who], np.tile(rows, (len(who), 1))], axis=1)
        best = np.argpartition(distance, self.distance.shape[1] - 1, axis=1)[:, : self.distance.shape[1]]
        self.distance[who] = np.take_along_axis(distance, best, axis=1)
        self.row[who] = np.take_along_axis(row, best, axis=1)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, stretch: float) -> pd.DataFrame:
    """The k best rows of one shard for each query other than the query itself."""
    order = np.lexsort((ids, *vectors.T[::-1]))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)]))
    last = np.append(first[1:], len(ids))
    points = vectors[first]
    square = (points**2).sum(axis=1)
    lifted = np.column_stack([points, np.sqrt(np.maximum(square.max() - square, 0))])
    flat = np.column_stack([queries, np.zeros(len(queries))])
    # The query's length changes no order; the points' own scale keeps the bounds tight.
    flat *= (np.sqrt(square.max()) / np.linalg.norm(queries, axis=1))[:, None]
    search = Search(lifted, flat, min(k + 1, len(points)), stretch)
    search.visit(build(lifted, np.arange(len(points)), np.random.default_rng(0)), np.arange(len(queries)))
    found = []
    for own, query, rows in zip(query_ids, queries, search.row):
        rows = rows[rows >= 0]
        members = [ids[first[r] : min(last[r], first[r] + k + 1)] for r in rows]
        scores = np.repeat((points[rows] * query).sum(axis=1), [len(m) for m in members])
        members = np.concatenate(members)
        keep = members != own
        members, scores = members[keep], scores[keep]
        best = np.lexsort((members, -scores))[:k]
        found.append((np.full(len(best), own), members[best], scores[best]))
    columns = [np.concatenate(column) for column in zip(*found)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``(vec_id, vector, size)`` in double precision, without the vectors that take no part."""
    values = F.col(embedding).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return vectors.select(F.col(vec_id).alias("vec_id"), values.alias("vector"), F.size(embedding).alias("size")).filter(sound)


def nearest(
    vectors: DataFrame, is_query: str, k: int = 20, stretch: float = 1.0, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that fulfils ``is_query``, its k nearest among all others."""
    rows = stored(usable(vectors, vec_id, embedding), "vectors")
    n = rows.count()
    shards, blocks = 1 + n // SHARD_ROWS, 1 + rows.filter(is_query).count() // BLOCK_ROWS
    entries = F.struct("vec_id", "vector")

    def dealt(part: DataFrame, number: int, name: str) -> DataFrame:
        slot = F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(f"{name}_no")
        packed = part.groupBy("size", slot).agg(F.collect_list(entries).alias("e"))
        return packed.select("size", f"{name}_no", F.col("e.vec_id").alias(f"{name}_ids"), F.flatten("e.vector").alias(name))

    # Shards and blocks have bounded sizes; each pair of them is one unit of work.
    pairs = dealt(rows.filter(is_query), blocks, "queries").withColumn("shard_no", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    pairs = pairs.repartition("size", "queries_no", "shard_no").join(
        dealt(rows, shards, "shard").withColumn("shard_no", F.col("shard_no").cast("int")), ["size", "shard_no"]
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, points, query_ids, queries in zip(*(batch[name] for name in names)):
                points, queries = points.reshape(len(ids), -1), queries.reshape(len(query_ids), -1)
                yield search_shard(ids, points, query_ids, queries, k, stretch)

    names = ["shard_ids", "shard", "queries_ids", "queries"]
    found = pairs.select(*names).mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
