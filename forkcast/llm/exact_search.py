"""Exact top-k inner-product search by columnar branch-and-bound.

Candidates lie dimension by dimension. Scores are accumulated one block of
dimensions at a time; after each block, what the remaining dimensions can still
add is bounded by the product of the remaining lengths, and the candidates that
can't reach a query's k-th best score any more are dropped from the work.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.llm.vectors import is_complete, matrix

_DIMENSIONS = 16
_CANDIDATES = 8192
_QUERIES = 512


def _tails(columns: np.ndarray) -> np.ndarray:
    """Length of each vector's part from each dimension block on."""
    squares = np.add.reduceat(columns ** 2, np.arange(0, len(columns), _DIMENSIONS), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def _survivors(queries: np.ndarray, candidates: np.ndarray, floor: np.ndarray) -> tuple:
    """(query, candidate, score) of all pairs whose score reaches the query's
    floor, and others that no bound excluded. Both matrices have a row per
    dimension."""
    query_tail, tail = _tails(queries), _tails(candidates)
    n = len(candidates)
    score = np.zeros((queries.shape[1], candidates.shape[1]))
    q = c = None
    for block, begin in enumerate(range(0, n, _DIMENSIONS)):
        dims = slice(begin, begin + _DIMENSIONS)
        if q is None:
            score += queries[dims].T @ candidates[dims]
        else:
            score = score + np.einsum("ij,ij->j", queries[dims][:, q], candidates[dims][:, c])
        if begin + _DIMENSIONS >= n:
            break
        if q is None:
            # 1 covers rounding in the bound; scores themselves are whole numbers.
            alive = score + np.outer(query_tail[block + 1], tail[block + 1]) + 1 >= floor[:, None]
            if alive.mean() < 0.1:
                q, c = np.nonzero(alive)
                score = score[q, c]
        else:
            alive = score + query_tail[block + 1][q] * tail[block + 1][c] + 1 >= floor[q]
            q, c, score = q[alive], c[alive], score[alive]
    if q is None:
        q, c = np.nonzero(score >= floor[:, None])
        score = score[q, c]
    return q, c, score


class _Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.query, self.found, self.score = (np.zeros(0, t) for t in (np.int64, np.int64, float))
        self.floor = np.full(len(ids), -np.inf)

    def add(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        other = self.ids[query] != found
        query, found, score = (np.concatenate([a, b[other]]) for a, b in (
            (self.query, query), (self.found, found), (self.score, score)))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        first = np.searchsorted(query, np.arange(len(self.ids)))
        place = np.arange(len(query)) - first[query]
        last = place == self.k - 1
        self.floor[query[last]] = score[last]
        top = place < self.k
        self.query, self.found, self.score = query[top], found[top], score[top]


def _search(ids: np.ndarray, queries: np.ndarray, batches: Iterator[pa.RecordBatch], k: int) -> _Best:
    best = _Best(ids, k)
    for batch in batches:
        rows = matrix(batch.column("vector"), queries.shape[1]).astype(float)
        found = np.asarray(batch.column("id"))
        width = rows.shape[1]
        asked = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
        # A short first stretch gives every query a floor before the long ones.
        cuts = [0, *range(min(256, len(rows)), len(rows), _CANDIDATES), len(rows)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b or not width:
                continue
            columns = np.ascontiguousarray(rows[a:b].T)
            for begin in range(0, len(asked), _QUERIES):
                part = slice(begin, begin + _QUERIES)
                q, c, score = _survivors(np.ascontiguousarray(asked[part].T), columns, best.floor[part])
                best.add(q + begin, found[a:b][c], score)
    return best


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, block_queries: int = 65_536) -> DataFrame:
    """The ``k`` highest inner products of every query with the candidates.

    Both tables are (id, vector) with whole-number components (below 2^53 in
    every product sum). Returns query_id, rank, vec_id and score; ties go to
    the smaller id, and a query isn't compared with rows of its own id. Queries
    are taken in blocks of about ``block_queries``, the only thing sent to all
    tasks, each of which passes over the candidates once. A repeated query id
    is answered once, for its smallest vector; every candidate row counts.
    """
    spark = candidates.sparkSession
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() // block_queries))
    parts = []
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow().combine_chunks()
        column = block.column("vector").combine_chunks()
        shared = spark.sparkContext.broadcast((np.asarray(block.column("id")), matrix(column).astype(float)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, vectors = shared.value
            best = _search(ids, vectors, batches, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[best.query], pa.int64()), pa.array(best.found, pa.int64()),
                 pa.array(best.score.astype(np.int64))], names=["query_id", "vec_id", "score"])

        parts.append(candidates.mapInArrow(search, "query_id long, vec_id long, score long"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others.

    Components are scaled to whole numbers, floor(256 x). Embeddings that are
    null or hold null or non-finite components take no part.
    """
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).where(is_complete("embedding"))
    rows = rows.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(rows.where("id % 50 = 0"), rows)
