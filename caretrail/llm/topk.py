"""Exact top-k search by inner product, with bounds from segment statistics that rule out most vectors early."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Queries and candidates that meet in one task.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
#: Segments per vector, coarse to fine.
LEVELS = (1, 4, 16)
SCALE = 1024


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors scaled to integers, rounded down."""
    vectors = table.column("vector").combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("vec_id").to_numpy(), np.floor(values * SCALE).reshape(len(vectors), -1)


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the mean and the standard deviation, each times the root of the segment's length.

    The inner product of two such rows is at least the inner product of their vectors:
    in every segment means multiply exactly and deviations by Cauchy and Schwarz at most.
    """
    parts = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        root = np.sqrt(part.shape[1])
        parts += [part.mean(axis=1) * root, part.std(axis=1) * root]
    return np.stack(parts, axis=1)


def _exact(queries: np.ndarray, vectors: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Integer inner products of the pairs of rows ``q`` and ``v``, summed as 64-bit integers."""
    out = np.empty(len(q), np.int64)
    for at in range(0, len(q), 65_536):
        cut = slice(at, at + 65_536)
        out[cut] = np.einsum("ij,ij->i", queries[q[cut]].astype(np.int64), vectors[v[cut]].astype(np.int64))
    return out


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, vector and score of all pairs that can be among the ``k`` best of a query in this block.

    The ``k`` vectors with the best coarse bounds give each query a first threshold, as
    their k-th exact score. Vectors whose bound is below it are dropped, level by level;
    exact scores are computed for what is left.
    """
    bounds = [(_statistics(queries, n), _statistics(vectors, n)) for n in LEVELS]
    slack = 1 + 1e-9 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    upper = bounds[0][0] @ bounds[0][1].T
    own = query_ids[:, None] == ids[None, :]
    upper[own] = -np.inf
    first = min(k, len(ids))
    threshold = np.full(len(queries), -np.inf)
    if len(ids) > k:
        best = np.argpartition(-(bounds[-1][0] @ bounds[-1][1].T + np.where(own, -np.inf, 0)), first - 1, axis=1)[:, :first]
        rows = np.repeat(np.arange(len(queries)), first)
        scores = _exact(queries, vectors, rows, best.ravel()).reshape(len(queries), first).astype(np.float64)
        scores[np.take_along_axis(own, best, axis=1)] = -np.inf
        threshold = scores.min(axis=1) - slack
    q, v = np.nonzero((upper >= threshold[:, None]) & ~own)
    for of_query, of_vector in bounds[1:]:
        open_ = np.concatenate([
            np.einsum("ij,ij->i", of_query[q[i : i + 65_536]], of_vector[v[i : i + 65_536]]) >= threshold[q[i : i + 65_536]]
            for i in range(0, len(q), 65_536)
        ] or [np.empty(0, bool)])
        q, v = q[open_], v[open_]
    score = _exact(queries, vectors, q, v)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], ids[v[rank < k]], score[rank < k]


def top_k(embeddings: DataFrame, is_query, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    ``is_query`` is a condition on the rows. Components are scaled by 1024 and rounded
    down; the score is the integer inner product, ties go to the smaller ``vec_id``. A
    query has fewer rows if there are fewer other vectors.

    Vectors that are NULL or empty or hold a NULL, NaN or infinite component take no part,
    nor do rows without an id; of rows that repeat an id the one with the smallest vector counts.
    Only vectors of equal length are compared. Blocks of queries meet blocks of vectors in
    tasks of bounded size, and each pair of blocks returns ``k`` rows per query at most.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad)
    vectors = usable.groupBy("vec_id").agg(F.min("embedding").alias("vector")).withColumn("length", F.size("vector")).checkpoint()
    queries = vectors.where(is_query)
    n_queries, n_vectors = queries.count(), vectors.count()
    query_blocks, vector_blocks = -(-n_queries // QUERY_BLOCK) or 1, -(-n_vectors // VECTOR_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select(
            "vec_id", "vector", "length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )

    keys = ["length", "query_block", "vector_block"]
    asking = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
    asked = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.empty(0, np.int64),) * 3
        if len(left) and len(right):
            found = search_block(*_matrix(left), *_matrix(right), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    best = asking.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
