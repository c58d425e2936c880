"""Exact top-k search by inner product, with bounds from distances to pivots.

A table of distances from every vector to many pivots is computed once.  Vectors are
compared in blocks of bounded size: every block of queries meets every block of
candidates, and both bring their part of the table along.  By the triangle inequality the largest difference between a query's and a
candidate's distance to any pivot bounds their own distance from below, and with
their lengths the inner product from above.  Candidates are evaluated in the order
of that bound until it falls below the k-th best score, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comment_pulse.sources.tables import read_table

TOP = 5
PIVOTS = 32
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192


def quantised(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """vec_id and the whole-number vector floor(factor * x) of each usable row.

    Rows without an id or a vector, and vectors that are empty or hold null or
    non-finite components, take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(factor * x.cast("double"))).alias("vector")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def pivots_of(vectors: DataFrame, number: int = PIVOTS) -> dict[int, np.ndarray]:
    """Up to `number` vectors, spread by a hash of their ids; vectors of another length
    than theirs have no pivots."""
    chosen = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(number).collect()]
    return {size: np.array([v for v in chosen if len(v) == size], float) for size in set(map(len, chosen))}


def with_pivot_distances(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """vec_id and vector, with the array `distances` to the pivots of the same length
    after the vector's own length, its distance from zero."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch["vector"]))
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                x = _matrix(pa.chunked_array([some["vector"]])).astype(float)
                fixed = np.vstack([np.zeros(size), *pivots.get(int(size), [])])
                square = (x * x).sum(axis=1)[:, None] + (fixed * fixed).sum(axis=1) - 2 * x @ fixed.T
                far = np.sqrt(np.maximum(square, 0))
                starts = pa.array(np.arange(0, far.size + 1, far.shape[1], dtype=np.int32))
                yield pa.record_batch([some["vec_id"], some["vector"], pa.ListArray.from_arrays(starts, pa.array(far.ravel()))],
                                      ["vec_id", "vector", "distances"])

    return (vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
            .mapInArrow(measure, "vec_id long, vector array<long>, distances array<double>"))


def best_of_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, query_ids: np.ndarray,
                  q_far: np.ndarray, x_far: np.ndarray, top: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's `top` best among the vectors; `q_far`
    and `x_far` are their rows of the table of distances."""
    q_norm, x_norm = q_far[:, 0] ** 2, x_far[:, 0] ** 2
    x_far = np.ascontiguousarray(x_far.T)
    found = []
    for k, query in enumerate(queries):
        nearest = np.abs(x_far - q_far[k][:, None]).max(axis=0)
        norms = q_norm[k] + x_norm
        bound = (norms - nearest ** 2) / 2 + 1e-9 * norms + 1  # the last terms cover rounding
        order = np.argsort(-bound)
        scores, seen, at, step, limit = [], [], 0, 64, -math.inf
        while at < len(order) and bound[order[at]] >= limit:
            some = order[at: at + step]
            some = some[ids[some] != query_ids[k]]
            scores.append(vectors[some] @ query)
            seen.append(some)
            at, step = at + step, 2 * step
            reached = np.concatenate(scores)
            if len(reached) >= top:
                limit = np.partition(reached, -top)[-top]
        if seen:
            scores, seen = np.concatenate(scores), np.concatenate(seen)
            best = np.lexsort((ids[seen], -scores))[:top]
            found += [(query_ids[k], ids[seen[b]], scores[b]) for b in best]
    return found


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` vectors with the highest inner product for each query.

    Both have vec_id and vector, an array of whole numbers whose products fit a
    long.  Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id.  A query isn't compared with rows of its own id or of another length.
    """
    size = {name: max(1, math.ceil(df.count() / block))
            for name, df, block in (("v", vectors, VECTOR_BLOCK), ("q", queries, QUERY_BLOCK))}
    pivots = pivots_of(vectors)
    blocks = lambda df, own, other: with_pivot_distances(df, pivots).select(
        "vec_id", "vector", "distances", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(size[own])).alias(own),
        F.explode(F.expr(f"sequence(0L, {size[other] - 1}L)")).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            (x, x_far), (q, q_far) = ([_matrix(side[name]) for name in ("vector", "distances")] for side in (left, right))
            rows = best_of_block(q, x, left["vec_id"].to_numpy(), right["vec_id"].to_numpy(), q_far, x_far, top)
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ["length", "v", "q"]
    found = (blocks(vectors, "v", "q").groupBy(*keys).cogroup(blocks(queries, "q", "v").groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches in `embeddings` for every vector whose id is a multiple of 50."""
    vectors = quantised(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
