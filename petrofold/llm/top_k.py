"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 512
# Blocks searched together in one task, and queries that travel together.
LANE_BLOCKS = 16
QUERY_ROWS = 256
GROUP_QUERIES = 4096


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.int64) for v in vectors])


def _multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: as doubles while these hold every sum, else as Python integers."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if most < 2**52 else a.astype(object) @ b.astype(object).T


def similar_together(vectors: np.ndarray, size: int) -> np.ndarray:
    """An order of the rows in which each stretch of ``size`` holds similar vectors.

    The rows are halved along the direction in which they differ most, then
    each half again. Blocks cut from this order span little in every component,
    so their bounds are close to the scores they hold.
    """
    at = vectors.astype(float)

    def halved(rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= size:
            return [rows]
        apart = at[rows] - at[rows].mean(axis=0)
        apart /= np.abs(apart).max(initial=0) or 1.0
        direction = apart[np.argmax((apart**2).sum(axis=1))]
        for _ in range(4):
            direction = apart.T @ (apart @ direction)
            direction /= np.abs(direction).max(initial=0) or 1.0
        along = rows[np.argsort(apart @ direction, kind="stable")]
        middle = -(-len(rows) // size) // 2 * size  # whole blocks on the left
        return halved(along[:middle]) + halved(along[middle:])

    return np.concatenate(halved(np.arange(len(at))))


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of one lane for each query, scoring no block that cannot hold one.

    Blocks are cut from the rows as they come, best in an order that keeps
    similar ones together. A block's bound for a query is the sum over the components of the largest
    product any of its rows can reach. Each query takes the blocks from the
    highest bound down and stops when the bound falls below its kth score.
    """
    blocks = [slice(a, a + BLOCK_ROWS) for a in range(0, len(ids), BLOCK_ROWS)]
    high, low = (np.stack([f(vectors[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = _multiply(np.maximum(queries, 0), high) + _multiply(np.minimum(queries, 0), low)
    best_first = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), np.iinfo(np.int64).min, bounds.dtype)
    every, found = np.arange(len(queries)), []
    for step in range(len(blocks)):
        block = best_first[:, step]
        open_ = bounds[every, block] >= kth
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            rows = np.flatnonzero(open_ & (block == b))
            scores = _multiply(queries[rows], vectors[blocks[b]])
            other = ids[blocks[b]][None, :] != query_ids[rows][:, None]
            if scores.shape[1] > k:  # one of the k + 1 best may be the query itself
                kth[rows] = np.maximum(kth[rows], np.sort(scores, axis=1)[:, -k - 1])
            q, v = np.nonzero(other & (scores >= kth[rows][:, None]))
            found.append(pd.DataFrame({"query_id": query_ids[rows[q]], "vec_id": ids[blocks[b]][v], "score": scores[q, v]}))
    out = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id").head(k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    Components are turned into floor(256 * x), so scores are exact integers;
    ties go to the smaller id. Rows without an id, and vectors that are NULL or
    hold NULL or non-finite components, take no part. Of rows repeating an id
    the greatest vector counts. Vectors are compared with those of their own
    length. A query with fewer than k others gets all of them.

    Rows are dealt by a hash of the id into lanes of some blocks; each group of
    queries visits each lane and brings back at most k rows per query. Blocks of
    a lane hold similar vectors, so that a query skips those of other clusters.
    Vectors without any clusters leave nothing to skip.
    """
    number = F.col(vector_col).cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = (
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
        .where(usable)
        .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(F.transform(number, lambda x: F.floor(x * 256))).alias("v"))
        .withColumn("width", F.size("v")).checkpoint()
    )
    queries = clean.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
    lanes = -(-clean.count() // (BLOCK_ROWS * LANE_BLOCKS)) or 1
    groups = -(-queries.count() // GROUP_QUERIES) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("lane", each(lanes)).withColumn("group", dealt(groups)).groupBy("width", "lane", "group")
    rows = clean.withColumn("lane", dealt(lanes)).withColumn("group", each(groups)).groupBy("width", "lane", "group")

    def search(key, asked: pd.DataFrame, lane: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or lane.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids, matrix = lane["id"].to_numpy(), _matrix(lane["v"])
        order = similar_together(matrix, BLOCK_ROWS)
        ids, matrix = ids[order], matrix[order]
        parts = [asked.iloc[a : a + QUERY_ROWS] for a in range(0, len(asked), QUERY_ROWS)]
        return pd.concat([search_blocks(p["id"].to_numpy(), _matrix(p["v"]), ids, matrix, k) for p in parts])

    by_lane = asked.cogroup(rows).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return by_lane.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
