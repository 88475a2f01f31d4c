"""Exact nearest vectors by inner product, with a vector-approximation file."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerflow.session import read_table

#: Cells into which each dimension is quantised; a cell number takes one byte.
CELLS = 256


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """The vector in whole steps of 1/scale, or null if it or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale))))


def approximation(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' cell numbers, one byte a component, and for each dimension the edges of its cells."""
    low, high = rows.min(0), rows.max(0)
    edges = np.floor(low + (high + 1.0 - low) * np.arange(CELLS + 1)[:, None] / CELLS)
    cells = np.stack([np.searchsorted(edges[1:-1, d], rows[:, d], "right") for d in range(rows.shape[1])], 1)
    return cells.astype(np.uint8), edges


def best_matches(query: np.ndarray, upper: np.ndarray, lower: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (id, score), reading exact rows by falling upper bound until no other can enter."""
    certain = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
    near = np.flatnonzero(upper >= certain)
    near = near[np.argsort(-upper[near], kind="stable")]
    best: list[tuple[int, int]] = []
    for at in range(0, len(near), 2 * k):
        if len(best) == k and -best[-1][0] > upper[near[at]]:
            break
        part = near[at : at + 2 * k]
        best = sorted(best + list(zip((-(rows[part] @ query)).tolist(), ids[part].tolist())))[:k]
    return [(i, -score) for score, i in best]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest integer inner product for each query, ties to the smaller id.

    Both tables have `vec_id` and `embedding`; extra columns are left out.
    Returns `query_id`, `rank` from 1, `vec_id` and `score`; fewer than k rows
    where fewer vectors exist. A query never matches its own id. Components are
    taken in whole steps of 1/1024. Vectors that are null or hold null or
    non-finite components take no part; vectors of another length than the query don't match it.

    Queries in blocks meet vectors in stripes. In each, one-byte cells bound all
    scores, and only rows that the bounds leave open are read exactly.
    """
    whole = lambda frame: frame.select("vec_id", whole_components(F.col("embedding")).alias("v")).where("size(v) > 0")
    vectors, queries = whole(vectors), whole(queries)
    stripes = math.isqrt(vectors.count()) // 10 + 1
    blocks = queries.count() // 512 + 1
    vectors = vectors.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(stripes)).alias("stripe"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = queries.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stripes - 1).cast("long"))).alias("stripe"))

    def matched(stripe: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size, part in block.groupby(block["v"].map(len)):
            own = stripe[stripe["v"].map(len) == size]
            if not len(own):
                continue
            rows, ids = np.array(own["v"].tolist(), np.int64), own["vec_id"].to_numpy()
            cells, edges = approximation(rows)
            at = np.arange(size)
            low, high = edges[cells, at], edges[cells.astype(np.int64) + 1, at]
            for start in range(0, len(part), 64):
                some = part.iloc[start : start + 64]
                asked = np.array(some["v"].tolist(), np.int64)
                up, down = np.maximum(asked, 0).astype(float), np.minimum(asked, 0).astype(float)
                upper, lower = up @ high.T + down @ low.T, up @ low.T + down @ high.T
                for i, query in enumerate(some["vec_id"]):
                    other = ids != query
                    best = best_matches(asked[i], upper[i][other], lower[i][other], rows[other], ids[other], k)
                    found += [(query, vec, score) for vec, score in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    both = vectors.groupBy("stripe", "block").cogroup(queries.groupBy("stripe", "block"))
    found = both.applyInPandas(matched, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"))
