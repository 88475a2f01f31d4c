"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerflow.llm.components import components, stored
from ledgerflow.session import read_table

#: Vectors that a hash bucket should hold on average, and most rows of a bucket in one task at a time.
BUCKET_ROWS, TILE_ROWS = 512, 1024
#: Chance, on the safe side, that vectors at the threshold agree in one cross-polytope hash.
AGREE = 0.6


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, every component finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, in double precision."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def rotated(rows: np.ndarray, number: int) -> np.ndarray:
    """The rows after pseudo-random rotation `number`: three rounds of random signs and a fast Hadamard transform."""
    size = 1 << max(1, (rows.shape[1] - 1).bit_length())
    out = np.zeros((len(rows), size))
    out[:, : rows.shape[1]] = rows
    signs = np.random.default_rng(number).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        out *= flip
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            step *= 2
    return out


def bucket_keys(rows: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Two bucket keys per table for each unit row: the nearest corners, and the same with the least sure corner replaced by the second nearest."""
    keys = np.zeros((len(rows), tables, 2), np.int64)
    at = np.arange(len(rows))
    for table in range(tables):
        corners, seconds, gaps = [], [], []
        for h in range(hashes):
            turned = rotated(rows, table * hashes + h)
            size = np.abs(turned)
            best = size.argmax(1)
            top = size[at, best].copy()
            size[at, best] = -1
            second = size.argmax(1)
            gaps.append(top - size[at, second])
            corners.append(best * 2 + (turned[at, best] < 0))
            seconds.append(second * 2 + (turned[at, second] < 0))
        weakest = np.argmin(gaps, 0)
        for probe in (0, 1):
            key = np.full(len(rows), table, np.uint64)
            for h in range(hashes):
                corner = np.where((weakest == h) & (probe == 1), seconds[h], corners[h])
                key = key * np.uint64(0x9E3779B97F4A7C15) + corner.astype(np.uint64) + np.uint64(1)
            keys[:, table, probe] = key.view(np.int64)
    return keys


def spanning_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For n items linked by pairs (a, b), the smallest item that each can reach."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (jump := new[new]).tolist() != new.tolist():
            new = jump
        new = new[label]
        if (new == label).all():
            break
        label = new
    return label


def near_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per row: how many others are at cosine `threshold` or more, and its component of such links.

    `vectors` has `vec_id` and `embedding`; extra columns are left out. Returns
    `vec_id`, `n_links` and `component_id`, the smallest `vec_id` reachable by
    links. Candidates share a bucket of one of several hash tables and are then
    compared exactly, so no link is wrong and few are missed. Equal vectors
    are one candidate with a count. Vectors that are null, empty, all zero or
    hold null or non-finite components, and vectors of different length, link with nothing.
    """
    rows = vectors.select("vec_id", "embedding")
    good = rows.where(usable(F.col("embedding")))
    distinct = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    count, length = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(2))).first()
    corners = 2 << max(1, (length - 1).bit_length())
    hashes = max(1, math.ceil(math.log(max(count, 2) / BUCKET_ROWS, corners)))
    tables = math.ceil(math.log(0.01) / math.log(1 - AGREE**hashes))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                keys = bucket_keys(unit(np.array(part["embedding"].tolist(), float)), tables, hashes) + size
                yield pd.DataFrame({"id": part["id"], "copies": part["copies"], "embedding": part["embedding"], "keys": list(keys.reshape(len(part), -1))})

    kind = distinct.schema["embedding"].dataType.simpleString()
    keyed = stored(distinct.mapInPandas(hashed, f"id bigint, copies bigint, embedding {kind}, keys array<bigint>"))
    found = keyed.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    # A bucket above TILE_ROWS is compared tile by tile, every pair of tiles in a group of its own.
    sizes = found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumn("tiles", F.ceil(F.col("n") / TILE_ROWS).cast("int"))
    placed = found.join(sizes, "key").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    placed = placed.select("id", "key", "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    placed = placed.select("id", "key", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")).join(keyed, "id")

    def compared(pdf: pd.DataFrame) -> pd.DataFrame:
        key, low, high = pdf["key"].iloc[0], pdf["low"].iloc[0], pdf["high"].iloc[0]
        ids, copies, tile = pdf["id"].to_numpy(), pdf["copies"].to_numpy(), pdf["tile"].to_numpy()
        lengths = pdf["embedding"].map(len)
        if lengths.nunique() > 1:
            return pd.concat([compared(x) for _, x in pdf.groupby(lengths)])
        rows, keys = unit(np.array(pdf["embedding"].tolist(), float)), np.array(pdf["keys"].tolist()).reshape(len(pdf), -1, 2)
        links, left, right = np.zeros(len(ids), np.int64), [], []
        for at in range(0, len(ids), 256):
            a, b = np.nonzero(rows[at : at + 256] @ rows.T >= threshold)
            a += at
            keep = (a < b) & ((low == high) | (tile[a] != tile[b]))
            a, b = a[keep], b[keep]
            left.append(a)
            right.append(b)
            # A pair counts only in the first bucket that it shares, whichever tables it meets in.
            first = np.full(len(a), np.iinfo(np.int64).max)
            for x in (0, 1):
                for y in (0, 1):
                    same = keys[a, :, x] == keys[b, :, y]
                    first = np.minimum(first, np.where(same, keys[a, :, x], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
            a, b = a[first == key], b[first == key]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
        label = spanning_labels(np.concatenate(left), np.concatenate(right), len(ids))
        out = pd.DataFrame({"id": ids, "n": links, "to": ids[label]})
        return out[(out["n"] > 0) | (out["id"] != out["to"])]

    links = stored(placed.groupBy("key", "low", "high").applyInPandas(compared, "id bigint, n bigint, to bigint"))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    whole = components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    facts = distinct.join(counts, "id", "left").join(whole, F.col("id") == F.col("node"), "left")
    facts = facts.select(F.col("embedding").alias("same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.withColumn("good", F.when(usable(F.col("embedding")), F.col("embedding"))).join(facts, F.col("good") == F.col("same"), "left")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def run_vector_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of the embeddings table; one vector of each component is kept."""
    return near_vectors(read_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
