"""Connected components of a link table, computed wholly in Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.session import shared_root


def stored(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared checkpoint folder, so that lost executors cost no recomputation."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def short_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Steps run inside hand Python at most `rows` rows at a time: for rows that hold whole texts or their shingles."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable from it, for every node in `links`.

    `links` has two columns, `a` and `b`, in any direction; repeated links and
    links of a node to itself do no harm. Nodes without links are not in the
    result. Alternating star contractions (every node hands its smallest
    neighbour to the others) finish in a logarithmic number of rounds. Minima
    are combined before the shuffle, so a node with very many links is no
    burden to one task.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.a", "x.b")
        pairs = stored(small.where("a <> b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
