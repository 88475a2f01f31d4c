"""Version ordering of transactions: the greatest file name is the latest version.

Versions are ordered per key by the version column descending, then by the
tie-break columns descending, in byte order for text (Spark's default binary
collation). The order is total over distinct rows, so the result does not
depend on row order or partitioning.

Ranking every version needs all versions of a key in order. A key with more
than ``HOT_KEY_ROWS`` rows (found from a small sample) is not ranked in one
window task: its rows are
range-partitioned by (key, version order, random salt), so the key spreads
over many sorted partitions, and each row's rank is its position in its
partition plus the rows of the same key in earlier partitions. The salt only
orders rows that are identical in every ranked column, which are
interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schema import SOURCE_FILE, VERSION_TIEBREAK
from ledgerflow.session import shared_root

# Keys with more rows than this are ranked by a distributed sort, not in one task.
HOT_KEY_ROWS = 20_000_000
# Expected sampled rows of a key at the threshold; hot keys are found from a sample.
SAMPLE_HITS = 1_000
# Largest number of hot keys broadcast to split the rows; more are joined by shuffle.
BROADCAST_HOT_KEYS = 100_000
# Rows per sorted partition when hot keys are spread.
ROWS_PER_SPREAD_PARTITION = 1_000_000


def _order(df: DataFrame, version: str, tiebreak: Sequence[str], collation: str | None) -> list[Column]:
    def key(name: str) -> Column:
        c = F.col(name)
        if collation and name in (version,):
            c = F.collate(c, collation)
        return c.desc_nulls_first()
    return [key(version)] + [key(t) for t in tiebreak if t in df.columns]


def version_window(df: DataFrame, key: str = "number", version: str = SOURCE_FILE,
                   tiebreak: Sequence[str] = VERSION_TIEBREAK, collation: str | None = None):
    return Window.partitionBy(key).orderBy(*_order(df, version, tiebreak, collation))


def hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Keys holding more than ``threshold`` rows, with an estimate ``__n`` of their rows.

    The keys are counted in a sample that expects ``SAMPLE_HITS`` rows of a key
    at the threshold, so this reads one column and aggregates a small sample.
    A key at the threshold is missed with negligible probability; keys somewhat
    below it may be included. Either way each key is ranked by exactly one
    method, so the ranks stay exact.
    """
    fraction = min(1.0, SAMPLE_HITS / max(threshold, 1))
    if fraction >= 1.0:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > threshold)
    sampled = df.select(key).sample(fraction=fraction, seed=29)
    return (sampled.groupBy(key).agg((F.count(F.lit(1)) / F.lit(fraction)).cast("bigint").alias("__n"))
            .where(F.col("__n") > F.lit(threshold // 2)))


def _rank_spread(df: DataFrame, key: str, order: list[Column], name: str, rows: int, keys: int) -> DataFrame:
    """Rank the ``rows`` rows of ``keys`` hot keys with a range-partitioned sort and per-partition offsets."""
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_SPREAD_PARTITION))
    sort_cols = [F.col(key).asc_nulls_first()] + order + [F.col("__salt").asc()]
    laid = (df.withColumn("__salt", F.rand(17)).repartitionByRange(parts, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn("__pid", F.spark_partition_id())
            .withColumn("__id", F.monotonically_increasing_id()))
    # Fix row positions once: the offsets below and the final join read the same layout.
    # The checkpoint goes to the shared checkpoint folder (registered here if unset).
    shared_root(spark)
    laid = laid.checkpoint(eager=True)
    counts = laid.groupBy("__pid", key).agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, hot key). Partitions hold contiguous key ranges, so
    # there are at most partitions + hot keys - 1 such rows; broadcast below a limit.
    offsets = counts.withColumn("__start", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    small = parts + keys <= 2 * BROADCAST_HOT_KEYS
    joined = laid.join(F.broadcast(offsets) if small else offsets, (laid["__pid"] == offsets["__pid"])
                       & laid[key].eqNullSafe(offsets[key])).select(laid["*"], "__first", "__start")
    rank = (F.col("__id") - F.col("__first") + 1 + F.col("__start")).cast("bigint")
    return joined.withColumn(name, rank).drop("__salt", "__pid", "__id", "__first", "__start")


def _split_hot(df: DataFrame, key: str, hot_rows: int):
    """(ordinary rows, hot-key rows, estimated hot rows, hot keys), or None when no key is hot."""
    shared_root(df.sparkSession)
    # Stored once: both joins below must split the rows by the same keys, and a sample drawn again may differ.
    hot = hot_keys(df, key, hot_rows).checkpoint(eager=True)
    stats = hot.agg(F.count(F.lit(1)).alias("keys"), F.sum("__n").alias("rows")).first()
    if stats["keys"] == 0:
        return None
    hot = hot.select(key)
    hot = F.broadcast(hot) if stats["keys"] <= BROADCAST_HOT_KEYS else hot
    is_hot = df[key].eqNullSafe(hot[key])
    return (df.join(hot, is_hot, "left_anti"), df.join(hot, is_hot, "left_semi"),
            int(stats["rows"]), int(stats["keys"]))


def rank_versions(df: DataFrame, key: str = "number", version: str = SOURCE_FILE,
                  tiebreak: Sequence[str] = VERSION_TIEBREAK, collation: str | None = None,
                  name: str = "rn", hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Number each key's versions 1, 2, 3 ... latest first.

    Keys up to ``hot_rows`` rows are ranked with a window per key; larger keys
    are split over many tasks (see the module notes). Finding the hot keys
    reads the key column and aggregates a small sample of it.
    """
    order = _order(df, version, tiebreak, collation)
    w = Window.partitionBy(key).orderBy(*order)
    split = _split_hot(df, key, hot_rows)
    if split is None:
        return df.withColumn(name, F.row_number().over(w).cast("bigint"))
    cool, warm, rows, keys = split
    return (cool.withColumn(name, F.row_number().over(w).cast("bigint"))
            .unionByName(_rank_spread(warm, key, order, name, rows, keys)))


def latest_per_key(df: DataFrame, key: str = "number", version: str = SOURCE_FILE,
                   tiebreak: Sequence[str] = VERSION_TIEBREAK, collation: str | None = None) -> DataFrame:
    """One row per key: its latest version.

    Written as ``row_number() = 1`` so that Spark plans a partial top-1 per key
    before the shuffle (``WindowGroupLimit``): a key with very many versions is
    cut down on the map side and only its per-partition winners cross the network.
    """
    w = version_window(df, key, version, tiebreak, collation)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def superseded_versions(df: DataFrame, key: str = "number", version: str = SOURCE_FILE,
                        tiebreak: Sequence[str] = VERSION_TIEBREAK, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every version that is not the latest, with ``winning_file``, the latest version's file.

    Ordinary keys get their rank and their winner's file from one window (one
    shuffle). Hot keys are ranked by the spread sort; their winners (one row
    per hot key, so few) are broadcast back to their rows.
    """
    order = _order(df, version, tiebreak, None)
    w = Window.partitionBy(key).orderBy(*order)

    def by_window(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("__rn", F.row_number().over(w))
                .withColumn("winning_file", F.first(F.col(version)).over(w)))

    split = _split_hot(df, key, hot_rows)
    if split is None:
        return by_window(df).where(F.col("__rn") > 1).drop("__rn")
    cool, warm, rows, keys = split
    spread = _rank_spread(warm, key, order, "__rn", rows, keys)
    winners = spread.where(F.col("__rn") == 1).select(key, F.col(version).alias("winning_file"))
    winners = F.broadcast(winners) if keys <= BROADCAST_HOT_KEYS else winners
    hot_part = spread.where(F.col("__rn") > 1).join(winners, key)
    return by_window(cool).where(F.col("__rn") > 1).drop("__rn").unionByName(hot_part.drop("__rn"))


def version_history(df: DataFrame, key: str = "number", version: str = SOURCE_FILE) -> DataFrame:
    """Per key: row count, distinct files, and the least and greatest file names.

    ``count_distinct`` of the file name is planned as a two-level aggregation
    keyed by (key, file), so a key with many rows is pre-aggregated map-side.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.col(version)).alias("files"),
        F.min(version).alias("first_file"),
        F.max(version).alias("last_file"),
    )
