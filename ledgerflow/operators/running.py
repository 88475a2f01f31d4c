"""Running sums and exact medians per key, for keys too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import shared_root


def running_sum(rows: DataFrame, key: str, order: Sequence[str], value: str, name: str, ranges: int | None = None,
                total: str | None = None) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the key's rows up to and including this one.

    ``order`` must set apart the rows of a key. Rows are dealt out in ranges of
    key and order, of which a large key fills many; what came before a range
    follows from one total per range and key. ``ranges`` sets their number.
    ``total`` names a further column for the sum over all rows of the key.
    """
    shared_root(rows.sparkSession)
    by = [key, *order]
    dealt = rows.repartitionByRange(ranges, *by) if ranges else rows.repartitionByRange(*by)
    # Written once: the totals and the rows must see the same ranges.
    placed = dealt.withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(key).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(key, "__range").agg(F.sum(value).alias("__total"))
    whole = [F.sum("__total").over(Window.partitionBy(key)).alias(total)] if total else []
    before = totals.select(key, "__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"), *whole)
    within = Window.partitionBy(key, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn(name, F.sum(value).over(within)).join(before, [key, "__range"])
    return summed.withColumn(name, F.col(name) + F.col("__before")).drop("__range", "__before")


def middle_values(counts: DataFrame, key: str, value: str, ranges: int | None = None) -> DataFrame:
    """Per key its ``size`` and the two middle values, ``lower`` and ``upper``; their mean is the exact median.

    ``counts`` holds the values of a key with their numbers of rows ``n``. A value
    may come in several rows, which count in any order: what is summed up to the
    last of them is the same. With an odd number of rows both middle values are
    the same one.
    """
    upto = running_sum(counts, key, [value], "n", "__upto", ranges, total="size")
    return upto.groupBy(key, "size").agg(
        F.min(F.when(F.col("__upto") * 2 >= F.col("size"), F.col(value))).alias("lower"),
        F.min(F.when(F.col("__upto") * 2 > F.col("size"), F.col(value))).alias("upper"))
