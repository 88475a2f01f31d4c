"""Daily summaries of every client's transactions, from which distinct numbers over any dates are estimated.

A summary is a HyperLogLog sketch of the transaction numbers of one date and
client: a few kilobytes at most, however many rows it stands for. Summaries
merge without counting a number twice, so a range of dates needs no second
reading of the transactions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.layers import layer_location
from ledgerflow.plans.operator_jobs import refined
from ledgerflow.sources.partitions import PartitionChange, create_partitioned_table

#: Sketches have two to the power of this many registers; their standard error is then 0.8%.
PRECISION = 14


def daily_summaries(rows: DataFrame) -> DataFrame:
    """One sketch of the distinct numbers of every date and client, all versions included."""
    return rows.groupBy("date", "client_code").agg(F.hll_sketch_agg("number", F.lit(PRECISION)).alias("sketch"))


def create_summaries(rows: DataFrame, table: str) -> None:
    """Store the summaries of ``rows`` as the new table ``layer.table``, a partition for each date."""
    create_partitioned_table(daily_summaries(rows), table, "date", layer_location(rows.sparkSession, table.split(".")[0]))


def add_to_summaries(rows: DataFrame, table: str) -> list[date]:
    """Merge ``rows`` into the stored summaries; return the dates whose summaries were rewritten.

    Only dates that occur in ``rows`` are read or written. Rows that were added
    before change nothing, so a failed run can simply be repeated.
    """
    spark = rows.sparkSession
    dates = sorted(row["date"] for row in rows.select("date").distinct().collect())
    stored = spark.table(table).where(F.col("date").isin(dates)).select("date", "client_code", "sketch")
    merged = stored.unionByName(daily_summaries(rows)).groupBy("date", "client_code").agg(F.hll_union_agg("sketch").alias("sketch"))
    PartitionChange(merged, table, "date", dates).apply()
    return dates


def distinct_transactions(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Per client, the estimated number of distinct transactions dated from ``first`` to ``last``."""
    within = summaries.where(F.col("date").between(F.lit(first), F.lit(last)))
    return within.groupBy("client_code").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("transactions"))


def recent_activity(summaries: DataFrame, ranges: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Per client and range, the estimated distinct transactions of the last ``days`` days of the table.

    The latest date belongs to every range. A client without rows in a range has no row for it.
    """
    age = F.datediff(summaries.agg(F.max("date")).scalar(), "date")
    lengths = F.filter(F.array(*map(F.lit, sorted(set(ranges)))), lambda days: days > F.col("age"))
    reached = summaries.withColumn("age", age).where(F.col("age") < max(ranges)).select("client_code", "sketch", F.explode(lengths).alias("days"))
    return reached.groupBy("client_code", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("transactions"))


def run_client_activity_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions of every client over the last 7, 30 and 90 days, from daily summaries."""
    table = f"activity.daily_{uuid.uuid4().hex[:12]}"
    create_summaries(refined(spark, data_dir), table)
    return recent_activity(spark.table(table))
