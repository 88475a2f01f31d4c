"""Audit samples of billed transactions, drawn in proportion to their amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.versions import latest_per_key
from ledgerflow.plans.operator_jobs import refined
from ledgerflow.schema import CREDIT_TYPE, DEBIT_TYPE


def with_priority(latest: DataFrame, seed: int = 0) -> DataFrame:
    """Billed transactions with an amount, their ``weight`` (its size) and ``priority``.

    The priority is the weight divided by a number between 0 and 1 that hangs on
    ``seed`` and the transaction number alone, so samples of parts of the
    transactions merge: the highest priorities of all parts are those of the whole.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "number"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    billed = latest.where(F.col("client_type").isin(DEBIT_TYPE, CREDIT_TYPE) & (F.col("amount") != 0))
    weighed = billed.withColumn("weight", F.abs(F.col("amount").cast("bigint")).cast("double"))
    return weighed.withColumn("priority", F.col("weight") / draw)


def audit_sample(latest: DataFrame, size: int = 1000, seed: int = 0) -> DataFrame:
    """``size`` transactions drawn at random, those of larger amounts with greater chance.

    ``represents`` is the amount each stands for: its own or, if greater, the
    highest priority left out. Summed over any client or period it estimates the
    total amount there without bias. All are taken, each for its own amount, if
    there are no more than ``size``. The same seed and transactions give the same sample.

    A count of priorities by steps of an eighth of a doubling tells which can
    be among the highest, so only about ``size`` rows are sorted.
    """
    ranked = with_priority(latest, seed).withColumn("step", F.floor(F.log2("priority") * 8))
    steps = ranked.groupBy("step").agg(F.count(F.lit(1)).alias("n"))
    # At most 700 steps: priorities lie between 1 and 2 to the 85th.
    upto = steps.withColumn("upto", F.sum("n").over(Window.orderBy(F.desc("step"))))
    lowest = upto.where(F.col("upto") > size).agg(F.max("step")).scalar()
    high = ranked.where(F.col("step") >= F.coalesce(lowest, F.lit(-1))).orderBy(F.desc("priority"), "number").limit(size + 1)
    place = F.row_number().over(Window.orderBy(F.desc("priority"), "number"))
    threshold = F.coalesce(F.min(F.when(F.col("place") > size, F.col("priority"))).over(Window.partitionBy(F.lit(0))), F.lit(0.0))
    return high.withColumn("place", place).withColumn("threshold", threshold).where(F.col("place") <= size).select(
        "number", "date", "client_code", "client_type", "amount", F.greatest("weight", "threshold").alias("represents"))


def run_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A thousand billed transactions for an audit, with the amounts they stand for."""
    return audit_sample(latest_per_key(refined(spark, data_dir)))
