"""What clients still owe, charge by charge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.running import running_sum
from ledgerflow.operators.versions import latest_per_key
from ledgerflow.plans.operator_jobs import refined
from ledgerflow.plans.suspicions import LATEST_SQL
from ledgerflow.schema import CREDIT_TYPE, DEBIT_TYPE


def open_items(latest: DataFrame, ranges: int | None = None) -> DataFrame:
    """Charges that a client's payments do not cover, when they settle the oldest ones first.

    Debits with a positive and credits with a negative amount are charges, the
    others payments; all payments count, whatever their dates. ``open`` is the
    unsettled part and ``age_days`` the days from the charge to the latest date
    of any transaction. A client's open parts add up to its balance.
    """
    amount = F.col("amount").cast("bigint")
    owed = latest.where(F.col("client_type").isin(DEBIT_TYPE, CREDIT_TYPE)).select(
        "client_code", "number", "date", F.when(F.col("client_type") == DEBIT_TYPE, amount).otherwise(-amount).alias("amount"))
    paid = owed.where("amount < 0").groupBy("client_code").agg(F.sum(-F.col("amount")).alias("paid"))
    charges = running_sum(owed.where("amount > 0"), "client_code", ["date", "number"], "amount", "charged", ranges)
    left = F.least("amount", F.col("charged") - F.coalesce("paid", F.lit(0)))
    today = latest.agg(F.max("date")).scalar()
    return charges.join(paid, "client_code", "left").withColumn("open", left).where("open > 0").select(
        "client_code", "number", "date", "amount", "open", F.datediff(today, "date").alias("age_days"))


OPEN_ITEMS_SQL = f"""
WITH {LATEST_SQL},
o AS (SELECT client_code, number, date, CASE WHEN client_type = 'C' THEN CAST(amount AS BIGINT) ELSE -CAST(amount AS BIGINT) END AS amount FROM l WHERE client_type IN ('C', 'V')),
p AS (SELECT client_code, sum(-amount) AS paid FROM o WHERE amount < 0 GROUP BY client_code),
c AS (SELECT *, sum(amount) OVER (PARTITION BY client_code ORDER BY date, number ROWS UNBOUNDED PRECEDING) AS charged FROM o WHERE amount > 0)
SELECT client_code, number, date, amount, CAST(least(amount, charged - coalesce(paid, 0)) AS BIGINT) AS open, (SELECT max(date) FROM l) - date AS age_days
FROM c LEFT JOIN p USING (client_code) WHERE charged > coalesce(paid, 0)
"""


def run_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each client still owes, charge by charge with its age."""
    return open_items(latest_per_key(refined(spark, data_dir)))
