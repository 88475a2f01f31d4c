"""Monthly client statements: numbered lines with a running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.casts import value_when
from ledgerflow.operators.versions import latest_per_key
from ledgerflow.plans.operator_jobs import refined
from ledgerflow.schema import CREDIT_TYPE, DEBIT_TYPE
from ledgerflow.session import shared_root


def client_statements(latest: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every billed transaction as a line of its client's statement for the month.

    Lines go by date, then number. ``line`` counts within client and month;
    ``balance`` is the client's debits minus credits up to and including the
    line, carried over from month to month.

    All lines are first dealt out in ranges of client, date and number, of which
    a large client fills many. Sums and counts then run within each range, and
    the few totals per range, client and month give what came before it, so no
    task has to see a whole client. ``ranges`` sets their number.
    """
    shared_root(latest.sparkSession)
    amount = F.col("amount").cast("bigint")
    billed = latest.where(F.col("client_type").isin(DEBIT_TYPE, CREDIT_TYPE)).select(
        "client_code", F.trunc("date", "month").alias("month"), "number", "date",
        value_when("client_type", DEBIT_TYPE, amount).alias("debit"), value_when("client_type", CREDIT_TYPE, amount).alias("credit"))
    order = ["client_code", "date", "number"]
    dealt = billed.repartitionByRange(ranges, *order) if ranges else billed.repartitionByRange(*order)
    # Written once: the totals and the lines must see the same ranges.
    lines = dealt.withColumn("part", F.spark_partition_id()).withColumn("change", F.coalesce("debit", F.lit(0)) - F.coalesce("credit", F.lit(0))).checkpoint()

    keys = ["client_code", "part", "month"]
    totals = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("total"))
    earlier = lambda by, *order: Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *keys, F.coalesce(F.sum("n").over(earlier(["client_code", "month"], "part")), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("total").over(earlier(["client_code"], "part", "month")), F.lit(0)).alias("balance_before"))
    within = Window.partitionBy(*keys).orderBy("date", "number")
    line, running = F.row_number().over(within), F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0))
    return lines.withColumn("line", line).withColumn("balance", running).join(before, keys).select(
        "client_code", "month", (F.col("line") + F.col("lines_before")).alias("line"), "number", "date", "debit", "credit",
        (F.col("balance") + F.col("balance_before")).alias("balance"))


CLIENT_STATEMENTS_SQL = """
WITH l AS (SELECT * FROM stt_refined QUALIFY row_number() OVER (PARTITION BY number ORDER BY source_file DESC, date DESC,
             client_code DESC, client_type DESC, amount DESC, insertdate DESC) = 1),
b AS (SELECT client_code, CAST(date_trunc('month', date) AS DATE) AS month, number, date,
             CASE WHEN client_type = 'C' THEN CAST(amount AS BIGINT) END AS debit,
             CASE WHEN client_type = 'V' THEN CAST(amount AS BIGINT) END AS credit
      FROM l WHERE client_type IN ('C', 'V'))
SELECT client_code, month, row_number() OVER (PARTITION BY client_code, month ORDER BY date, number) AS line, number, date, debit, credit,
       CAST(sum(coalesce(debit, 0) - coalesce(credit, 0)) OVER (PARTITION BY client_code ORDER BY date, number ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM b
"""


def run_client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client's monthly statements with running balances, over latest versions."""
    return client_statements(latest_per_key(refined(spark, data_dir)))
