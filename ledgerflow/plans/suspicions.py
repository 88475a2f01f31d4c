"""Transactions and client codes to look at before billing: odd amounts, probable double billing, mistyped codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.running import middle_values
from ledgerflow.operators.versions import latest_per_key
from ledgerflow.plans.operator_jobs import refined
from ledgerflow.schema import CREDIT_TYPE, DEBIT_TYPE
from ledgerflow.session import shared_root

LATEST_SQL = """l AS (SELECT * FROM stt_refined QUALIFY row_number() OVER (PARTITION BY number ORDER BY source_file DESC, date DESC,
             client_code DESC, client_type DESC, amount DESC, insertdate DESC) = 1)"""


def unusual_amounts(latest: DataFrame, factor: float = 20, ranges: int | None = None) -> DataFrame:
    """Transactions whose amount lies further from their client's median than ``factor`` times the usual distance.

    ``median`` and ``deviation`` (the median distance from it) are exact. Where
    most amounts of a client are equal, ``deviation`` is 0 and every other amount
    is listed. Clients with one or two transactions have none. Medians are taken
    over distinct amounts with their counts, in whole numbers: twice the median
    and four times the deviation.
    """
    shared_root(latest.sparkSession)
    # Stored once: the medians, the deviations and the result each read the rows again.
    latest = latest.select("number", "client_code", "date", "amount").checkpoint()
    counts = latest.groupBy("client_code", F.col("amount").cast("bigint").alias("amount")).agg(F.count(F.lit(1)).alias("n"))
    medians = middle_values(counts, "client_code", "amount", ranges).select("client_code", "size", (F.col("lower") + F.col("upper")).alias("median2")).checkpoint()
    distance2 = F.abs(F.col("amount").cast("bigint") * 2 - F.col("median2"))
    distances = counts.join(medians, "client_code").select("client_code", distance2.alias("distance2"), "n")
    deviations = middle_values(distances, "client_code", "distance2", ranges).select("client_code", (F.col("lower") + F.col("upper")).alias("deviation4"))
    usual = medians.where("size > 2").join(deviations, "client_code")
    return latest.join(usual, "client_code").where(distance2 * 2 > F.col("deviation4") * F.lit(factor)).select(
        "number", "client_code", "date", "amount", (F.col("median2") / 2).alias("median"), (F.col("deviation4") / 4).alias("deviation"))


UNUSUAL_AMOUNTS_SQL = f"""
WITH {LATEST_SQL},
m AS (SELECT client_code, count(*) AS size, median(CAST(amount AS DOUBLE)) AS median FROM l GROUP BY client_code),
d AS (SELECT client_code, median(abs(amount - median)) AS deviation FROM l JOIN m USING (client_code) GROUP BY client_code)
SELECT number, client_code, date, amount, median, deviation FROM l JOIN m USING (client_code) JOIN d USING (client_code)
WHERE size > 2 AND abs(amount - median) > 20 * deviation
"""


def run_unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount lies far outside what their client usually sends."""
    return unusual_amounts(latest_per_key(refined(spark, data_dir)))


def double_billing(latest: DataFrame, max_days: int = 3) -> DataFrame:
    """Billed transactions with the same client, type and amount as another one at most ``max_days`` days away.

    Such transactions follow one another in groups, of which ``first_number`` is
    the earliest and ``transactions`` the size. Groups are formed over days: one
    row for each date of a client, type and amount, however many transactions it has.
    """
    billed = latest.where(F.col("client_type").isin(DEBIT_TYPE, CREDIT_TYPE) & (F.col("amount") != 0))
    same = ["client_code", "client_type", "amount"]
    days = billed.groupBy(*same, "date").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("first_number"))
    by_date = Window.partitionBy(*same).orderBy("date")
    near = F.datediff("date", F.lag("date").over(by_date)) <= max_days
    grouped = days.withColumn("start", F.when(near, 0).otherwise(1)).withColumn("group", F.sum("start").over(by_date))
    group = Window.partitionBy(*same, "group")
    found = grouped.select(*same, "date", F.sum("n").over(group).alias("transactions"),
                           F.min(F.struct("date", "first_number")).over(group)["first_number"].alias("first_number"))
    return billed.join(found.where("transactions > 1"), [*same, "date"]).select(
        "number", *same, "date", "first_number", "transactions")


DOUBLE_BILLING_SQL = f"""
WITH {LATEST_SQL},
b AS (SELECT *, CASE WHEN date - lag(date) OVER w <= 3 THEN 0 ELSE 1 END AS start FROM l
      WHERE client_type IN ('C', 'V') AND amount <> 0 WINDOW w AS (PARTITION BY client_code, client_type, amount ORDER BY date, number)),
g AS (SELECT *, sum(start) OVER (PARTITION BY client_code, client_type, amount ORDER BY date, number) AS grp FROM b)
SELECT number, client_code, client_type, amount, date, first_value(number) OVER (w ORDER BY date, number) AS first_number, count(*) OVER w AS transactions
FROM g WINDOW w AS (PARTITION BY client_code, client_type, amount, grp) QUALIFY count(*) OVER w > 1
"""


def run_double_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions probably billed twice under different numbers."""
    return double_billing(latest_per_key(refined(spark, data_dir)))


def client_code_typos(latest: DataFrame, min_ratio: float = 10) -> DataFrame:
    """Rare client codes one edit away from a code with at least ``min_ratio`` times as many transactions.

    An edit inserts, removes or replaces one character. Codes meet in what is
    left when one character goes: the longer of two codes then equals the
    shorter, and two codes that differ in one place are equal without it. Of the
    codes that meet without the same place, only those stay that are rare or
    frequent enough beside the others there, so equally frequent codes are never paired.
    """
    codes = latest.groupBy("client_code").agg(F.count(F.lit(1)).alias("n"))
    places = F.when(F.length("client_code") > 0, F.sequence(F.lit(1), F.length("client_code")))
    cut = codes.select("client_code", "n", F.explode(places).alias("place")).withColumn(
        "rest", F.expr("concat(substring(client_code, 1, place - 1), substring(client_code, place + 1))"))

    def pairs(rare, rare_n, likely, likely_n):
        return F.struct(F.col(rare).alias("client_code"), F.col(likely).alias("likely_code"), F.col(rare_n).alias("stt_count"), F.col(likely_n).alias("likely_count"))

    shorter = codes.select(F.col("client_code").alias("rest"), F.col("n").alias("shorter_n"))
    both_ways = F.array(pairs("client_code", "n", "rest", "shorter_n"), pairs("rest", "shorter_n", "client_code", "n"))
    inserted = cut.select("client_code", "n", "rest").distinct().join(shorter, "rest").select(F.explode(both_ways).alias("pair")).select("pair.*")

    meeting = Window.partitionBy("rest", "place")
    met = cut.withColumn("least", F.min("n").over(meeting)).withColumn("most", F.max("n").over(meeting))
    rare = met.where(F.col("most") >= F.col("n") * F.lit(min_ratio)).select("rest", "place", "client_code", F.col("n").alias("stt_count"))
    likely = met.where(F.col("n") >= F.col("least") * F.lit(min_ratio)).select("rest", "place", F.col("client_code").alias("likely_code"), F.col("n").alias("likely_count"))
    replaced = rare.join(likely, ["rest", "place"]).where("client_code <> likely_code").drop("rest", "place")
    found = inserted.unionByName(replaced)
    return found.where(F.col("likely_count") >= F.col("stt_count") * F.lit(min_ratio)).select("client_code", "likely_code", "stt_count", "likely_count")


CLIENT_CODE_TYPOS_SQL = f"""
WITH {LATEST_SQL}, c AS (SELECT client_code AS code, count(*) AS n FROM l GROUP BY client_code),
p AS (SELECT a.code AS client_code, b.code AS likely_code, a.n AS stt_count, b.n AS likely_count, length(a.code) AS la, length(b.code) AS lb FROM c a JOIN c b ON b.n >= 10 * a.n)
SELECT client_code, likely_code, stt_count, likely_count FROM p
WHERE client_code <> likely_code AND abs(la - lb) <= 1
  AND len(list_filter(range(1, greatest(la, lb) + 1), lambda i:
        (CASE WHEN la >= lb THEN left(client_code, i - 1) || substr(client_code, i + 1) ELSE client_code END)
      = (CASE WHEN lb >= la THEN left(likely_code, i - 1) || substr(likely_code, i + 1) ELSE likely_code END))) > 0
"""


def run_client_code_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare client codes one keystroke away from a much more frequent one."""
    return client_code_typos(latest_per_key(refined(spark, data_dir)))
