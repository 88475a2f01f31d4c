"""Withdraw faulty source files from every layer, so that the versions they had replaced count again.

The staging snapshot and the refined table are kept in parts by file name, the
billing mart by date. A withdrawal rewrites only the parts that hold rows of
the files, and only the dates whose billing changes.

All new parts are written before the first one is swapped in. The mart is
swapped first and the staging snapshot last: a run that fails on the way leaves
every layer readable, and the next run still finds what is left to do.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.billing import mart_from_latest
from ledgerflow.operators.versions import latest_per_key
from ledgerflow.plans.layers import layer_location
from ledgerflow.plans.operator_jobs import refined, staged
from ledgerflow.schema import MART_KEYS, SOURCE_FILE, VERSION_TIEBREAK
from ledgerflow.session import run_folder
from ledgerflow.sources.partitions import PartitionChange, create_partitioned_table

# Parts of the staging snapshot and the refined table; all rows of a file lie in one part.
FILE_PARTS = 64
PART = "file_part"


@dataclass
class BillingTables:
    """Names of the three layer tables, partitioned as ``create_billing_tables`` does."""
    staged: str
    refined: str
    mart: str


def create_billing_tables(spark: SparkSession, staged_rows: DataFrame, refined_rows: DataFrame, tables: BillingTables,
                          as_of=None, parts: int = FILE_PARTS) -> None:
    """Write the layers as tables that withdrawals can change part by part."""
    part = F.pmod(F.xxhash64(SOURCE_FILE), F.lit(parts)).cast("int")
    for rows, name in ((staged_rows, tables.staged), (refined_rows, tables.refined)):
        create_partitioned_table(rows.withColumn(PART, part), name, PART, layer_location(spark, name.split(".")[0]))
    mart = mart_from_latest(latest_per_key(refined_rows), as_of)
    create_partitioned_table(mart, tables.mart, "date", layer_location(spark, tables.mart.split(".")[0]))


def billing_changes(refined_rows: DataFrame, withdrawn: Column) -> DataFrame:
    """Groups whose number or total of latest versions changes once the ``withdrawn`` rows are gone.

    One aggregation per number finds both its latest version and the latest of
    the rows that stay, which may be the runner-up or none. It combines rows
    before the shuffle, so a number with very many versions costs one row per task.
    """
    version = F.struct(SOURCE_FILE, *VERSION_TIEBREAK)
    latest = refined_rows.groupBy("number").agg(F.max(version).alias("before"), F.max(F.when(~withdrawn, version)).alias("after"))

    def side(name: str, before: int) -> Column:
        return F.struct(*[F.col(f"{name}.{c}").alias(c) for c in (*MART_KEYS, "amount")], F.lit(before).alias("before"))

    sides = latest.select(F.explode(F.array(side("before", 1), F.when(F.col("after").isNotNull(), side("after", 0)))).alias("x")).where("x is not null").select("x.*")
    amount = F.col("amount").cast("bigint")
    changes = sides.groupBy(*MART_KEYS).agg(
        F.count_if(F.col("before") == 1).alias("count_before"), F.count_if(F.col("before") == 0).alias("count_after"),
        F.sum(F.when(F.col("before") == 1, amount).otherwise(0)).alias("amount_before"),
        F.sum(F.when(F.col("before") == 0, amount).otherwise(0)).alias("amount_after"))
    return changes.where("count_before <> count_after or amount_before <> amount_after")


def withdraw_files(spark: SparkSession, tables: BillingTables, names: Sequence[str], as_of=None) -> DataFrame:
    """Remove all rows of the files ``names`` from every layer; return the groups whose billing changed.

    Rows of other files stay as they are, repeated ones included. Withdrawing
    the same files again changes nothing and returns no rows.
    """
    withdrawn = F.col(SOURCE_FILE).isin(list(names))
    refined_rows = spark.table(tables.refined)
    report = run_folder(spark, "withdrawal")
    billing_changes(refined_rows, withdrawn).write.mode("errorifexists").parquet(report)
    changes = spark.read.parquet(report)

    # A version may leave a group for another one with equal totals, which still changes the mart's load times.
    affected = refined_rows.where(withdrawn).select("number").distinct()
    moved = refined_rows.join(affected, "number", "left_semi").select("date").distinct()
    dates = [row["date"] for row in moved.collect()]
    mart = mart_from_latest(latest_per_key(refined_rows.where(~withdrawn).drop(PART)), as_of)
    steps = [PartitionChange(mart, tables.mart, "date", dates)]
    for name in (tables.refined, tables.staged):
        rows = spark.table(name)
        parts = [row[PART] for row in rows.where(withdrawn).select(PART).distinct().collect()]
        steps.append(PartitionChange(rows.where(~F.coalesce(withdrawn, F.lit(False))), name, PART, parts))
    for step in steps:
        step.apply()
    return changes


WITHDRAW_FILES_SQL = """
WITH v AS (SELECT *, contains(source_file, '_20251215_') AS gone FROM stt_refined),
b AS (SELECT date, client_code, client_type, count(*) AS n, sum(amount) AS total FROM (
        SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY number ORDER BY source_file DESC, date DESC,
          client_code DESC, client_type DESC, amount DESC, insertdate DESC) = 1) GROUP BY ALL),
a AS (SELECT date, client_code, client_type, count(*) AS n, sum(amount) AS total FROM (
        SELECT * FROM v WHERE NOT gone QUALIFY row_number() OVER (PARTITION BY number ORDER BY source_file DESC, date DESC,
          client_code DESC, client_type DESC, amount DESC, insertdate DESC) = 1) GROUP BY ALL)
SELECT date, client_code, client_type, coalesce(b.n, 0) AS count_before, coalesce(a.n, 0) AS count_after,
       CAST(coalesce(b.total, 0) AS BIGINT) AS amount_before, CAST(coalesce(a.total, 0) AS BIGINT) AS amount_after
FROM b FULL JOIN a USING (date, client_code, client_type)
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0) OR coalesce(b.total, 0) <> coalesce(a.total, 0)
"""


def run_withdraw_files(spark: SparkSession, data_dir: str, as_of=None, day: str = "20251215") -> DataFrame:
    """Withdraw one day's files from copies of the layers, and report the billing groups that change."""
    run_id = uuid.uuid4().hex[:12]
    tables = BillingTables(*(f"withdrawal.{table}_{run_id}" for table in ("staged", "refined", "mart")))
    layers = staged(spark, data_dir), refined(spark, data_dir)
    create_billing_tables(spark, *layers, tables, as_of)
    names = layers[0].select(SOURCE_FILE).union(layers[1].select(SOURCE_FILE)).where(F.contains(SOURCE_FILE, F.lit(f"_{day}_"))).distinct()
    return withdraw_files(spark, tables, [row[SOURCE_FILE] for row in names.collect()], as_of)
