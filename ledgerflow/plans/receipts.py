"""Receipts for senders: what became of every row of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.clean import complete_condition
from ledgerflow.operators.versions import latest_per_key
from ledgerflow.plans import staging
from ledgerflow.plans.landing_jobs import landing_store
from ledgerflow.plans.refine import refine_transactions
from ledgerflow.schema import BUSINESS_COLUMNS, CREDIT_TYPE, DEBIT_TYPE, SOURCE_FILE
from ledgerflow.sources.landing import readable

COUNTS = ("rows", "incomplete", "superseded", "billed", "unbilled", "debit", "credit")


def file_receipts(files: DataFrame, folder: str = "landing") -> DataFrame:
    """For every file staging reads: its rows, and how many were dropped, superseded, left unbilled or billed.

    Every row counts once. Complete rows that are not the latest version of
    their number are ``superseded``, repeats included. ``debit`` and ``credit``
    total the billed amounts. A file without data rows has zeros throughout.
    """
    names = readable(files, folder).select(F.col("file_name").alias(SOURCE_FILE)).distinct()
    staged = staging.stage_rows(files, folder)
    if staged is None:
        return names.select(SOURCE_FILE, *[F.lit(0).cast("bigint").alias(c) for c in COUNTS])
    rows, transient = staged
    counts = rows.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(complete_condition(rows, BUSINESS_COLUMNS)).alias("complete"))
    debit, credit = F.col("client_type") == DEBIT_TYPE, F.col("client_type") == CREDIT_TYPE
    amount = F.col("amount").cast("bigint")
    picked = latest_per_key(refine_transactions(rows)).groupBy(SOURCE_FILE).agg(
        F.count_if(debit | credit).alias("billed"), F.count_if(~(debit | credit)).alias("unbilled"),
        F.sum(F.when(debit, amount)).alias("debit"), F.sum(F.when(credit, amount)).alias("credit"))
    joined = names.join(counts, SOURCE_FILE, "left").join(picked, SOURCE_FILE, "left").na.fill(0)
    receipts = joined.withColumn("incomplete", F.col("rows") - F.col("complete")).withColumn(
        "superseded", F.col("complete") - F.col("billed") - F.col("unbilled")).select(SOURCE_FILE, *COUNTS).checkpoint()
    staging.remove_own_folder(rows.sparkSession, transient)
    return receipts


def run_file_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A receipt for every landing file: rows dropped, superseded, unbilled and billed, with amounts."""
    return file_receipts(landing_store(spark, data_dir))
