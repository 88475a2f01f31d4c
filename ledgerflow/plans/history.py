"""What billing held at which time: the history of every transaction, and month-end postings.

Both follow the landing files in the order of their arrival. At any time a
transaction's latest version is the one from the greatest file name that has
arrived by then.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.periods import latest_changes, value_periods
from ledgerflow.plans import staging
from ledgerflow.plans.refine import refine_transactions
from ledgerflow.schema import CREDIT_TYPE, DEBIT_TYPE, SOURCE_FILE
from ledgerflow.session import read_table, run_folder
from ledgerflow.sources.landing import readable
from ledgerflow.sources.sinks import path_exists

BILLED_VALUES = ("date", "client_code", "amount", "client_type")

POSTING_SCHEMA = T.StructType([
    T.StructField("close_month", T.DateType()),
    T.StructField("billing_month", T.DateType()),
    T.StructField("client_code", T.StringType()),
    T.StructField("stt_count", T.LongType()),
    T.StructField("debit", T.LongType()),
    T.StructField("credit", T.LongType()),
])


def with_arrival(refined_rows: DataFrame, files: DataFrame, folder: str = "landing") -> DataFrame:
    """Refined rows with ``arrived_at``, the time at which their file arrived."""
    arrivals = readable(files.select("file_path", "file_name", "modified_at"), folder)
    return refined_rows.join(arrivals.select(F.substring("file_name", 1, 256).alias(SOURCE_FILE), F.col("modified_at").alias("arrived_at")), SOURCE_FILE)


def transaction_history(arrived: DataFrame) -> DataFrame:
    """Per transaction, the periods in which billing held the same values for it.

    The periods of a number have no gaps or overlaps: those that hold a time
    ``t`` are the latest versions over the rows that had arrived by ``t``.
    """
    periods = value_periods(latest_changes(arrived, "arrived_at"), "arrived_at", BILLED_VALUES)
    return periods.select("number", "valid_from", "valid_to", *[F.col(f"current.{c}").alias(c) for c in (*BILLED_VALUES, SOURCE_FILE)])


def month_end_postings(arrived: DataFrame) -> DataFrame:
    """What each month's close adds to the billing of every month and client.

    A close covers all rows that arrived before the next month began. A
    transaction whose latest version changed since the previous close is taken
    back from where it was posted and posted anew, so the postings of all closes
    add up to the billing over all rows. Differences of zero are left out.
    """
    month = F.trunc("arrived_at", "month").alias("close_month")
    changes = latest_changes(arrived.select("*", month), "close_month")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("current").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("previous").alias("row")))
    posted = changes.select("close_month", F.explode(signed).alias("x")).where("x.row is not null").select("close_month", "x.sign", "x.row.*")
    amount = F.col("sign") * F.col("amount").cast("bigint")

    def total(code: str):
        return F.sum(F.when(F.col("client_type") == code, amount).otherwise(F.lit(0)))

    sums = posted.groupBy("close_month", F.trunc("date", "month").alias("billing_month"), "client_code").agg(
        F.sum("sign").alias("stt_count"), total(DEBIT_TYPE).alias("debit"), total(CREDIT_TYPE).alias("credit"))
    return sums.where("stt_count <> 0 or debit <> 0 or credit <> 0")


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; every close is a partition of it."""
    return spark.read.schema(POSTING_SCHEMA).parquet(path).select(*POSTING_SCHEMA.fieldNames())


def post_month_ends(arrived: DataFrame, path: str, until: date | None = None) -> DataFrame:
    """Add to the ledger at ``path`` the closes it lacks, up to and without the month that begins at ``until``.

    Closes are only ever added, after the last one posted: earlier ones are
    neither read again nor rewritten. The write adds all its closes or none, so
    a run that failed can simply be repeated.
    """
    spark, postings = arrived.sparkSession, month_end_postings(arrived)
    if until is not None:
        postings = postings.where(F.col("close_month") < F.lit(until))
    last = read_postings(spark, path).agg(F.max("close_month")).first()[0] if path_exists(spark, path) else None
    if last is not None:
        postings = postings.where(F.col("close_month") > F.lit(last))
    postings.repartition("close_month").write.mode("append").partitionBy("close_month").parquet(path)
    return read_postings(spark, path)


def _from_landing(spark: SparkSession, data_dir: str, as_of, write) -> None:
    """Stage and refine the landing files, pass the rows with their arrival to ``write``, then remove the parsed records."""
    files = read_table(spark, data_dir, "stt_file")
    found = staging.stage_rows(files)
    if found is None:
        raise RuntimeError("no usable landing file")
    rows, transient = found
    write(with_arrival(refine_transactions(rows, as_of), files))
    staging.remove_own_folder(spark, transient)


def run_transaction_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Which values billing held for every transaction during which period, as files arrived."""
    path = run_folder(spark, "history")
    _from_landing(spark, data_dir, as_of, lambda rows: transaction_history(rows).write.parquet(path))
    return spark.read.parquet(path)


def run_month_end_postings(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each month's close, with late files and corrections booked as differences."""
    path = run_folder(spark, "postings")
    _from_landing(spark, data_dir, as_of, lambda rows: post_month_ends(rows, path))
    return read_postings(spark, path)
