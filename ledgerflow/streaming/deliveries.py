"""Senders whose files stayed away longer than usual, from the stream of landing files.

The tables name no sender, so a sender is what its file names begin with, up to the first digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.schema import LANDING_FILE_SCHEMA
from ledgerflow.session import run_folder
from ledgerflow.sources.landing import readable


def delivery_days(files: DataFrame, folder: str = "landing") -> DataFrame:
    """``sender`` and ``day`` of every file that staging reads; takes a table or a stream of landing files."""
    sender = F.lower(F.regexp_extract("file_name", "^[^0-9]*", 0))
    return readable(files.select("file_path", "file_name", "modified_at"), folder).select(sender.alias("sender"), F.to_date("modified_at").alias("day"))


def start_delivery_log(files: DataFrame, root: str, folder: str = "landing", trigger: dict | None = None) -> StreamingQuery:
    """Log each sender's delivery days under ``root`` as files arrive, every day once.

    A query started again with the same ``root`` goes on where the last one
    stopped; a file that arrives again adds nothing. The state holds one entry per sender and day.
    """
    days = delivery_days(files, folder).dropDuplicates(["sender", "day"])
    return days.writeStream.format("parquet").option("path", f"{root}/days").option("checkpointLocation", f"{root}/_checkpoints/days").trigger(
        **(trigger or {"availableNow": True})).start()


def logged_days(spark: SparkSession, root: str) -> DataFrame:
    """The delivery days logged under ``root``."""
    return spark.read.schema("sender string, day date").parquet(f"{root}/days")


def sender_gaps(days: DataFrame, factor: float = 2) -> DataFrame:
    """Times between a sender's deliveries that are longer than ``factor`` times its usual one.

    ``usual_days`` is the sender's median gap, the lower middle one of an even
    number. A sender whose last delivery lies further back than that from the
    latest one of any sender has a row with ``next_day`` NULL. A sender with one
    delivery day has no usual gap and no rows.
    """
    days = days.distinct()
    next_day = F.lead("day").over(Window.partitionBy("sender").orderBy("day"))
    gaps = days.withColumn("next_day", next_day).withColumn(
        "days", F.datediff(F.coalesce("next_day", days.agg(F.max("day")).scalar()), "day"))
    known = F.when(F.col("next_day").isNotNull(), F.col("days"))
    usual = gaps.select("sender", known.alias("gap")).groupBy("sender").agg(
        F.expr("percentile_disc(0.5) within group (order by gap)").cast("int").alias("usual_days"))
    return gaps.join(usual, "sender").where(F.col("days") > F.col("usual_days") * F.lit(factor)).select(
        "sender", F.col("day").alias("last_day"), "next_day", "days", "usual_days")


def run_sender_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders whose files stayed away longer than usual, with the landing store read as a stream."""
    # Written as a pattern, since a stream takes a plain path for a folder, and the table may be a single file.
    files = spark.readStream.schema(LANDING_FILE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/stt_file.parque[t]")
    root = run_folder(spark, "deliveries")
    start_delivery_log(files, root).awaitTermination()
    return sender_gaps(logged_days(spark, root))
