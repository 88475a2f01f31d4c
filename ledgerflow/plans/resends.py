"""Pairs of source files of which one largely repeats the other.

A resend under a greater name silently undoes the corrections made in between.

Files are compared by their distinct entries. Entries that occur in exactly the
same files form one class with a weight, so that a file is a short list of
classes: what it shares with its resend is one of them, however long, and what
only it holds is another. To share enough with any other file, a file must
share one of its rarest classes with it; only files that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.operator_jobs import refined
from ledgerflow.schema import BUSINESS_COLUMNS, SOURCE_FILE
from ledgerflow.session import shared_root


def file_classes(rows: DataFrame) -> DataFrame:
    """Each file's classes of entries: ``file``, ``class``, ``weight`` (entries) and ``files`` (that hold the class)."""
    shared_root(rows.sparkSession)
    entries = rows.select(F.col(SOURCE_FILE).alias("file"), F.struct(*BUSINESS_COLUMNS).alias("entry")).distinct()
    # Two combined hashes of its files stand for the set of files that hold an entry.
    holders = entries.groupBy("entry").agg(F.bit_xor(F.xxhash64("file")).alias("h1"), F.bit_xor(F.xxhash64(F.lit(1), "file")).alias("h2"), F.count(F.lit(1)).alias("files"))
    kinds = holders.groupBy("h1", "h2", "files").agg(F.count(F.lit(1)).alias("weight"), F.min("entry").alias("entry"))
    return entries.join(kinds.withColumn("class", F.xxhash64("h1", "h2", "files")), "entry").select("file", "class", "weight", "files").checkpoint()


def resent_files(rows: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Pairs of files that share at least ``min_share`` of the entries of the one that has fewer.

    An entry is a distinct (number, date, client_code, amount, client_type) of a
    file; repeated rows and other columns change nothing. Each pair appears
    once, the smaller name first.
    """
    classes = file_classes(rows)
    sizes = classes.groupBy("file").agg(F.sum("weight").alias("entries"))
    sized = classes.join(sizes, "file")
    # Of a file's entries, ordered from rare to frequent, the first ones beyond what it may lack.
    order = Window.partitionBy("file").orderBy("files", "class").rowsBetween(Window.unboundedPreceding, -1)
    need = F.ceil(F.col("entries") * F.lit(min_share) - F.lit(1e-9))
    rare = sized.withColumn("before", F.coalesce(F.sum("weight").over(order), F.lit(0))).where(F.col("before") <= F.col("entries") - need)
    a = rare.where("files > 1").select("class", F.col("file").alias("a"), F.col("entries").alias("entries_a"))
    b = sized.where("files > 1").select("class", F.col("file").alias("b"), F.col("entries").alias("entries_b"))
    smaller = (F.col("entries_a") < F.col("entries_b")) | ((F.col("entries_a") == F.col("entries_b")) & (F.col("a") < F.col("b")))
    met = a.join(b, "class").where(smaller).select("a", "b", "entries_a", "entries_b").distinct()

    held = classes.where("files > 1")
    common = met.join(held.select(F.col("file").alias("a"), "class", "weight"), "a").join(held.select(F.col("file").alias("b"), "class"), ["b", "class"])
    shared = common.groupBy("a", "b", "entries_a", "entries_b").agg(F.sum("weight").alias("shared"))
    first = F.col("a") < F.col("b")
    return shared.where(F.col("shared") >= F.col("entries_a") * F.lit(min_share)).select(
        F.least("a", "b").alias("first_file"), F.greatest("a", "b").alias("last_file"),
        F.when(first, F.col("entries_a")).otherwise(F.col("entries_b")).alias("first_entries"),
        F.when(first, F.col("entries_b")).otherwise(F.col("entries_a")).alias("last_entries"),
        "shared", (F.col("shared") / F.col("entries_a")).alias("share"))


RESENT_FILES_SQL = """
WITH e AS (SELECT DISTINCT source_file AS f, number, date, client_code, amount, client_type FROM stt_refined),
n AS (SELECT f, count(*) AS n FROM e GROUP BY f),
s AS (SELECT a.f AS fa, b.f AS fb, count(*) AS shared FROM e a JOIN e b USING (number, date, client_code, amount, client_type)
      WHERE a.f < b.f GROUP BY a.f, b.f)
SELECT fa AS first_file, fb AS last_file, x.n AS first_entries, y.n AS last_entries, shared, shared / least(x.n, y.n) AS share
FROM s JOIN n x ON x.f = fa JOIN n y ON y.f = fb WHERE shared / least(x.n, y.n) >= 0.5
"""


def run_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of source files where one repeats at least half of the other."""
    return resent_files(refined(spark, data_dir))
