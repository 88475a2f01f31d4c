"""Refined table to the daily billing mart, and the jobs that publish it.

Keep the latest version of each transaction (greatest file name), then report
per date, client and hidden client type the count of transactions and their
debit (type C) or credit (type V) total, stamped with the publication time.

Physical plan: one shuffle of refined rows by ``number`` (after a map-side
top-1 per number), one hash aggregation by group, then one range exchange
of the (small) aggregated rows by (date, client_code) that serves both the
group-count window and the report order. Nothing is filtered
before the latest version is chosen: a newer version can move a transaction
to another date, client or type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.casts import utc_instant
from ledgerflow.operators.billing import mart_from_latest, sort_report
from ledgerflow.operators.types import conform_types_wide
from ledgerflow.operators.versions import latest_per_key
from ledgerflow.plans.layers import layer_location
from ledgerflow.plans.operator_jobs import (
    REPORT_AS_OF_JAKARTA, published, refined, staged,
)
from ledgerflow.plans.refine import REFINE_TRANSACTIONS_SQL, refine_transactions
from ledgerflow.sources.sinks import materialize_table, promote_table

# Table names of the layers, as ``layer.table``.
REFINED_TABLE = "refine.stt_refined"
MART_BUILD_TABLE = "refine.billing_mart_build"
MART_TABLE = "dmart.billing_mart"


def billing_mart_rows(refined_rows: DataFrame, as_of=None) -> DataFrame:
    """The billing mart's rows in no particular order, for writing to a table
    (which keeps no order anyway)."""
    return mart_from_latest(latest_per_key(refined_rows), as_of)


def billing_mart(refined_rows: DataFrame, as_of=None, collation: str | None = None) -> DataFrame:
    """Daily billing per client and hidden type, sorted by date then client code."""
    latest = latest_per_key(refined_rows, collation=collation)
    if collation:
        return sort_report(mart_from_latest(latest, as_of), collation=collation)
    return mart_from_latest(latest, as_of, ordered=True)


def mart_sql(source: str, stamp: str = REPORT_AS_OF_JAKARTA) -> str:
    """The billing mart in SQL over a refined relation ``source``."""
    return f"""
WITH l AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY source_file DESC, date DESC,
          client_code DESC, client_type DESC, amount DESC, insertdate DESC) = 1),
g AS (SELECT date, client_code, client_type, insertdate, count(*) AS n, sum(amount) AS total
      FROM l GROUP BY date, client_code, client_type, insertdate)
SELECT date, client_code,
       CAST(sum(n) OVER (PARTITION BY date, client_code, client_type) AS BIGINT) AS stt_count,
       CAST(CASE WHEN client_type = 'C' THEN total END AS BIGINT) AS debit,
       CAST(CASE WHEN client_type = 'V' THEN total END AS BIGINT) AS credit,
       insertdate, TIMESTAMP '{stamp}' AS updatedate
FROM g ORDER BY date, client_code
"""


BILLING_MART_SQL = mart_sql("stt_refined")


def publish_billing_mart(spark: SparkSession, refined_rows: DataFrame, as_of=None,
                         target: str = MART_TABLE) -> DataFrame:
    """Build the mart and replace table ``target`` with it; return it in report order."""
    materialize_table(billing_mart_rows(refined_rows, as_of), target,
                      layer_location(spark, target.split(".")[0]))
    return sort_report(spark.table(target))


def run_billing_mart(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Publish the billing mart of the refined table and deliver it in date, client order."""
    return publish_billing_mart(spark, refined(spark, data_dir), as_of)


def refresh_billing(spark: SparkSession, staged_rows: DataFrame, as_of=None,
                    refined_table: str = REFINED_TABLE, build_table: str = MART_BUILD_TABLE,
                    mart_table: str = MART_TABLE) -> DataFrame:
    """Rebuild the refined table from a staging snapshot, then build and publish the mart.

    Each table is replaced only after its new content is complete; the mart is
    built in a transient table of the refine layer, promoted to the mart layer
    with the wide publishing types, and the transient table is dropped after
    the copy. A failed step leaves every earlier table as it was.
    """
    instant = utc_instant(as_of)
    refine_layer = layer_location(spark, refined_table.split(".")[0])
    materialize_table(refine_transactions(staged_rows, instant), refined_table, refine_layer)
    materialize_table(billing_mart_rows(spark.table(refined_table), instant), build_table,
                      layer_location(spark, build_table.split(".")[0]))
    promote_table(spark, build_table, mart_table, conform=conform_types_wide,
                  layer_location=layer_location(spark, mart_table.split(".")[0]))
    return sort_report(spark.table(mart_table))


REFRESH_BILLING_SQL = mart_sql(f"({REFINE_TRANSACTIONS_SQL})")


def run_refresh_billing(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Refine the staging snapshot and publish its billing mart."""
    return refresh_billing(spark, staged(spark, data_dir), as_of)


def upsert_published_mart(published_rows: DataFrame, fresh: DataFrame) -> DataFrame:
    """Published rows of dates the fresh mart does not cover, plus every fresh row
    (as a query; ``upsert_published_by_date`` applies it to a stored table).

    Whole dates are replaced: a covered date loses all its published rows, even
    for clients missing from the fresh mart. The covered dates are found with a
    left-anti join on ``date``; the distinct dates of a mart are few (one per
    day), so Spark may broadcast them after measuring them at run time.
    """
    covered = fresh.select("date").distinct()
    kept = published_rows.join(covered, "date", "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


UPSERT_PUBLISHED_MART_SQL = f"""
WITH fresh AS ({BILLING_MART_SQL})
SELECT * FROM fresh
UNION ALL
SELECT * FROM billing_published WHERE date NOT IN (SELECT date FROM fresh)
"""


def write_published_by_date(rows: DataFrame, path: str) -> None:
    """Write a published mart as a new table partitioned by ``date``.

    Rows are first dealt out in ranges of date and client, so that a task writes
    to few dates and a large date is still shared by several tasks.
    """
    rows.repartitionByRange("date", "client_code").write.mode("errorifexists").partitionBy("date").parquet(path)


def upsert_published_by_date(fresh: DataFrame, path: str) -> None:
    """Replace, in the date-partitioned published mart at ``path``, exactly the dates of ``fresh``.

    Dynamic partition overwrite stages the new files and swaps in only the
    partitions of the fresh dates when the job commits; every other date is
    left as it is, and a job that fails before committing changes nothing.
    Running it again with the same rows gives the same table.
    """
    (fresh.repartitionByRange("date", "client_code").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """A date-partitioned published mart with the mart's column order and types."""
    from ledgerflow.schema import MART_SCHEMA
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*MART_SCHEMA.fieldNames())


def run_upsert_published_mart(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Merge a fresh mart of the refined table into the published billing table.

    The published table is kept partitioned by date; the fresh mart replaces
    the partitions of the dates it covers and nothing else.
    """
    from ledgerflow.session import run_folder
    path = f"{run_folder(spark, 'published')}/billing_published"
    write_published_by_date(published(spark, data_dir), path)
    upsert_published_by_date(billing_mart_rows(refined(spark, data_dir), as_of), path)
    return read_published(spark, path)


def merge_latest_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of versions into a latest-version-per-number table.

    The batch row wins when its number is new or its file name is greater than
    or equal to the current one; otherwise the current row stays with its own
    insertdate. Both sides are reduced to one row per number first, then
    combined with a full outer join on ``number``; re-applying the same batch
    changes nothing.
    """
    cur = latest_per_key(current)
    new = latest_per_key(batch)
    cols = cur.columns
    joined = cur.alias("c").join(new.alias("b"), F.col("c.number") == F.col("b.number"), "full_outer")
    take_batch = F.col("b.number").isNotNull() & (
        F.col("c.number").isNull() | (F.col("b.source_file") >= F.col("c.source_file")))
    return joined.select(*[F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
                           for c in cols])


MERGE_LATEST_VERSIONS_SQL = f"""
WITH c AS (SELECT * FROM stt_refined
           QUALIFY row_number() OVER (PARTITION BY number ORDER BY source_file DESC, date DESC,
                   client_code DESC, client_type DESC, amount DESC, insertdate DESC) = 1),
b AS (SELECT * FROM ({REFINE_TRANSACTIONS_SQL})
      QUALIFY row_number() OVER (PARTITION BY number ORDER BY source_file DESC, date DESC,
              client_code DESC, client_type DESC, amount DESC, insertdate DESC) = 1)
SELECT b.* FROM b LEFT JOIN c USING (number) WHERE c.number IS NULL OR b.source_file >= c.source_file
UNION ALL
SELECT c.* FROM c LEFT JOIN b USING (number) WHERE b.number IS NULL OR b.source_file < c.source_file
"""


# Hash buckets of the latest-version state table; a batch rewrites only the buckets it touches.
STATE_BUCKETS = 256


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("number"), F.lit(buckets)).cast("int")


def write_latest_state(rows: DataFrame, state_path: str, buckets: int = STATE_BUCKETS) -> None:
    """Write a latest-version state table from scratch, partitioned by hash bucket of ``number``."""
    latest_per_key(rows).withColumn("bucket", _bucket(buckets)).write.mode("errorifexists") \
        .partitionBy("bucket").parquet(state_path)


def merge_into_latest_state(spark: SparkSession, state_path: str, batch: DataFrame,
                            buckets: int = STATE_BUCKETS) -> int:
    """Apply a batch of versions to the state table at ``state_path`` by key.

    Only the hash buckets holding the batch's numbers are read (partition
    pruning on the small set of touched buckets), merged with
    ``merge_latest_versions``, staged once in the shared checkpoint folder
    (a path being read cannot be overwritten in the same job) and written
    back with dynamic partition overwrite, which replaces just those buckets.
    Applying the same batch again changes nothing, so a rerun after a failure
    converges. Returns the number of buckets rewritten.
    """
    from ledgerflow.session import run_folder
    new = latest_per_key(batch).withColumn("bucket", _bucket(buckets))
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    if not touched:
        return 0
    current = spark.read.parquet(state_path).where(F.col("bucket").isin(touched)).drop("bucket")
    merged = merge_latest_versions(current, new.drop("bucket")).withColumn("bucket", _bucket(buckets))
    staged_at = run_folder(spark, "latest-state-merge")
    merged.write.mode("errorifexists").partitionBy("bucket").parquet(staged_at)
    (spark.read.parquet(staged_at).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(state_path))
    return len(touched)


def run_merge_latest_versions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Upsert the refined staging snapshot into the latest versions of the refined table.

    The state table is first built from the refined table's latest versions,
    then updated by key with the refined snapshot; the state is read back.
    """
    from ledgerflow.session import run_folder
    state_path = f"{run_folder(spark, 'latest-state')}/stt_latest"
    write_latest_state(refined(spark, data_dir), state_path)
    merge_into_latest_state(spark, state_path, refine_transactions(staged(spark, data_dir), as_of))
    return spark.read.parquet(state_path).drop("bucket")
