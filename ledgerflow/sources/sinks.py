"""Writers for the layers that never expose a partial result.

Spark's ``mode("overwrite")`` removes the old data before the new data is
complete, so a failed job would leave nothing. The replacing writers here
write the new data beside the old and swap it in only after the write
succeeded:

* Parquet snapshots are folders. The new snapshot is written to a sibling
  folder, the current one is renamed aside (kept as ``<path>.replaced-<id>``
  for the operator's retention policy) and the new one renamed into place.
* Catalog tables are written as a side table, then renamed into place; the
  replaced table is kept as ``<table>__replaced_<id>`` for the operator's
  retention policy.

``write_rows_appended`` adds files to a snapshot (a job commits all its files
or none), and ``write_delimited`` exports to a new folder. Each writer counts
the rows it writes with an observation on the same job, not a second pass.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_fs(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path, JVM view) for ``path`` on whatever filesystem it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    fs, src, jvm = hadoop_fs(spark, source)
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


@dataclass
class WriteReport:
    """What a replacing write did."""
    target: str
    rows_written: int
    replaced: str | None = None


def _count_while_writing(df: DataFrame, label: str):
    """Attach an observation that counts rows as the write runs (no extra pass)."""
    from pyspark.sql import Observation
    obs = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_parquet_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> WriteReport:
    """Replace the snapshot folder ``path`` with ``df`` in one columnar write.

    Readers of ``path`` see the complete previous snapshot until the new one is
    complete; if the write or the swap fails, ``path`` holds the previous one.
    """
    spark = df.sparkSession
    run_id = f"{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
    incoming = f"{path.rstrip('/')}.incoming-{run_id}"
    observed, obs = _count_while_writing(df, "snapshot")
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(incoming)
    replaced = None
    if path_exists(spark, path):
        replaced = f"{path.rstrip('/')}.replaced-{run_id}"
        rename_path(spark, path, replaced)
    try:
        rename_path(spark, incoming, path)
    except Exception:
        if replaced:
            rename_path(spark, replaced, path)
        raise
    return WriteReport(path, int(obs.get["rows"]), replaced)


def write_rows_appended(df: DataFrame, path: str) -> WriteReport:
    """Add ``df`` to the Parquet folder ``path`` as new files; the job commits all of them or none."""
    observed, obs = _count_while_writing(df, "append")
    observed.write.mode("append").parquet(path)
    return WriteReport(path, int(obs.get["rows"]))


def ensure_layer(spark: SparkSession, layer: str, location: str | None = None) -> None:
    """Create the layer (a catalog database) if it is missing."""
    if not spark.catalog.databaseExists(layer):
        clause = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`{clause}")


def materialize_table(df: DataFrame, name: str, layer_location: str | None = None) -> WriteReport:
    """Rebuild table ``layer.table`` in full from ``df``.

    The rows go to a side table first; the target is replaced only after the
    side table is complete, so readers see the old or the new table and a
    failed query or write leaves the old table as it was. The replaced table
    is renamed aside, not dropped.
    """
    spark = df.sparkSession
    layer, table = name.split(".", 1)
    ensure_layer(spark, layer, layer_location)
    run_id = uuid.uuid4().hex[:12]
    side = f"`{layer}`.`{table}__incoming_{run_id}`"
    observed, obs = _count_while_writing(df, "table")
    try:
        observed.write.format("parquet").mode("errorifexists").saveAsTable(side)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {side}")
        raise
    target = f"`{layer}`.`{table}`"
    replaced = None
    if spark.catalog.tableExists(name):
        replaced = f"`{layer}`.`{table}__replaced_{run_id}`"
        spark.sql(f"ALTER TABLE {target} RENAME TO {replaced}")
    try:
        spark.sql(f"ALTER TABLE {side} RENAME TO {target}")
    except Exception:
        if replaced:
            spark.sql(f"ALTER TABLE {replaced} RENAME TO {target}")
        raise
    return WriteReport(name, int(obs.get["rows"]), replaced)


def promote_table(spark: SparkSession, source: str, target: str,
                  conform=None, layer_location: str | None = None) -> WriteReport:
    """Copy table ``source`` into ``target`` (another layer) and drop ``source`` after success.

    ``conform`` may map the source rows to the target schema first. If the copy
    fails, both the source and the previous target remain unchanged.
    """
    rows = spark.table(source)
    if conform is not None:
        rows = conform(rows)
    report = materialize_table(rows, target, layer_location)
    spark.sql(f"DROP TABLE IF EXISTS {source}")
    return report


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A layer table by its qualified name."""
    return spark.table(name)


# Delimited export dialect: tab separated, no header, \N for NULL, fields holding a
# tab, quote or line break enclosed in double quotes with inner quotes doubled,
# blanks kept.
DELIMITED_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_delimited(df: DataFrame, path: str) -> WriteReport:
    """Export ``df`` as headerless tab-separated files for bulk loading elsewhere.

    Each task writes its own part file, so the export is as parallel as the data.
    """
    observed, obs = _count_while_writing(df, "delimited")
    observed.write.mode("errorifexists").options(**DELIMITED_OPTIONS).csv(path)
    return WriteReport(path, int(obs.get["rows"]))


def read_delimited(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by ``write_delimited`` with the given schema."""
    opts = dict(DELIMITED_OPTIONS)
    opts.pop("lineSep")
    return spark.read.options(**opts).option("multiLine", "true").schema(schema).csv(path)
