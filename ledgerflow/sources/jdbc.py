"""Relational database extract and load.

``scan_jdbc`` extracts a whole table in parallel ranges of a numeric, date or
timestamp column. Spark's range split sends values below the lower bound and
NULLs to the first range and values from the upper bound on to the last, so
no row is dropped or repeated whatever the bounds. Zone-less timestamps are
read as ``TIMESTAMP_NTZ`` so that they keep their wall-clock value.

``write_jdbc`` loads rows into a side table with Spark's parallel batched
inserts, then swaps the side table in within one database transaction: the
old target is dropped and the side table renamed. Readers see the complete
old or the complete new table, and a failed load leaves the old table as it
was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Statement that renames a table, per database family.
RENAME_STATEMENTS = {
    "postgresql": "ALTER TABLE {side} RENAME TO {target_name}",
    "derby": "RENAME TABLE {side} TO {target_name}",
}


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> tuple[DataFrame, Observation]:
    """The whole table, read in ``num_partitions`` parallel ranges of ``partition_column``.

    Returns the rows and an observation whose ``rows`` metric holds the number
    of rows extracted once the result has been consumed.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    obs = Observation(f"jdbc_extract_{uuid.uuid4().hex[:8]}")
    return reader.load().observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _connection(spark: SparkSession, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    return jvm.java.sql.DriverManager.getConnection(url, props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               family: str = "postgresql", batch_size: int = 10_000) -> int:
    """Replace ``table`` with the rows of ``df``; returns the rows written.

    The rows go to a side table first (parallel inserts, one connection per
    task). Only when that load succeeded is the target dropped and the side
    table renamed to it, in one transaction on one connection.
    """
    properties = dict(properties or {})
    schema_prefix, _, target_name = table.rpartition(".")
    side = f"{schema_prefix + '.' if schema_prefix else ''}{target_name}__incoming_{uuid.uuid4().hex[:8]}"
    obs = Observation(f"jdbc_load_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format("jdbc").option("url", url).option("dbtable", side) \
        .option("batchsize", str(batch_size)).mode("errorifexists")
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
    conn = _connection(df.sparkSession, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        meta = conn.getMetaData()
        exists = meta.getTables(None, schema_prefix or None, target_name, None).next() or \
            meta.getTables(None, (schema_prefix or "").upper() or None, target_name.upper(), None).next()
        if exists:
            stmt.executeUpdate(f"DROP TABLE {table}")
        stmt.executeUpdate(RENAME_STATEMENTS[family].format(side=side, target_name=target_name))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return int(obs.get["rows"])
