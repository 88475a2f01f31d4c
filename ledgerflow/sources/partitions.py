"""Catalog tables of which single partitions are replaced while readers keep the old or see the new ones.

A partition's new rows are written to a folder of their own. Pointing the
partition to that folder is one change of metadata, so no reader ever finds it
empty or half written, and all other partitions keep their files. The folders
that partitions pointed to before stay for the operator's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import run_folder
from ledgerflow.sources.sinks import ensure_layer, hadoop_fs


def create_partitioned_table(df: DataFrame, name: str, by: str, layer_location: str | None = None) -> None:
    """Write ``df`` as the new table ``layer.table`` with a partition for each value of ``by``."""
    ensure_layer(df.sparkSession, name.split(".")[0], layer_location)
    df.repartition(by, F.pmod(F.xxhash64(*df.columns), F.lit(8))).write.mode("errorifexists").partitionBy(by).saveAsTable(name)


class PartitionChange:
    """New content of some partitions of a table: written at once, seen by readers after ``apply``."""

    def __init__(self, rows: DataFrame, name: str, by: str, values: Iterable):
        """Write ``rows``, all that the partitions ``values`` of ``by`` shall hold, beside the table."""
        self.spark, self.name, self.by, self.values = rows.sparkSession, name, by, list(values)
        if self.values:
            self.folder = run_folder(self.spark, f"{name.split('.')[-1]}-{uuid.uuid4().hex[:8]}")
            rows.where(F.col(by).isin(self.values)).write.mode("errorifexists").partitionBy(by).parquet(self.folder)

    def apply(self) -> None:
        """Point each partition to its new folder, which is empty for a value without rows."""
        for value in self.values:
            folder = f"{self.folder}/{self.by}={value}"
            fs, path, _ = hadoop_fs(self.spark, folder)
            fs.mkdirs(path)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({self.by} = '{value}')")
            self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({self.by} = '{value}') SET LOCATION '{folder}'")
