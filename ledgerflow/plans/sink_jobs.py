"""Jobs that write a layer table out and read it back: snapshots, catalog tables, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.types import conform_types_wide
from ledgerflow.plans.layers import layer_location
from ledgerflow.plans.operator_jobs import staged
from ledgerflow.session import run_folder
from ledgerflow.sources import sinks


def register_layer_table(spark: SparkSession, name: str, path: str, layer_location_hint: str | None = None) -> str:
    """Expose Parquet files at ``path`` as table ``layer.table`` (metadata only, no copy)."""
    layer, table = name.split(".", 1)
    sinks.ensure_layer(spark, layer, layer_location_hint)
    spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{table}`")
    spark.sql(f"CREATE TABLE `{layer}`.`{table}` USING parquet LOCATION '{path}'")
    return name


WRITE_PARQUET_SNAPSHOT_SQL = "SELECT * FROM stt_staged"


def run_write_parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging rows as a snapshot (beside any old one, swapped in when complete)."""
    path = f"{run_folder(spark, 'snapshot')}/stt_staged"
    sinks.write_parquet_snapshot(staged(spark, data_dir), path)
    return spark.read.parquet(path)


SCAN_TABLE_SQL = "SELECT * FROM stt_refined"


def run_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the refined table through the catalog as ``refine.stt_refined_current``."""
    name = register_layer_table(spark, "refine.stt_refined_current", f"{data_dir.rstrip('/')}/stt_refined.parquet",
                                layer_location(spark, "refine"))
    return sinks.scan_table(spark, name)


WRITE_DELIMITED_SQL = "SELECT * FROM stt_staged"


def run_write_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging rows as tab-separated text and read the files back."""
    rows = staged(spark, data_dir)
    path = f"{run_folder(spark, 'export')}/stt_staged_tsv"
    sinks.write_delimited(rows, path)
    return sinks.read_delimited(spark, path, rows.schema)


PROMOTE_TABLE_SQL = "SELECT * FROM billing_published"


def run_promote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the published mart, registered as the refine layer's build table, into the mart layer."""
    source = register_layer_table(spark, "refine.billing_mart_build_current",
                                  f"{data_dir.rstrip('/')}/billing_published.parquet",
                                  layer_location(spark, "refine"))
    target = "dmart.billing_mart_promoted"
    sinks.promote_table(spark, source, target, conform=conform_types_wide,
                        layer_location=layer_location(spark, "dmart"))
    return spark.table(target)
