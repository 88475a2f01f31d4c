"""Jobs that build the refined table from the staging snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.casts import utc_instant
from ledgerflow.plans.layers import layer_location
from ledgerflow.plans.mart import REFINED_TABLE
from ledgerflow.plans.operator_jobs import staged
from ledgerflow.plans.refine import REFINE_TRANSACTIONS_SQL, refine_transactions
from ledgerflow.sources.sinks import WriteReport, materialize_table


def build_refined_table(spark: SparkSession, staged_rows: DataFrame, as_of=None,
                        target: str = REFINED_TABLE) -> tuple[DataFrame, WriteReport, int]:
    """Replace the refined table with the refined rows of a staging snapshot.

    Returns the table, the write report (rows written) and the rows read. Rows
    read are counted by an observation on the same scan, not by a second pass.
    """
    import uuid

    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    seen = Observation(f"staged_rows_read_{uuid.uuid4().hex[:8]}")
    observed = staged_rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    report = materialize_table(refine_transactions(observed, utc_instant(as_of)), target,
                               layer_location(spark, target.split(".")[0]))
    return spark.table(target), report, int(seen.get["rows"])


def run_refine_transactions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Refine the staging snapshot into the refined table and return the table."""
    table, _, _ = build_refined_table(spark, staged(spark, data_dir), as_of)
    return table


def run_materialize_table(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild the refine layer's refined table in full from the refine query."""
    table, _, _ = build_refined_table(spark, staged(spark, data_dir), as_of, target=REFINED_TABLE)
    return table


MATERIALIZE_TABLE_SQL = REFINE_TRANSACTIONS_SQL
