"""Group aggregations of the billing mart.

All aggregations use Spark's hash aggregate, which combines rows map-side
before the shuffle, so a very frequent client costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.casts import audit_timestamp, value_when
from ledgerflow.schema import CREDIT_TYPE, DEBIT_TYPE, MART_KEYS


def count_by_group(df: DataFrame, keys: Sequence[str] = MART_KEYS, name: str = "stt_count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_group(df: DataFrame, keys: Sequence[str] = MART_KEYS, amount: str = "amount",
                 name: str = "total_amount") -> DataFrame:
    """64-bit total of ``amount`` per group."""
    return df.groupBy(*keys).agg(F.sum(F.col(amount).cast("bigint")).alias(name))


def debit_credit_split(df: DataFrame, keys: Sequence[str] = MART_KEYS, type_col: str = "client_type",
                       amount: str = "amount", debit_code: str = DEBIT_TYPE,
                       credit_code: str = CREDIT_TYPE) -> DataFrame:
    """Per group (the type among the keys): its total as ``debit`` for the debit code,
    as ``credit`` for the credit code, NULL otherwise (never 0)."""
    if type_col not in keys:
        raise ValueError("the client type must be one of the grouping keys")
    totals = sum_by_group(df, keys, amount, "__total")
    return totals.select(
        *keys,
        value_when(type_col, debit_code, "__total").alias("debit"),
        value_when(type_col, credit_code, "__total").alias("credit"),
    )


def attach_group_count(df: DataFrame, counts: DataFrame, keys: Sequence[str] = MART_KEYS,
                       name: str = "stt_count") -> DataFrame:
    """Left-join each row to its group's count; unmatched rows and NULL keys get NULL.

    ``counts`` holds one row per group, so the join is many-to-one. Spark picks
    a broadcast join at run time when AQE measures ``counts`` as small, and a
    sort-merge join otherwise.
    """
    return df.join(counts.select(*keys, name), list(keys), "left")


def mart_from_latest(latest: DataFrame, as_of=None, keys: Sequence[str] = MART_KEYS,
                     type_col: str = "client_type", keep_type: bool = False, ordered: bool = False) -> DataFrame:
    """Daily billing rows from latest versions.

    One row per (date, client, type, insertdate); ``stt_count`` is the size of
    the whole (date, client, type) group whatever the insertdate. The type is
    grouped on but not published, so a client may get two rows on one day.
    With ``keep_type`` the hidden type is kept as a column after ``client_code``.

    Plan: one hash aggregation over the latest rows, then a window over the
    aggregated rows (small) to spread the group count over insertdate splits.
    With ``ordered`` the aggregated rows are range-partitioned by (date,
    client_code) once: that exchange serves both the window, whose keys
    include that prefix, and the report order, which only needs a sort within
    each range.
    """
    grouped = latest.groupBy(*keys, "insertdate").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(F.col("amount").cast("bigint")).alias("__total"),
    )
    if ordered:
        grouped = grouped.repartitionByRange(F.col("date").asc_nulls_last(), F.col("client_code").asc_nulls_last())
    group_total = F.sum("__n").over(Window.partitionBy(*keys))
    out = grouped.select(
        "date", "client_code", *([type_col] if keep_type else []),
        group_total.cast("bigint").alias("stt_count"),
        value_when(type_col, DEBIT_TYPE, "__total").cast("bigint").alias("debit"),
        value_when(type_col, CREDIT_TYPE, "__total").cast("bigint").alias("credit"),
        F.col("insertdate"),
        audit_timestamp(as_of).alias("updatedate"),
    )
    if ordered:
        out = out.sortWithinPartitions(F.col("date").asc_nulls_last(), F.col("client_code").asc_nulls_last())
    return out


def sort_report(df: DataFrame, cols: Sequence[str] = ("date", "client_code"),
                collation: str | None = None) -> DataFrame:
    """Rows in ascending order of ``cols``, NULLs last. Text compares in byte order
    unless a ``collation`` such as ``UNICODE`` is named."""
    types = dict(df.dtypes)

    def key(name: str):
        c = F.col(name)
        if collation and types.get(name) == "string":
            c = F.collate(c, collation)
        return c.asc_nulls_last()

    return df.orderBy(*[key(c) for c in cols])
