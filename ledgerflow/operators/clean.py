"""Row filters and projections of the staging and refine layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.missing import MISSING_TOKENS, null_if_nan, null_if_token
from ledgerflow.schema import BUSINESS_COLUMNS, STAGED_COLUMNS


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def present(df: DataFrame, name: str) -> Column:
    """True when the column holds a value: not NULL and, for floating columns, not NaN."""
    cond = F.col(name).isNotNull()
    if _is_float(df, name):
        cond = cond & ~F.isnan(F.col(name))
    return cond


def complete_condition(df: DataFrame, cols: Sequence[str] = BUSINESS_COLUMNS) -> Column:
    """True for rows whose ``cols`` all hold a value."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & present(df, name)
    return cond


def filter_required(df: DataFrame, cols: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Keep rows whose required columns are all present; blank, zero and negative values pass.

    ``isNotNull`` predicates reach the Parquet scan as pushed filters.
    """
    return df.where(complete_condition(df, cols))


def missing_columns(df: DataFrame, cols: Sequence[str] = BUSINESS_COLUMNS) -> Column:
    """Comma-joined names of the required columns that are absent, in ``cols`` order, or ''."""
    names = [F.when(~present(df, name), F.lit(name)) for name in cols]
    return F.concat_ws(",", *names)


def quarantine_incomplete(df: DataFrame, cols: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """The rows ``filter_required`` drops, each with ``missing``: its absent required columns."""
    return df.where(~complete_condition(df, cols)).withColumn("missing", missing_columns(df, cols))


def project_columns(df: DataFrame, cols: Sequence[str] = STAGED_COLUMNS[:6]) -> DataFrame:
    """Keep exactly ``cols``; a missing column fails the query at analysis time."""
    return df.select(*cols)


def normalize_missing(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS,
                      skip: Sequence[str] = ()) -> DataFrame:
    """Turn missing-value tokens in text columns and NaN in floating columns into NULL."""
    out = []
    for field in df.schema.fields:
        name = field.name
        if name in skip:
            out.append(F.col(name))
        elif isinstance(field.dataType, T.StringType):
            out.append(null_if_token(name, tokens).alias(name))
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            out.append(null_if_nan(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
