"""Each table job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import inspect
import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from ledgerflow.plans import (
     mart, refine_jobs,
)

TABLES = ("stt_file", "stt_staged", "stt_refined", "billing_published")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


def test_refine_fails_on_unparseable_kept_dates(spark, data_root):
    with pytest.raises(Exception, match="unparseable date"):
        refine_jobs.run_refine_transactions(spark, os.path.join(data_root, "odd")).collect()
