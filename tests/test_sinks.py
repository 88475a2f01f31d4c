"""Replacing writers keep the old data when a job fails; the export round-trips."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.schema import STAGED_SCHEMA
from ledgerflow.sources import sinks


def test_snapshot_survives_a_failed_write(spark, scratch):
    path = os.path.join(scratch, "snap", "s")
    sinks.write_parquet_snapshot(spark.range(5), path)
    bad = spark.range(5).withColumn("x", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        sinks.write_parquet_snapshot(bad, path)
    assert spark.read.parquet(path).count() == 5
    report = sinks.write_parquet_snapshot(spark.range(3), path)
    assert report.rows_written == 3 and report.replaced is not None
    assert spark.read.parquet(path).count() == 3


def test_table_survives_a_failed_rebuild(spark):
    sinks.materialize_table(spark.range(4), "layer_a.t1")
    with pytest.raises(Exception):
        sinks.materialize_table(spark.range(4).withColumn("x", F.raise_error(F.lit("boom"))), "layer_a.t1")
    assert spark.table("layer_a.t1").count() == 4
    assert [t.name for t in spark.catalog.listTables("layer_a")] == ["t1"]


def test_promote_drops_the_source_only_after_success(spark):
    sinks.materialize_table(spark.range(2), "layer_b.src")
    sinks.materialize_table(spark.range(7), "layer_c.dst")

    def broken(df):
        return df.withColumn("x", F.raise_error(F.lit("boom")))

    with pytest.raises(Exception):
        sinks.promote_table(spark, "layer_b.src", "layer_c.dst", conform=broken)
    assert spark.catalog.tableExists("layer_b.src") and spark.table("layer_c.dst").count() == 7
    report = sinks.promote_table(spark, "layer_b.src", "layer_c.dst")
    assert report.rows_written == 2 and not spark.catalog.tableExists("layer_b.src")
    assert spark.table("layer_c.dst").count() == 2


def test_delimited_export_round_trips_awkward_text(spark, scratch):
    # Made-up values with tabs, quotes, line breaks, padding and a literal \N.
    rows = [
        ("A1", "tab\there", "quote \"q\"", 1.5, "line\nbreak", "f.csv", "  padded  ", math.nan),
        ("A2", "", None, None, "C", "f.csv", "x", 0.1 + 0.2),
        ("A3", "back\\slash", "\\N", -0.0, "V ", "f.csv", "é ü €", 1e300),
    ]
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    path = os.path.join(scratch, "tsv")
    sinks.write_delimited(df, path)
    raw = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert "\\N" in raw and "\t" in raw
    back = sinks.read_delimited(spark, path, df.schema)
    got = sorted(back.collect(), key=lambda r: r.number)
    want = sorted(df.collect(), key=lambda r: r.number)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float) and math.isnan(b):
                assert math.isnan(a)
            elif b == "\\N":
                assert a is None  # a literal \N is read back as NULL
            else:
                assert a == b


def test_failed_refresh_keeps_the_published_tables(spark):
    from ledgerflow.plans.mart import refresh_billing
    from ledgerflow.schema import STAGED_SCHEMA
    # Made-up staged rows; the second batch holds a complete row whose date cannot be read.
    good = spark.createDataFrame([("A1", "2025-12-01", "K1", 10.0, "C", "a.csv", None, None)], STAGED_SCHEMA)
    bad = spark.createDataFrame([("A1", "2025-12-01", "K1", 10.0, "C", "a.csv", None, None),
                                 ("A2", "2025-02-30", "K1", 5.0, "C", "b.csv", None, None)], STAGED_SCHEMA)
    tables = dict(refined_table="layer_r.refined", build_table="layer_r.build", mart_table="layer_m.mart")
    first = sorted(tuple(r) for r in refresh_billing(spark, good, "2025-12-01T18:00:00Z", **tables).collect())
    with pytest.raises(Exception, match="unparseable date"):
        refresh_billing(spark, bad, "2025-12-03T18:00:00Z", **tables)
    assert sorted(tuple(r) for r in spark.table("layer_m.mart").collect()) == first
    assert spark.table("layer_r.refined").count() == 1


def test_failed_swap_restores_the_old_snapshot(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "swap_fails")
    sinks.write_parquet_snapshot(spark.range(3).toDF("x"), path)
    rename = sinks.rename_path

    def failing(session, source, target):
        if ".incoming-" in source:
            raise OSError("rename refused")
        rename(session, source, target)

    monkeypatch.setattr(sinks, "rename_path", failing)
    with pytest.raises(OSError):
        sinks.write_parquet_snapshot(spark.range(5).toDF("x"), path)
    assert spark.read.parquet(path).count() == 3
