"""Row filters, type handling and version ordering."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.billing import attach_group_count, count_by_group, debit_credit_split
from ledgerflow.operators.clean import filter_required, normalize_missing, project_columns, quarantine_incomplete
from ledgerflow.operators.types import conform_types_narrow, conform_types_wide, infer_column_types, union_by_name
from ledgerflow.operators.versions import latest_per_key, rank_versions, superseded_versions

STAGED = "number string, date string, client_code string, amount double, client_type string, source_file string"


def test_normalize_missing_matches_tokens_exactly(spark):
    values = ["NA", "null", "None", "#N/A", "", " ", " NA", "na", "x"]
    df = spark.createDataFrame([(v, float("nan")) for v in values], "s string, d double")
    got = normalize_missing(df).collect()
    assert [r.s for r in got] == [None, None, None, None, None, " ", " NA", "na", "x"]
    assert all(r.d is None for r in got)


def test_filter_and_quarantine_split_the_rows(spark):
    data = [
        ("A1", "2025-12-01", "K1", 1.0, "C", "f.csv"),
        (None, "2025-12-01", "K1", 1.0, "C", "f.csv"),
        ("A3", None, "K1", 1.0, "C", "f.csv"),
        ("A4", "2025-12-01", "K1", float("nan"), "C", "f.csv"),
        ("A5", "bad", "", -3.0, " ", "f.csv"),
        ("A6", "2025-12-01", None, None, "C", "f.csv"),
    ]
    df = spark.createDataFrame(data, STAGED)
    kept = [r.number for r in filter_required(df).collect()]
    assert kept == ["A1", "A5"]
    q = {r.number: r.missing for r in quarantine_incomplete(df).collect()}
    assert q == {None: "number", "A3": "date", "A4": "amount", "A6": "client_code,amount"}


def test_project_columns_fails_on_missing_column(spark):
    df = spark.createDataFrame([("A1",)], "number string")
    with pytest.raises(Exception):
        project_columns(df, ["number", "date"]).collect()


def test_infer_column_types_picks_the_narrowest(spark):
    data = [("007", "1", "1", "True", "2025-12-01", "x"), ("8", "2.5", "A", "false", "2025-12-02", None)]
    df = spark.createDataFrame(data, "a string, b string, c string, d string, date string, e string")
    out = infer_column_types(df)
    types = dict(out.dtypes)
    assert types == {"a": "bigint", "b": "double", "c": "string", "d": "boolean", "date": "string", "e": "string"}
    assert [r.a for r in out.collect()] == [7, 8]


def test_infer_column_types_leaves_numbers_with_a_line_break_text(spark):
    df = spark.createDataFrame([("12\n", "1.5\n", "3", "4."), ("7", "2", "-4", "1e3")], "a string, b string, c string, d string")
    assert [t for _, t in infer_column_types(df).dtypes] == ["string", "string", "bigint", "double"]


def test_infer_column_types_all_null_stays_text(spark):
    df = spark.createDataFrame([(None,), (None,)], "a string")
    assert dict(infer_column_types(df).dtypes) == {"a": "string"}


def test_conform_narrow_and_wide(spark):
    df = spark.createDataFrame([(1, 2, 1.5, True)], "l long, i int, d double, b boolean")
    assert dict(conform_types_narrow(df).dtypes) == {"l": "int", "i": "string", "d": "double", "b": "boolean"}
    assert dict(conform_types_wide(df).dtypes) == {"l": "bigint", "i": "bigint", "d": "double", "b": "boolean"}
    big = spark.createDataFrame([(2147483648,)], "l long")
    with pytest.raises(Exception, match="32 bits"):
        conform_types_narrow(big).collect()
    assert conform_types_wide(big).first()[0] == 2147483648


def test_union_by_name_widens_and_keeps_duplicates(spark):
    import datetime as dt
    a = spark.createDataFrame([(1, "x"), (1, "x")], "n int, s string")
    b = spark.createDataFrame([(2.5, dt.date(2025, 12, 1), 7)], "n double, s date, extra long")
    out = union_by_name([a, b])
    assert dict(out.dtypes) == {"n": "double", "s": "string", "extra": "bigint"}
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1.0, "x", None), (1.0, "x", None), (2.5, "2025-12-01", 7)]


# Rows built in these tests are made up.
REFINED = ("number string, date date, client_code string, amount int, client_type string, "
           "source_file string, insertdate timestamp_ntz")


def _refined(spark, rows):
    import datetime as dt
    ts = dt.datetime(2025, 12, 2, 1, 0)
    d = dt.date(2025, 12, 1)
    return spark.createDataFrame([(n, d, c, a, t, f, ts) for n, c, a, t, f in rows], REFINED)


def test_latest_is_greatest_file_name_in_byte_order(spark):
    df = _refined(spark, [
        ("A1", "K1", 10, "C", "stt_10.csv"), ("A1", "K1", 20, "C", "stt_9.csv"),
        ("A2", "K1", 30, "C", "stt_1.csv"), ("A2", "K1", 40, "C", "STT_2.csv"),
        ("A3", "K1", 5, "C", "a.csv"), ("A3", "K1", 6, "C", "a.csv"),
    ])
    got = {r.number: (r.amount, r.source_file) for r in latest_per_key(df).collect()}
    assert got == {"A1": (20, "stt_9.csv"), "A2": (30, "stt_1.csv"), "A3": (6, "a.csv")}
    unicode = {r.number: r.source_file for r in latest_per_key(df, collation="UNICODE").collect()}
    assert unicode["A2"] == "STT_2.csv"


def test_latest_does_not_depend_on_partitioning(spark):
    df = _refined(spark, [(f"N{i % 7}", f"K{i % 3}", i, "CV"[i % 2], f"f{i % 5}.csv") for i in range(200)])
    base = sorted(tuple(r) for r in latest_per_key(df).collect())
    for n in (1, 3, 11):
        assert sorted(tuple(r) for r in latest_per_key(df.repartition(n)).collect()) == base


def test_rank_and_superseded(spark):
    df = _refined(spark, [("A1", "K1", 1, "C", "a.csv"), ("A1", "K1", 1, "C", "a.csv"), ("A1", "K1", 2, "C", "b.csv")])
    ranks = sorted((r.source_file, r.amount, r.rn) for r in rank_versions(df).collect())
    assert ranks == [("a.csv", 1, 2), ("a.csv", 1, 3), ("b.csv", 2, 1)]
    lost = superseded_versions(df).collect()
    assert len(lost) == 2 and {r.winning_file for r in lost} == {"b.csv"}


def test_group_operators(spark):
    df = _refined(spark, [("A1", "K1", 5, "C", "a"), ("A2", "K1", 7, "C", "a"), ("A3", "K1", 3, "c", "a"),
                          ("A4", "K2", -2, "V", "a")])
    split = {(r.client_code, r.client_type): (r.debit, r.credit) for r in debit_credit_split(df).collect()}
    assert split == {("K1", "C"): (12, None), ("K1", "c"): (None, None), ("K2", "V"): (None, -2)}
    counts = count_by_group(df, name="group_count")
    attached = {r.number: r.group_count for r in attach_group_count(df, counts, name="group_count").collect()}
    assert attached == {"A1": 2, "A2": 2, "A3": 1, "A4": 1}


def test_nan_is_not_a_value(spark):
    df = spark.createDataFrame([("A", "d", "c", math.nan, "C", "f")], STAGED)
    assert filter_required(df).count() == 0


def test_attach_group_count_keeps_unmatched_and_null_keys(spark):
    left = spark.createDataFrame([("A1", "K1"), ("A2", "K9"), ("A3", None)], "number string, client_code string")
    counts = spark.createDataFrame([("K1", 4), (None, 7)], "client_code string, n long")
    got = {r.number: r.n for r in attach_group_count(left, counts, keys=("client_code",), name="n").collect()}
    assert got == {"A1": 4, "A2": None, "A3": None}


def test_refine_drops_bad_dates_in_incomplete_rows(spark):
    from ledgerflow.plans.refine import refine_transactions
    df = spark.createDataFrame([("A1", "2025-02-30", "K1", None, "C", "f.csv"),
                                ("A2", "2025-12-01", "K1", 2.5, "C", "f.csv")], STAGED)
    got = [(r.number, r.amount) for r in refine_transactions(df, "2025-12-01T18:00:00Z").collect()]
    assert got == [("A2", 2)]


def test_hot_keys_rank_like_a_window(spark):
    # Made-up versions: N0 is a hot key with repeated identical rows, others are small.
    rows = [("N0", "K1", i % 5, "C", f"f{i % 9}.csv") for i in range(300)]
    rows += [("N0", "K1", 1, "C", "f1.csv")] * 40
    rows += [(f"N{i}", "K2", i, "V", "g.csv") for i in range(1, 30)]
    df = _refined(spark, rows).repartition(5)
    base = sorted(tuple(r) for r in rank_versions(df, hot_rows=10**9).collect())
    spread = sorted(tuple(r) for r in rank_versions(df, hot_rows=50).collect())
    assert spread == base
    lost_base = sorted(tuple(r) for r in superseded_versions(df, hot_rows=10**9).collect())
    lost_spread = sorted(tuple(r) for r in superseded_versions(df, hot_rows=50).collect())
    assert lost_spread == lost_base and len(lost_base) == len(rows) - 30


def test_sort_report_orders_bytes_or_collation(spark):
    import datetime as dt
    from ledgerflow.operators.billing import sort_report
    d = dt.date(2025, 12, 1)
    df = spark.createDataFrame([(d, "b"), (d, "B"), (d, "a"), (None, "z")], "date date, client_code string")
    assert [r.client_code for r in sort_report(df).collect()] == ["B", "a", "b", "z"]
    assert [r.client_code for r in sort_report(df, collation="UNICODE").collect()] == ["a", "b", "B", "z"]


def test_latest_state_merge_by_key_is_idempotent(spark, scratch):
    from ledgerflow.plans.mart import merge_into_latest_state, write_latest_state
    state = os.path.join(scratch, "state", "latest")
    current = _refined(spark, [("A1", "K1", 1, "C", "b.csv"), ("A2", "K1", 2, "C", "b.csv"),
                               ("A3", "K1", 3, "C", "b.csv")])
    write_latest_state(current, state, buckets=8)
    batch = _refined(spark, [("A1", "K1", 10, "C", "c.csv"), ("A2", "K1", 20, "C", "a.csv"),
                             ("A4", "K1", 40, "C", "a.csv")])
    touched = merge_into_latest_state(spark, state, batch, buckets=8)
    assert 1 <= touched <= 3
    once = sorted((r.number, r.amount) for r in spark.read.parquet(state).collect())
    assert once == [("A1", 10), ("A2", 2), ("A3", 3), ("A4", 40)]
    merge_into_latest_state(spark, state, batch, buckets=8)
    assert sorted((r.number, r.amount) for r in spark.read.parquet(state).collect()) == once


def test_upsert_replaces_only_covered_dates(spark, scratch):
    import datetime as dt
    from ledgerflow.plans.mart import read_published, upsert_published_by_date, upsert_published_mart, \
        write_published_by_date
    ts = dt.datetime(2025, 12, 2, 1)
    schema = ("date date, client_code string, stt_count bigint, debit bigint, credit bigint, "
              "insertdate timestamp_ntz, updatedate timestamp_ntz")
    old = spark.createDataFrame([(dt.date(2025, 12, 1), "K1", 1, 5, None, ts, ts),
                                 (dt.date(2025, 12, 1), "K2", 1, 6, None, ts, ts),
                                 (dt.date(2025, 12, 2), "K1", 2, 7, None, ts, ts)], schema)
    fresh = spark.createDataFrame([(dt.date(2025, 12, 1), "K1", 3, 9, None, ts, ts),
                                   (dt.date(2025, 12, 3), "K9", 1, None, 4, ts, ts)], schema)
    path = os.path.join(scratch, "published_by_date")
    write_published_by_date(old, path)
    untouched = sorted(os.listdir(os.path.join(path, "date=2025-12-02")))
    upsert_published_by_date(fresh, path)
    upsert_published_by_date(fresh, path)
    got = sorted(tuple(r) for r in read_published(spark, path).collect())
    assert got == sorted(tuple(r) for r in upsert_published_mart(old, fresh).collect())
    assert sorted(os.listdir(os.path.join(path, "date=2025-12-02"))) == untouched


def test_failed_upsert_leaves_the_published_table(spark, scratch):
    import datetime as dt
    from pyspark.sql import functions as F
    from ledgerflow.plans.mart import read_published, upsert_published_by_date, write_published_by_date
    ts = dt.datetime(2025, 12, 2, 1)
    schema = ("date date, client_code string, stt_count bigint, debit bigint, credit bigint, "
              "insertdate timestamp_ntz, updatedate timestamp_ntz")
    old = spark.createDataFrame([(dt.date(2025, 12, 1), "K1", 1, 5, None, ts, ts)], schema)
    path = os.path.join(scratch, "published_failed_upsert")
    write_published_by_date(old, path)
    broken = old.withColumn("debit", F.raise_error(F.lit("boom")).cast("bigint"))
    with pytest.raises(Exception):
        upsert_published_by_date(broken, path)
    assert [tuple(r) for r in read_published(spark, path).collect()] == [tuple(r) for r in old.collect()]


def test_sampled_hot_keys_split_rows_once_however_files_are_read(spark, scratch):
    # Made-up versions: numbers around the threshold, so that another sample would find other hot ones.
    path = f"{scratch}/near_threshold"
    ids = F.col("id")
    spark.range(60_000).select(
        F.concat(F.lit("N"), ids % 20).alias("number"), F.concat(F.lit("f"), ids).alias("source_file")
    ).repartition(12).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    ranked = rank_versions(spark.read.parquet(path), hot_rows=5_900)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = ranked.groupBy("number").agg(F.count("*").alias("n"), F.count_distinct("rn").alias("ranks"), F.max("rn")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 20 and all(tuple(r)[1:] == (3000, 3000, 3000) for r in got)
