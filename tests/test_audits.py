"""Audit reports on a few made-up rows with results written out by hand."""

from datetime import date

from ledgerflow.plans.audits import mart_publication_diff, truncation_collisions

from tests.conftest import rows


def test_publication_diff_counts_copies(spark):
    schema = "date date, client_code string, stt_count bigint, debit bigint, credit bigint"
    day = date(2025, 10, 1)
    same, twice, gone = (day, "A", 1, 5, None), (day, "B", 2, None, 7), (day, "C", 1, None, None)
    fresh = spark.createDataFrame([same, twice, twice, twice], schema)
    published = spark.createDataFrame([same, twice, gone, gone], schema)
    assert rows(mart_publication_diff(fresh, published)) == sorted(
        [(*twice, "added")] * 2 + [(*gone, "removed")] * 2, key=lambda t: tuple((v is not None, str(v)) for v in t))
    assert rows(mart_publication_diff(fresh, fresh)) == []


def test_only_cut_values_collide(spark):
    staged = spark.createDataFrame([("abc",), ("abcd",), ("abcd",), ("ab",), ("ab",), ("xyz1",), ("éöü1",), ("éöü2",), (None,)], "client_code string")
    assert rows(truncation_collisions(staged, {"client_code": 3})) == [("client_code", "abc", 2, 3), ("client_code", "éöü", 2, 2)]


def test_exact_duplicates_hold_whole_rows_only_where_they_repeat(spark):
    from ledgerflow.plans.audits import exact_duplicate_rows
    nan = float("nan")
    rows = spark.createDataFrame([("A1", None, nan), ("A1", None, nan), ("A2", "x", 0.0), ("A2", "x", -0.0), ("A3", "x", None), ("A3", None, None), ("A4", "x", 1.0)],
                                 "number string, note string, amount double")
    found = exact_duplicate_rows(rows)
    assert {(r.number, r.note, r.copies) for r in found.collect()} == {("A1", None, 2), ("A2", "x", 2)}
    assert "LeftSemi" in found._jdf.queryExecution().toString()
