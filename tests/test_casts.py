"""Column casts of the refine step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.casts import (
    audit_timestamp, cast_bounded_text, cast_date, cast_whole_amount, parse_date, value_when,
)


def test_bounded_text_cuts_code_points_and_keeps_blanks(spark):
    df = spark.createDataFrame([("ABCDEFGHIJKLMNOPQRSTUV",), ("ÄÖÜ€" * 6,), ("V ",), (None,)], "s string")
    got = [r[0] for r in df.select(cast_bounded_text("s", 20)).collect()]
    assert got == ["ABCDEFGHIJKLMNOPQRST", ("ÄÖÜ€" * 6)[:20], "V ", None]


def test_bounded_text_prints_whole_doubles_as_digits(spark):
    df = spark.createDataFrame([(12345678.0,), (2.5,)], "d double")
    got = [r[0] for r in df.select(cast_bounded_text("d", 256, T.DoubleType())).collect()]
    assert got == ["12345678", "2.5"]


def test_parse_date_accepts_the_five_spellings_and_a_time_part(spark):
    texts = ["2025-12-01 10:00:00", "2025/12/01", "12/1/2025", "20251201", "2025-12-01T08:00", "12-01-2025"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    assert {r[0] for r in df.select(parse_date("d")).collect()} == {dt.date(2025, 12, 1)}


@pytest.mark.parametrize("text", ["13/01/2025", "2025-02-30", "2025", " 2025-12-01", "Dec 1 2025"])
def test_parse_date_rejects_invalid_text(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_date("d")).first()[0] is None


def test_cast_date_fails_on_unparseable_text(spark):
    df = spark.createDataFrame([("2025-02-30",)], "d string")
    with pytest.raises(Exception, match="unparseable date"):
        df.select(cast_date("d", T.StringType())).collect()


def test_whole_amount_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (2.7,), (0.5,), (-0.5,), (None,)], "a double")
    got = [r[0] for r in df.select(cast_whole_amount("a", T.DoubleType())).collect()]
    assert got == [2, 4, -2, 3, 0, 0, None]


def test_whole_amount_fails_beyond_32_bits(spark):
    df = spark.createDataFrame([(3e9,)], "a double")
    with pytest.raises(Exception, match="32-bit"):
        df.select(cast_whole_amount("a", T.DoubleType())).collect()


def test_whole_amount_rejects_fractional_text(spark):
    df = spark.createDataFrame([("12.5",)], "a string")
    with pytest.raises(Exception):
        df.select(cast_whole_amount("a", T.StringType())).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_audit_timestamp_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = spark.range(3).select(audit_timestamp("2025-12-01T18:00:00Z").alias("t")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in got] == [dt.datetime(2025, 12, 2, 1, 0)]


def test_value_when_is_exact(spark):
    df = spark.createDataFrame([("C", 1), ("c", 2), ("V ", 3), ("V", 4)], "t string, a int")
    got = [r[0] for r in df.select(value_when("t", "C", "a")).collect()]
    assert got == [1, None, None, None]
    assert df.select(value_when(F.col("t"), "V", F.col("a"))).collect()[3][0] == 4
