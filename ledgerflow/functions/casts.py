"""Column-level casts of the refine step.

Every function returns a ``Column`` built from Spark SQL expressions, so the
casts stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import AUDIT_ZONE

# Date spellings accepted for a transaction date, each with a guard pattern so that
# only the whole text in exactly that shape is parsed: ISO, slashed ISO, month-first
# with slashes or dashes, and compact digits.
DATE_FORMATS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
)

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_bounded_text(c, width: int, data_type: T.DataType | None = None) -> Column:
    """Text of ``c`` cut to its first ``width`` characters (code points), never trimmed.

    Whole doubles print as plain digits (12345678.0 gives ``12345678``) rather
    than Spark's ``12345678.0`` or exponent form.
    """
    col = _col(c)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        whole = (col == F.floor(col)) & (F.abs(col) < F.lit(1e15))
        text = F.when(whole, col.cast("long").cast("string")).otherwise(col.cast("string"))
    else:
        text = col.cast("string")
    return F.substring(text, 1, width)


def date_text_core(c) -> Column:
    """The date text before its first blank or 'T' (a time part is ignored)."""
    return F.regexp_extract(_col(c).cast("string"), r"^[^ T]*", 0)


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """Calendar date of a date text, or NULL when no accepted spelling fits.

    A date or timestamp column is truncated to its date.
    """
    col = _col(c)
    core = date_text_core(col)
    attempts = [F.when(core.rlike(pattern), F.try_to_date(core, fmt)) for pattern, fmt in formats]
    return F.coalesce(*attempts)


def cast_date(c, data_type: T.DataType | None = None, formats=DATE_FORMATS) -> Column:
    """Parse a date text, failing the query on a non-NULL value that does not parse."""
    col = _col(c)
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return col.cast("date")
    parsed = parse_date(col, formats)
    return F.when(col.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable date: "), col.cast("string")))
                  ).otherwise(parsed)


def whole_amount(c, data_type: T.DataType | None = None) -> Column:
    """Amount rounded to a whole number, halves to even, as a double (no range check)."""
    col = _col(c)
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)) or data_type is None:
        return F.rint(col.cast("double"))
    return col.cast("double")


def cast_whole_amount(c, data_type: T.DataType | None = None) -> Column:
    """32-bit whole amount, halves rounded to even; out-of-range values fail the query."""
    col = _col(c)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType)):
        return col.cast("int")
    if isinstance(data_type, T.StringType):
        # Text must already be a whole number: '12.5' fails, as ANSI casting does.
        whole = F.when(col.isNull() | col.rlike(r"^\s*[+-]?\d+\s*$"), col.try_cast("decimal(38,0)")
                       ).otherwise(F.raise_error(F.concat(F.lit("not a whole amount: "), col)))
        return (F.when(whole.isNull(), F.lit(None).cast("int"))
                .when(whole.between(F.lit(INT_MIN), F.lit(INT_MAX)), whole.cast("int"))
                .otherwise(F.raise_error(F.concat(F.lit("amount out of 32-bit range: "), col))).cast("int"))
    rounded = whole_amount(col, data_type)
    in_range = rounded.between(F.lit(INT_MIN), F.lit(INT_MAX))
    return (F.when(rounded.isNull(), F.lit(None).cast("int"))
            .when(in_range, rounded.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("amount out of 32-bit range: "),
                                              col.cast("string")))).cast("int"))


def utc_instant(as_of=None) -> datetime:
    """Normalise ``as_of`` (datetime or ISO text; naive means UTC) to an aware UTC datetime.

    ``None`` means now, taken once on the driver so that all rows of a run agree.
    """
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, str):
        text = as_of.strip().replace("Z", "+00:00")
        as_of = datetime.fromisoformat(text)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def audit_timestamp(as_of=None, zone: str = AUDIT_ZONE) -> Column:
    """One zone-less wall-clock timestamp of ``zone`` for the UTC instant ``as_of``.

    The value is a literal, so it is the same on every row and in every task,
    and it does not depend on the session time zone.
    """
    instant = utc_instant(as_of)
    utc_text = instant.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit(utc_text).cast("timestamp_ntz"))


def value_when(code, match: str, value) -> Column:
    """``value`` when ``code`` equals ``match`` exactly, else NULL."""
    return F.when(_col(code) == F.lit(match), _col(value))
