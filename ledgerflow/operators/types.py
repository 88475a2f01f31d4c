"""Type inference, type conformance and name-aligned unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole values only: a text that ends in a line break is no number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOLEAN_TEXTS = ("true", "false")

# Columns that stay text whatever they hold: the file name and the date as written.
DEFAULT_KEEP_TEXT = ("source_file", "date")


def infer_column_types(df: DataFrame, keep_text: Sequence[str] = DEFAULT_KEEP_TEXT) -> DataFrame:
    """Give each text column the narrowest of bigint, double, boolean or string.

    Each column is decided once over all rows, in one global aggregation that
    returns a single row: bigint if every non-NULL value is a signed integer
    within 64 bits, double if every one is a decimal or exponent number, boolean
    if every one is true/false in any case, else string. A column without any
    value stays string.
    """
    candidates = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, T.StringType) and f.name not in keep_text]
    if not candidates:
        return df
    checks = []
    for i, name in enumerate(candidates):
        c = F.col(name)
        is_int = c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
        checks += [
            F.count(c).alias(f"n{i}"),
            F.coalesce(F.bool_and(F.when(c.isNotNull(), is_int)), F.lit(True)).alias(f"i{i}"),
            F.coalesce(F.bool_and(F.when(c.isNotNull(), c.rlike(NUMBER_PATTERN))), F.lit(True)).alias(f"d{i}"),
            F.coalesce(F.bool_and(F.when(c.isNotNull(), F.lower(c).isin(*BOOLEAN_TEXTS))),
                       F.lit(True)).alias(f"b{i}"),
        ]
    verdict = df.agg(*checks).first()
    out = []
    for field in df.schema.fields:
        name = field.name
        if name not in candidates:
            out.append(F.col(name))
            continue
        i = candidates.index(name)
        if verdict[f"n{i}"] == 0:
            out.append(F.col(name))
        elif verdict[f"i{i}"]:
            out.append(F.col(name).cast("bigint").alias(name))
        elif verdict[f"d{i}"]:
            out.append(F.col(name).cast("double").alias(name))
        elif verdict[f"b{i}"]:
            out.append((F.lower(F.col(name)) == F.lit("true")).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def conform_types_narrow(df: DataFrame) -> DataFrame:
    """Landing-schema types: 64-bit integers to 32-bit (overflow fails), doubles,
    booleans and zone-less timestamps kept, everything else text."""
    out = []
    for field in df.schema.fields:
        c, dt = F.col(field.name), field.dataType
        if isinstance(dt, T.LongType):
            fits = c.between(F.lit(-(2 ** 31)), F.lit(2 ** 31 - 1))
            expr = F.when(c.isNull() | fits, c.cast("int")).otherwise(
                F.raise_error(F.concat(F.lit(f"{field.name} exceeds 32 bits: "), c.cast("string"))))
            out.append(expr.cast("int").alias(field.name))
        elif isinstance(dt, (T.DoubleType, T.BooleanType, T.TimestampNTZType)):
            out.append(c)
        elif isinstance(dt, T.TimestampType):
            out.append(c.cast("timestamp_ntz").alias(field.name))
        else:
            out.append(c.cast("string").alias(field.name))
    return df.select(*out)


def conform_types_wide(df: DataFrame) -> DataFrame:
    """Publishing-schema types: any integer to 64-bit, floats to double, booleans,
    dates and zone-less timestamps kept, everything else text."""
    out = []
    for field in df.schema.fields:
        c, dt = F.col(field.name), field.dataType
        if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            out.append(c.cast("bigint").alias(field.name))
        elif isinstance(dt, (T.FloatType, T.DoubleType)):
            out.append(c.cast("double").alias(field.name))
        elif isinstance(dt, (T.BooleanType, T.DateType, T.TimestampNTZType)):
            out.append(c)
        elif isinstance(dt, T.TimestampType):
            out.append(c.cast("timestamp_ntz").alias(field.name))
        else:
            out.append(c.cast("string").alias(field.name))
    return df.select(*out)


_NUMERIC_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4,
                 T.FloatType: 5, T.DoubleType: 6}


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type both values fit in: numeric widening, otherwise text."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra and rb:
        wide = a if ra >= rb else b
        # A 64-bit integer with a 32-bit float needs a double.
        if isinstance(wide, T.FloatType) and (ra == 4 or rb == 4):
            return T.DoubleType()
        return wide
    return T.StringType()


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates, filling absent columns with
    NULL and widening differing types (int with double gives double, anything with
    text gives text; a date becomes ``yyyy-MM-dd``)."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for frame in frames:
        for field in frame.schema.fields:
            key = field.name.lower()
            if key not in types:
                order.append(field.name)
                types[key] = field.dataType
            else:
                types[key] = wider_type(types[key], field.dataType)
    aligned = []
    for frame in frames:
        have = {f.name.lower(): f.name for f in frame.schema.fields}
        cols = []
        for name in order:
            target = types[name.lower()]
            if name.lower() in have:
                cols.append(F.col(f"`{have[name.lower()]}`").cast(target).alias(name))
            else:
                cols.append(F.lit(None).cast(target).alias(name))
        aligned.append(frame.select(*cols))
    result = aligned[0]
    for frame in aligned[1:]:
        result = result.unionByName(frame)
    return result
