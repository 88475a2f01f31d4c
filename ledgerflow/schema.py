"""Column names, widths and fixed schemas of the billing layers.

A transaction ("STT") moves through three layers:

* staging  - every row of every landing file, as text or inferred types,
  plus the base name of the file it came from;
* refined  - complete rows only, cast to a fixed typed schema and stamped
  with one load time;
* mart     - daily count, debit and credit per client and client type,
  built from the latest version of every transaction.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five columns a staged row needs to be billable.
BUSINESS_COLUMNS = ("number", "date", "client_code", "amount", "client_type")

# Column that names the file a row came from; the greatest name is the latest version.
SOURCE_FILE = "source_file"

# Staging columns in their published order (business columns, then extras).
STAGED_COLUMNS = (
    "number", "date", "client_code", "amount", "client_type", "source_file", "note", "weight_kg",
)

# Refined text widths, in characters: number and source_file 256, client_code 20, client_type 10.
REFINED_WIDTHS = {"number": 256, "client_code": 20, "client_type": 10, "source_file": 256}

# Client-type codes that are billed: C as debit, V as credit. Matching is exact.
DEBIT_TYPE = "C"
CREDIT_TYPE = "V"

# Versions of one number are ordered by file name, then by these columns, all descending.
VERSION_TIEBREAK = ("date", "client_code", "client_type", "amount", "insertdate")

# Mart grouping keys; client_type is grouped on but not published.
MART_KEYS = ("date", "client_code", "client_type")

# Audit times are wall-clock times of this zone, stored without a zone.
AUDIT_ZONE = "Asia/Jakarta"

REFINED_SCHEMA = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("client_code", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("client_type", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("insertdate", T.TimestampNTZType()),
])

MART_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("client_code", T.StringType()),
    T.StructField("stt_count", T.LongType()),
    T.StructField("debit", T.LongType()),
    T.StructField("credit", T.LongType()),
    T.StructField("insertdate", T.TimestampNTZType()),
    T.StructField("updatedate", T.TimestampNTZType()),
])

# Staged rows with types fixed up front, as continuous staging writes them.
STAGED_SCHEMA = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("client_code", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("client_type", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("weight_kg", T.DoubleType()),
])

# A landing store seen as a table: one row per file with its bytes.
LANDING_FILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])
