"""RFC 4180 CSV parsing of file contents, entirely in Spark SQL expressions.

Each file is one row holding its bytes. Its records are cut out with one
regular expression (a quoted field may hold commas, doubled quotes and line
breaks; CR LF and LF both end a record; empty lines are skipped), the first
record is the header, and every later record is exploded into its own row
with its fields as an array. Nothing leaves the JVM and no step shuffles:
the header travels with each record, so binding values to column names by
header is a per-row lookup.

Files are parsed independently, so work spreads over as many tasks as there
are input partitions of the file table. One file is one row, which bounds a
single landing file to what one task can hold (Spark's binary values stop
at 2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One record: runs of unquoted characters other than line ends, or quoted
# fields (anything but a quote, or a doubled quote, between quotes).
RECORD_PATTERN = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+")++'
# A quoted part: anything but a quote, or a doubled quote, between quotes.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# One field, matched after a comma is put in front of the record. Text may follow a closing quote.
FIELD_PATTERN = rf',({QUOTED_PATTERN}[^,]*+|[^,]*+)'


def file_text(content: Column) -> Column:
    """File bytes as UTF-8 text without a leading byte-order mark."""
    return F.regexp_replace(F.decode(content, "UTF-8"), r"^\uFEFF", "")


def _unquote(f: Column) -> Column:
    quoted = F.regexp_extract(f, f"^({QUOTED_PATTERN})", 1)
    inner = F.substr(quoted, F.lit(2), F.length(quoted) - 2)
    return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')),
                                              F.substr(f, F.length(quoted) + 1))).otherwise(f)


def record_fields(record: Column) -> Column:
    """Fields of one record, unquoted: surrounding quotes removed, doubled quotes halved,
    text after a closing quote kept as it is."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def csv_records(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Data records of CSV files with their file's header.

    Output: file_path, file_name, row_no (1 for the first data record), header
    (array of names), fields (array of texts). A header-only file gives no rows,
    or with ``keep_empty`` one marker row whose row_no and fields are NULL, so
    that its header still counts. Files whose quotes do not pair up fail the query.
    """
    text = file_text(F.col("content"))
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    checked = F.when(quotes % 2 == 0, text).otherwise(
        F.raise_error(F.concat(F.lit("unbalanced quotes in "), F.col("file_path"))))
    records = F.regexp_extract_all(checked, F.lit(RECORD_PATTERN), 0)
    with_records = files.select(
        "file_path", "file_name",
        records.alias("__records"),
    ).select(
        "file_path", "file_name",
        record_fields(F.get("__records", 0)).alias("header"),
        F.slice("__records", 2, F.greatest(F.size("__records") - 1, F.lit(0))).alias("__data"),
    )
    # An inner explode would have Spark look for files without records first, which cuts every file's text up several times.
    exploded = with_records.select(
        "file_path", "file_name", "header",
        F.posexplode_outer("__data").alias("__pos", "__record"))
    if not keep_empty:
        exploded = exploded.where(F.col("__pos").isNotNull())
    return exploded.select(
        "file_path", "file_name",
        (F.col("__pos") + 1).cast("bigint").alias("row_no"),
        "header",
        record_fields(F.col("__record")).alias("fields"),
    )


def csv_headers(files: DataFrame) -> DataFrame:
    """Each CSV file's header (array of names), read from the first record only."""
    first = F.regexp_extract(file_text(F.col("content")), r'^[\r\n]*+((?:[^"\r\n]++|"(?:[^"]++|"")*+")*+)', 1)
    return files.select("file_path", "file_name", record_fields(first).alias("header"))
