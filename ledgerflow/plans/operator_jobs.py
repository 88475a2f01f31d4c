"""Single-operator jobs over the layer tables.

Each ``run_*`` function takes a session and the folder holding the layer
tables (``stt_staged``, ``stt_refined``, ``billing_published`` as Parquet)
and returns the operator's result as a DataFrame. The ``*_SQL`` constants
state the same results in plain SQL over those tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.casts import (
    audit_timestamp, cast_bounded_text, cast_whole_amount, parse_date, value_when,
)
from ledgerflow.functions.missing import MISSING_TOKENS
from ledgerflow.operators import billing, clean, types, versions
from ledgerflow.plans.clock import REPORT_AS_OF_JAKARTA
from ledgerflow.plans.refine import date_sql
from ledgerflow.schema import CREDIT_TYPE, DEBIT_TYPE, REFINED_WIDTHS, STAGED_COLUMNS
from ledgerflow.session import read_table


_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# Latest version per number in SQL: greatest file name, ties by the other columns.
LATEST_REFINED_SQL = """
SELECT * FROM stt_refined
QUALIFY row_number() OVER (PARTITION BY number ORDER BY source_file DESC, date DESC,
        client_code DESC, client_type DESC, amount DESC, insertdate DESC) = 1
"""


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stt_staged")


def refined(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stt_refined")


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "billing_published")


# --- staging snapshot -------------------------------------------------------

NORMALIZE_MISSING_SQL = f"""
SELECT CASE WHEN number IN ({_TOKENS_SQL}) THEN NULL ELSE number END AS number,
       CASE WHEN date IN ({_TOKENS_SQL}) THEN NULL ELSE date END AS date,
       CASE WHEN client_code IN ({_TOKENS_SQL}) THEN NULL ELSE client_code END AS client_code,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       CASE WHEN client_type IN ({_TOKENS_SQL}) THEN NULL ELSE client_type END AS client_type,
       CASE WHEN source_file IN ({_TOKENS_SQL}) THEN NULL ELSE source_file END AS source_file,
       CASE WHEN note IN ({_TOKENS_SQL}) THEN NULL ELSE note END AS note,
       CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg
FROM stt_staged
"""


def run_normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with missing-value tokens and NaN turned into NULL."""
    return clean.normalize_missing(staged(spark, data_dir))


FILTER_REQUIRED_SQL = """
SELECT * FROM stt_staged
WHERE number IS NOT NULL AND date IS NOT NULL AND client_code IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND client_type IS NOT NULL
"""


def run_filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose five business columns are all present."""
    return clean.filter_required(staged(spark, data_dir))


PROJECT_COLUMNS_SQL = "SELECT number, date, client_code, amount, client_type, source_file FROM stt_staged"


def run_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with only the six business columns."""
    return clean.project_columns(staged(spark, data_dir), STAGED_COLUMNS[:6])


SCAN_PARQUET_SQL = "SELECT * FROM stt_staged"


def run_scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging snapshot with its stored schema."""
    return staged(spark, data_dir)


CAST_BOUNDED_TEXT_SQL = """
SELECT left(number, 256) AS number, left(client_code, 20) AS client_code,
       left(client_type, 10) AS client_type, left(source_file, 256) AS source_file
FROM stt_staged
"""


def run_cast_bounded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged text columns cut to their refined widths."""
    df = staged(spark, data_dir)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    cols = ("number", "client_code", "client_type", "source_file")
    return df.select(*[cast_bounded_text(c, REFINED_WIDTHS[c], dtypes[c]).alias(c) for c in cols])


CAST_DATE_SQL = f"""
SELECT date_text, {date_sql('date_text')} AS parsed
FROM (SELECT DISTINCT date AS date_text FROM stt_staged WHERE date IS NOT NULL)
"""


def run_cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged date text with the calendar date it reads as, or NULL."""
    texts = staged(spark, data_dir).where(F.col("date").isNotNull()).select(
        F.col("date").alias("date_text")).distinct()
    return texts.select("date_text", parse_date("date_text").alias("parsed"))


CAST_WHOLE_AMOUNT_SQL = """
SELECT amount, CAST(round_even(amount, 0) AS INTEGER) AS whole
FROM (SELECT DISTINCT amount FROM stt_staged WHERE amount IS NOT NULL AND NOT isnan(amount))
"""


def run_cast_whole_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged amount with its 32-bit whole value, halves to even."""
    amounts = staged(spark, data_dir).where(F.col("amount").isNotNull() & ~F.isnan("amount")) \
        .select("amount").distinct()
    return amounts.select("amount", cast_whole_amount("amount", amounts.schema["amount"].dataType).alias("whole"))


# --- refined table ----------------------------------------------------------

AUDIT_TIMESTAMP_SQL = f"""
SELECT number, source_file, TIMESTAMP '{REPORT_AS_OF_JAKARTA}' AS stamped FROM stt_refined
"""


def run_audit_timestamp(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each refined row stamped with one Jakarta wall-clock time."""
    return refined(spark, data_dir).select("number", "source_file", audit_timestamp(as_of).alias("stamped"))


VALUE_WHEN_SQL = """
SELECT number, source_file,
       CASE WHEN client_type = 'C' THEN amount END AS debit,
       CASE WHEN client_type = 'V' THEN amount END AS credit
FROM stt_refined
"""


def run_value_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refined amount as debit (type C) or credit (type V)."""
    return refined(spark, data_dir).select(
        "number", "source_file",
        value_when("client_type", DEBIT_TYPE, "amount").alias("debit"),
        value_when("client_type", CREDIT_TYPE, "amount").alias("credit"))


RANK_VERSIONS_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY number ORDER BY source_file DESC, date DESC,
        client_code DESC, client_type DESC, amount DESC, insertdate DESC) AS BIGINT) AS rn
FROM stt_refined
"""


def run_rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined rows numbered per transaction, latest version first."""
    return versions.rank_versions(refined(spark, data_dir))


LATEST_PER_KEY_SQL = LATEST_REFINED_SQL


def run_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every transaction."""
    return versions.latest_per_key(refined(spark, data_dir))


COUNT_BY_GROUP_SQL = f"""
SELECT date, client_code, client_type, count(*) AS stt_count
FROM ({LATEST_REFINED_SQL}) GROUP BY date, client_code, client_type
"""


def run_count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest versions counted per date, client and type."""
    return billing.count_by_group(versions.latest_per_key(refined(spark, data_dir)))


SUM_BY_GROUP_SQL = f"""
SELECT date, client_code, client_type, CAST(sum(amount) AS BIGINT) AS total_amount
FROM ({LATEST_REFINED_SQL}) GROUP BY date, client_code, client_type
"""


def run_sum_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-version amounts totalled per date, client and type."""
    return billing.sum_by_group(versions.latest_per_key(refined(spark, data_dir)))


DEBIT_CREDIT_SPLIT_SQL = f"""
SELECT date, client_code, client_type,
       CAST(CASE WHEN client_type = 'C' THEN sum(amount) END AS BIGINT) AS debit,
       CAST(CASE WHEN client_type = 'V' THEN sum(amount) END AS BIGINT) AS credit
FROM ({LATEST_REFINED_SQL}) GROUP BY date, client_code, client_type
"""


def run_debit_credit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group totals as debit or credit by client type, with the type shown."""
    return billing.debit_credit_split(versions.latest_per_key(refined(spark, data_dir)))


ATTACH_GROUP_COUNT_SQL = f"""
WITH l AS ({LATEST_REFINED_SQL}),
c AS (SELECT date, client_code, client_type, count(*) AS group_count FROM l GROUP BY ALL)
SELECT l.number, c.group_count FROM l LEFT JOIN c USING (date, client_code, client_type)
"""


def run_attach_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest version with the size of its date, client and type group."""
    latest = versions.latest_per_key(refined(spark, data_dir))
    counts = billing.count_by_group(latest, name="group_count")
    return billing.attach_group_count(latest, counts, name="group_count").select("number", "group_count")


CONFORM_TYPES_NARROW_SQL = """
SELECT number, strftime(date, '%Y-%m-%d') AS date, client_code, CAST(amount AS VARCHAR) AS amount,
       client_type, source_file, insertdate
FROM stt_refined
"""


def run_conform_types_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined table mapped to the narrow landing types."""
    return types.conform_types_narrow(refined(spark, data_dir))


CONFORM_TYPES_WIDE_SQL = """
SELECT number, date, client_code, CAST(amount AS BIGINT) AS amount, client_type, source_file, insertdate
FROM stt_refined
"""


def run_conform_types_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined table mapped to the wide publishing types."""
    return types.conform_types_wide(refined(spark, data_dir))


UNION_BY_NAME_SQL = """
SELECT number, date, client_code, amount, client_type, source_file, note, weight_kg,
       CAST(NULL AS TIMESTAMP) AS insertdate FROM stt_staged
UNION ALL
SELECT number, strftime(date, '%Y-%m-%d'), client_code, CAST(amount AS DOUBLE), client_type, source_file,
       NULL, NULL, insertdate FROM stt_refined
"""


def run_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging snapshot and refined table appended by column name."""
    return types.union_by_name([staged(spark, data_dir), refined(spark, data_dir)])


# --- published mart ---------------------------------------------------------

SORT_REPORT_SQL = "SELECT * FROM billing_published ORDER BY date, client_code"


def run_sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published billing report in date, client order."""
    return billing.sort_report(published(spark, data_dir))
