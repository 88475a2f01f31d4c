"""Staging snapshot to refined table.

Keep complete rows, cast them to the fixed refined schema and stamp one load
time. The whole step is one narrow stage (scan, filter, project): no shuffle,
no Python. The filter runs before the casts, so a bad value in a dropped row
never fails the run, while a kept row whose date does not parse or whose
amount overflows 32 bits fails it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.functions.casts import audit_timestamp, cast_bounded_text, cast_date, cast_whole_amount
from ledgerflow.operators.clean import filter_required
from ledgerflow.plans.clock import REPORT_AS_OF_JAKARTA
from ledgerflow.schema import BUSINESS_COLUMNS, REFINED_WIDTHS


def refine_transactions(staged: DataFrame, as_of=None) -> DataFrame:
    """Refined rows of a staging snapshot, stamped with ``as_of`` as Jakarta wall-clock time.

    Columns: number, date, client_code, amount, client_type, source_file, insertdate.
    Repeated rows and repeated numbers all stay; other staged columns are ignored.
    """
    kept = filter_required(staged, BUSINESS_COLUMNS)
    types = {f.name: f.dataType for f in kept.schema.fields}
    return kept.select(
        cast_bounded_text("number", REFINED_WIDTHS["number"], types["number"]).alias("number"),
        cast_date("date", types["date"]).alias("date"),
        cast_bounded_text("client_code", REFINED_WIDTHS["client_code"], types["client_code"]).alias("client_code"),
        cast_whole_amount("amount", types["amount"]).alias("amount"),
        cast_bounded_text("client_type", REFINED_WIDTHS["client_type"], types["client_type"]).alias("client_type"),
        cast_bounded_text("source_file", REFINED_WIDTHS["source_file"], types["source_file"]).alias("source_file"),
        audit_timestamp(as_of).alias("insertdate"),
    )


def date_sql(col: str) -> str:
    """SQL reading a date text the way ``parse_date`` does: text before a blank or 'T',
    then ISO, slashed ISO, month-first with slashes or dashes, or compact digits."""
    core = f"regexp_extract({col}, '^[^ T]*', 0)"
    forms = [
        (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
        (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
        (r"\d{1,2}-\d{1,2}-\d{4}", "%m-%d-%Y"),
        (r"\d{8}", "%Y%m%d"),
    ]
    parts = [f"CASE WHEN regexp_full_match({core}, '{pattern}') THEN try_strptime({core}, '{fmt}')::DATE END"
             for pattern, fmt in forms]
    return "coalesce(" + ", ".join(parts) + ")"


REFINE_TRANSACTIONS_SQL = f"""
SELECT left(number, 256) AS number, {date_sql('date')} AS date, left(client_code, 20) AS client_code,
       CAST(round_even(amount, 0) AS INTEGER) AS amount, left(client_type, 10) AS client_type,
       left(source_file, 256) AS source_file, TIMESTAMP '{REPORT_AS_OF_JAKARTA}' AS insertdate
FROM stt_staged
WHERE number IS NOT NULL AND date IS NOT NULL AND client_code IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount) AND client_type IS NOT NULL
"""
