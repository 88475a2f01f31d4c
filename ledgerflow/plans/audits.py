"""Data-quality audits of the staging, refined and mart layers.

Each audit is a DataFrame job; the ``*_SQL`` constants state the same result
in plain SQL over the layer tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.casts import parse_date
from ledgerflow.operators.billing import mart_from_latest
from ledgerflow.operators.clean import complete_condition, filter_required, quarantine_incomplete
from ledgerflow.operators.versions import latest_per_key, superseded_versions, version_history
from ledgerflow.plans.mart import billing_mart_rows, mart_sql
from ledgerflow.plans.operator_jobs import LATEST_REFINED_SQL, published, refined, staged
from ledgerflow.plans.refine import REFINE_TRANSACTIONS_SQL, date_sql, refine_transactions
from ledgerflow.schema import CREDIT_TYPE, DEBIT_TYPE, REFINED_WIDTHS, STAGED_COLUMNS
from ledgerflow.session import run_folder
from ledgerflow.sources.sinks import write_parquet_snapshot

_COMPLETE_SQL = ("number IS NOT NULL AND date IS NOT NULL AND client_code IS NOT NULL "
                 "AND amount IS NOT NULL AND NOT isnan(amount) AND client_type IS NOT NULL")

# --- staging ----------------------------------------------------------------

QUARANTINE_INCOMPLETE_ROWS_SQL = f"""
SELECT *, concat_ws(',',
    CASE WHEN number IS NULL THEN 'number' END, CASE WHEN date IS NULL THEN 'date' END,
    CASE WHEN client_code IS NULL THEN 'client_code' END,
    CASE WHEN amount IS NULL OR isnan(amount) THEN 'amount' END,
    CASE WHEN client_type IS NULL THEN 'client_type' END) AS missing
FROM stt_staged WHERE NOT ({_COMPLETE_SQL})
"""


def run_quarantine_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows refinement drops, each with its missing columns, written to a side table."""
    rows = quarantine_incomplete(staged(spark, data_dir))
    path = f"{run_folder(spark, 'quarantine')}/stt_quarantine"
    write_parquet_snapshot(rows, path)
    return spark.read.parquet(path)


UNPARSEABLE_DATES_SQL = f"""
SELECT number, date, source_file,
       (number IS NOT NULL AND client_code IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
        AND client_type IS NOT NULL) AS blocks_refine
FROM stt_staged WHERE date IS NOT NULL AND {date_sql('date')} IS NULL
"""


def unparseable_dates(staged_rows: DataFrame) -> DataFrame:
    """Rows whose date text does not read as a date; ``blocks_refine`` when the row is
    otherwise complete, since refinement then fails."""
    others = [c for c in ("number", "client_code", "amount", "client_type")]
    return staged_rows.where(F.col("date").isNotNull() & parse_date("date").isNull()).select(
        "number", "date", "source_file", complete_condition(staged_rows, others).alias("blocks_refine"))


def run_unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with unreadable dates, flagged when they would fail the refine run."""
    return unparseable_dates(staged(spark, data_dir))


TRUNCATION_COLLISIONS_SQL = """
WITH v AS (
  SELECT 'client_code' AS field, client_code AS original, left(client_code, 20) AS cut_value
  FROM stt_staged WHERE client_code IS NOT NULL
  UNION ALL
  SELECT 'number', number, left(number, 256) FROM stt_staged WHERE number IS NOT NULL)
SELECT field, cut_value, count(DISTINCT original) AS originals, count(*) AS rows
FROM v GROUP BY field, cut_value HAVING count(DISTINCT original) >= 2
"""


def truncation_collisions(staged_rows: DataFrame, widths: dict | None = None) -> DataFrame:
    """Cut values reached by two or more distinct originals, per field.

    Values shorter than the width stay as they are and cannot collide, so they
    are left out before anything is shuffled. Originals are counted per value
    first, so the second aggregation sees one row per distinct original.
    """
    widths = widths or {"client_code": REFINED_WIDTHS["client_code"], "number": REFINED_WIDTHS["number"]}
    parts = []
    for name, width in widths.items():
        per_value = staged_rows.where(F.char_length(name) >= width).groupBy(F.col(name).alias("original")).agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(per_value.select(F.lit(name).alias("field"),
                                      F.substring("original", 1, width).alias("cut_value"), "n"))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    return (values.groupBy("field", "cut_value")
            .agg(F.count(F.lit(1)).alias("originals"), F.sum("n").cast("bigint").alias("rows"))
            .where(F.col("originals") >= 2))


def run_truncation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client codes and numbers that become equal when cut to their refined widths."""
    return truncation_collisions(staged(spark, data_dir))


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(STAGED_COLUMNS)}, count(*) AS copies
FROM stt_staged GROUP BY ALL HAVING count(*) >= 2
"""


def exact_duplicate_rows(staged_rows: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once (NULL equals NULL, NaN equals NaN) with copies.

    Rows are first counted by a hash, so that tasks hold whole rows only where
    the hash occurs again; these are then compared column by column.
    """
    cols = staged_rows.columns
    hashed = staged_rows.withColumn("__row", F.xxhash64(*cols))
    again = hashed.groupBy("__row").count().where("count > 1").select("__row")
    found = hashed.join(again, "__row", "left_semi")
    return found.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def run_exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows repeated with every column equal."""
    return exact_duplicate_rows(staged(spark, data_dir))


SAME_FILE_VERSION_TIES_SQL = f"""
SELECT number, source_file, count(*) AS rows,
       count(DISTINCT (date, client_code, amount, client_type)) AS variants
FROM stt_staged WHERE {_COMPLETE_SQL}
GROUP BY number, source_file HAVING count(DISTINCT (date, client_code, amount, client_type)) >= 2
"""


def same_file_version_ties(staged_rows: DataFrame) -> DataFrame:
    """(number, file) pairs listed more than once with differing values among complete rows."""
    complete = filter_required(staged_rows)
    return (complete.groupBy("number", "source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("date", "client_code", "amount", "client_type").alias("variants"))
            .where(F.col("variants") >= 2))


def run_same_file_version_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions one file lists more than once with different values."""
    return same_file_version_ties(staged(spark, data_dir))


# --- refined ----------------------------------------------------------------

_VERSION_ORDER = ("source_file DESC, date DESC, client_code DESC, client_type DESC, "
                  "amount DESC, insertdate DESC")

SUPERSEDED_VERSIONS_SQL = f"""
SELECT number, source_file, date, client_code, amount, client_type, winning_file FROM (
  SELECT *, row_number() OVER w AS rn, first_value(source_file) OVER w AS winning_file
  FROM stt_refined WINDOW w AS (PARTITION BY number ORDER BY {_VERSION_ORDER}))
WHERE rn > 1
"""


def run_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined rows that lose to a later version, with the winning file."""
    return superseded_versions(refined(spark, data_dir)).select(
        "number", "source_file", "date", "client_code", "amount", "client_type", "winning_file")


VERSION_COUNTS_SQL = """
SELECT number, count(*) AS versions, count(DISTINCT source_file) AS files,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM stt_refined GROUP BY number
"""


def run_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's version count, file count, and first and last file names."""
    return version_history(refined(spark, data_dir))


CORRECTED_TRANSACTIONS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY {_VERSION_ORDER}) AS rn,
         count(*) OVER (PARTITION BY number) AS n FROM stt_refined),
l AS (SELECT * FROM r WHERE rn = 1), e AS (SELECT * FROM r WHERE rn = n)
SELECT l.number, e.source_file AS first_file, l.source_file AS last_file,
       e.date AS first_date, l.date AS last_date, e.client_code AS first_client, l.client_code AS last_client,
       e.client_type AS first_type, l.client_type AS last_type, e.amount AS first_amount, l.amount AS last_amount
FROM l JOIN e USING (number)
WHERE l.date <> e.date OR l.client_code <> e.client_code OR l.client_type <> e.client_type OR l.amount <> e.amount
"""


def corrected_transactions(refined_rows: DataFrame) -> DataFrame:
    """Transactions whose latest version differs from their earliest in date, client, type or amount.

    Versions order as structs (file name first, then the tie-break columns), so
    the latest and earliest versions are the ``max`` and ``min`` of one struct
    per row: a single aggregation by number, combined map-side.
    """
    order = F.struct("source_file", "date", "client_code", "client_type", "amount", "insertdate")
    per_number = refined_rows.groupBy("number").agg(F.max(order).alias("l"), F.min(order).alias("e"))
    changed = ((F.col("l.date") != F.col("e.date")) | (F.col("l.client_code") != F.col("e.client_code"))
               | (F.col("l.client_type") != F.col("e.client_type")) | (F.col("l.amount") != F.col("e.amount")))
    return per_number.where(changed).select(
        "number",
        F.col("e.source_file").alias("first_file"), F.col("l.source_file").alias("last_file"),
        F.col("e.date").alias("first_date"), F.col("l.date").alias("last_date"),
        F.col("e.client_code").alias("first_client"), F.col("l.client_code").alias("last_client"),
        F.col("e.client_type").alias("first_type"), F.col("l.client_type").alias("last_type"),
        F.col("e.amount").alias("first_amount"), F.col("l.amount").alias("last_amount"))


def run_corrected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions changed by a later version."""
    return corrected_transactions(refined(spark, data_dir))


# --- mart checks --------------------------------------------------------------

MART_BALANCE_CHECK_SQL = f"""
WITH l AS ({LATEST_REFINED_SQL}),
t AS (SELECT count(DISTINCT number) AS transactions FROM stt_refined),
g AS (SELECT count(*) AS n,
             CASE WHEN client_type = 'C' THEN sum(amount) END AS debit,
             CASE WHEN client_type = 'V' THEN sum(amount) END AS credit
      FROM l GROUP BY date, client_code, client_type),
s AS (SELECT CAST(sum(n) AS BIGINT) AS counted, CAST(sum(debit) AS BIGINT) AS debit_total,
             CAST(sum(credit) AS BIGINT) AS credit_total FROM g),
c AS (SELECT CAST(sum(amount) FILTER (client_type = 'C') AS BIGINT) AS c_total,
             CAST(sum(amount) FILTER (client_type = 'V') AS BIGINT) AS v_total FROM l)
SELECT t.transactions, s.counted, c.c_total, s.debit_total, c.v_total, s.credit_total,
       (t.transactions = s.counted AND c.c_total = s.debit_total AND c.v_total = s.credit_total) AS ok
FROM t, s, c
"""


def mart_balance_check(refined_rows: DataFrame, as_of=None) -> DataFrame:
    """One row checking that the mart counts every latest transaction once and bills
    every C and V amount once.

    Three aggregations, each over one pass: distinct numbers of the refined
    table; C and V totals of the latest versions; and the mart (built with its
    hidden type kept, so a group split by insertdate is counted once) summed
    per group, then overall. Their one-row results are appended and folded
    into one row, so no join is needed.
    """
    latest = latest_per_key(refined_rows)
    mart = mart_from_latest(latest, as_of, keep_type=True)
    amount = F.col("amount").cast("bigint")
    transactions = refined_rows.agg(F.count_distinct("number").cast("bigint").alias("transactions"))
    totals = latest.agg(F.sum(F.when(F.col("client_type") == DEBIT_TYPE, amount)).alias("c_total"),
                        F.sum(F.when(F.col("client_type") == CREDIT_TYPE, amount)).alias("v_total"))
    groups = mart.groupBy("date", "client_code", "client_type").agg(
        F.max("stt_count").alias("n"), F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    billed = groups.agg(F.sum("n").cast("bigint").alias("counted"), F.sum("d").cast("bigint").alias("debit_total"),
                        F.sum("c").cast("bigint").alias("credit_total"))
    names = ["transactions", "counted", "c_total", "debit_total", "v_total", "credit_total"]

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(n) if n in df.columns else F.lit(None)).cast("bigint").alias(n) for n in names])

    row = widen(transactions).unionByName(widen(totals)).unionByName(widen(billed)).agg(
        *[F.max(n).alias(n) for n in names])
    ok = ((F.col("transactions") == F.col("counted")) & F.col("c_total").eqNullSafe(F.col("debit_total"))
          & F.col("v_total").eqNullSafe(F.col("credit_total")))
    return row.select(*names, ok.alias("ok"))


def run_mart_balance_check(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Balance check of the billing mart built from the refined table."""
    return mart_balance_check(refined(spark, data_dir), as_of)


def _side(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("date", "client_code").agg(
        F.sum("stt_count").cast("bigint").alias(f"{prefix}_count"),
        F.sum("debit").cast("bigint").alias(f"{prefix}_debit"),
        F.sum("credit").cast("bigint").alias(f"{prefix}_credit"))


def mart_reconcile(fresh: DataFrame, published_rows: DataFrame) -> DataFrame:
    """Per (date, client): both sides' sums of count, debit and credit and a status.

    Both sides are aggregated before the full outer join, so the join sees one
    row per (date, client) on each side.
    """
    joined = _side(fresh, "fresh").join(_side(published_rows, "published"), ["date", "client_code"], "full_outer")
    fresh_here = F.col("fresh_count").isNotNull()
    pub_here = F.col("published_count").isNotNull()
    same = (F.col("fresh_count").eqNullSafe(F.col("published_count"))
            & F.col("fresh_debit").eqNullSafe(F.col("published_debit"))
            & F.col("fresh_credit").eqNullSafe(F.col("published_credit")))
    status = (F.when(~pub_here, F.lit("only_fresh")).when(~fresh_here, F.lit("only_published"))
              .when(same, F.lit("match")).otherwise(F.lit("differs")))
    return joined.select("date", "client_code", "fresh_count", "published_count", "fresh_debit",
                         "published_debit", "fresh_credit", "published_credit", status.alias("status"))


MART_RECONCILE_PUBLISHED_SQL = f"""
WITH fresh AS ({mart_sql('stt_refined')}),
f AS (SELECT date, client_code, CAST(sum(stt_count) AS BIGINT) AS fresh_count,
             CAST(sum(debit) AS BIGINT) AS fresh_debit, CAST(sum(credit) AS BIGINT) AS fresh_credit
      FROM fresh GROUP BY ALL),
p AS (SELECT date, client_code, CAST(sum(stt_count) AS BIGINT) AS published_count,
             CAST(sum(debit) AS BIGINT) AS published_debit, CAST(sum(credit) AS BIGINT) AS published_credit
      FROM billing_published GROUP BY ALL)
SELECT coalesce(f.date, p.date) AS date, coalesce(f.client_code, p.client_code) AS client_code,
       fresh_count, published_count, fresh_debit, published_debit, fresh_credit, published_credit,
       CASE WHEN p.date IS NULL THEN 'only_fresh' WHEN f.date IS NULL THEN 'only_published'
            WHEN fresh_count IS NOT DISTINCT FROM published_count
             AND fresh_debit IS NOT DISTINCT FROM published_debit
             AND fresh_credit IS NOT DISTINCT FROM published_credit THEN 'match'
            ELSE 'differs' END AS status
FROM f FULL OUTER JOIN p ON f.date = p.date AND f.client_code = p.client_code
"""


def run_mart_reconcile_published(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """A fresh mart of the refined table compared with the published mart per date and client."""
    return mart_reconcile(billing_mart_rows(refined(spark, data_dir), as_of), published(spark, data_dir))


LOAD_ROW_COUNT_SQL = f"""
WITH r AS ({REFINE_TRANSACTIONS_SQL})
SELECT 'staged' AS layer, count(*) AS rows FROM stt_staged
UNION ALL SELECT 'refined', count(*) FROM r
UNION ALL SELECT 'deduplicated', count(DISTINCT number) FROM r
UNION ALL SELECT 'mart', count(*) FROM ({mart_sql('r')})
"""


def load_row_count(staged_rows: DataFrame, as_of=None) -> DataFrame:
    """Rows per layer of a billing run: staged, refined, deduplicated and mart, as four rows.

    Staged and refined counts come from one pass over the snapshot; the
    deduplicated count is the number of latest versions (one per distinct
    number), which the mart is built from, so that subtree is shared.
    """
    ref = refine_transactions(staged_rows, as_of)
    latest = latest_per_key(ref)
    mart = mart_from_latest(latest, as_of)
    counts = staged_rows.agg(F.count(F.lit(1)).alias("staged"),
                             F.count_if(complete_condition(staged_rows)).alias("refined"))
    layers = counts.select(F.explode(F.array(
        F.struct(F.lit("staged").alias("layer"), F.col("staged").alias("rows")),
        F.struct(F.lit("refined").alias("layer"), F.col("refined").alias("rows")))).alias("m")).select("m.*")
    deduplicated = latest.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("deduplicated").alias("layer"), "rows")
    marts = mart.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("mart").alias("layer"), "rows")
    return layers.unionByName(deduplicated).unionByName(marts)


def run_load_row_count(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Row counts of each layer of a billing run over the staging snapshot."""
    return load_row_count(staged(spark, data_dir), as_of)


MART_PUBLICATION_DIFF_SQL = f"""
WITH f AS (SELECT date, client_code, stt_count, debit, credit FROM ({mart_sql('stt_refined')})),
p AS (SELECT date, client_code, stt_count, debit, credit FROM billing_published)
SELECT *, 'added' AS change FROM (SELECT * FROM f EXCEPT ALL SELECT * FROM p)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM p EXCEPT ALL SELECT * FROM f)
"""

DIFF_COLUMNS = ("date", "client_code", "stt_count", "debit", "credit")


def mart_publication_diff(fresh: DataFrame, published_rows: DataFrame) -> DataFrame:
    """Rows a fresh mart would add to or remove from the published mart, timestamps ignored.

    Rows compare on all published values, NULL equal to NULL, and as
    multisets: fresh copies count up and published ones down in a single
    aggregation, and each row comes out as often as one side has it in surplus.
    """
    f = fresh.select(*DIFF_COLUMNS, F.lit(1).alias("copies"))
    p = published_rows.select(*DIFF_COLUMNS, F.lit(-1).alias("copies"))
    surplus = f.unionByName(p).groupBy(*DIFF_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    return (surplus.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("copies"))))
            .select(*DIFF_COLUMNS, F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change")))


def run_mart_publication_diff(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows added to and removed from the published mart by a fresh mart of the refined table."""
    return mart_publication_diff(billing_mart_rows(refined(spark, data_dir), as_of), published(spark, data_dir))


CORRECTIONS_PER_DAY_SQL = f"""
WITH c AS ({CORRECTED_TRANSACTIONS_SQL}),
e AS (SELECT first_date AS date, 'out' AS kind FROM c WHERE first_date <> last_date
      UNION ALL SELECT last_date, 'in' FROM c WHERE first_date <> last_date
      UNION ALL SELECT last_date, 'same' FROM c WHERE first_date = last_date)
SELECT date, count(*) FILTER (kind = 'in') AS moved_in, count(*) FILTER (kind = 'out') AS moved_out,
       count(*) FILTER (kind = 'same') AS changed_in_place
FROM e GROUP BY date
"""


def corrections_per_day(refined_rows: DataFrame) -> DataFrame:
    """Per billing date: transactions a later version moved in, moved out, or changed in place.

    Built on ``corrected_transactions`` (earliest against latest version): a
    transaction whose date changed counts as moved out of its first date and
    into its last; one that kept its date but changed client, type or amount
    counts as changed in place. Each correction becomes one or two date events,
    counted in a single aggregation.
    """
    corrected = corrected_transactions(refined_rows)
    moved = F.col("first_date") != F.col("last_date")
    events = F.when(moved, F.array(F.struct(F.col("first_date").alias("date"), F.lit("out").alias("kind")),
                                   F.struct(F.col("last_date").alias("date"), F.lit("in").alias("kind")))
                    ).otherwise(F.array(F.struct(F.col("last_date").alias("date"), F.lit("same").alias("kind"))))
    exploded = corrected.select(F.explode(events).alias("e")).select("e.date", "e.kind")
    return exploded.groupBy("date").agg(
        F.count_if(F.col("kind") == "in").alias("moved_in"),
        F.count_if(F.col("kind") == "out").alias("moved_out"),
        F.count_if(F.col("kind") == "same").alias("changed_in_place"))


def run_corrections_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing date, the transactions later versions moved in, moved out or changed in place."""
    return corrections_per_day(refined(spark, data_dir))
