"""Jobs over the landing store: listing, routing, file scans, staging and ingest.

Every ``run_*`` function reads the landing store table ``stt_file`` (one row
per file with its bytes) from ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.clean import complete_condition, normalize_missing
from ledgerflow.operators.types import infer_column_types, union_by_name
from ledgerflow.plans import staging
from ledgerflow.plans.layers import layer_location
from ledgerflow.plans.mart import REFINED_TABLE
from ledgerflow.plans.operator_jobs import staged
from ledgerflow.plans.refine import refine_transactions
from ledgerflow.schema import BUSINESS_COLUMNS, SOURCE_FILE
from ledgerflow.session import read_table
from ledgerflow.sources import landing, sinks

LANDING = "landing"


def landing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stt_file")


# --- listing and routing ----------------------------------------------------

_TOP_LEVEL_SQL = ("starts_with(file_path, 'landing/') AND NOT contains(substr(file_path, 9), '/') "
                  "AND NOT starts_with(file_name, '.')")

SCAN_FOLDER_SQL = f"SELECT file_path, file_name, size_bytes FROM stt_file WHERE {_TOP_LEVEL_SQL}"


def run_scan_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level, non-hidden files of the landing folder with name and size."""
    return landing.scan_folder(landing_store(spark, data_dir), LANDING)


ROUTE_BY_EXTENSION_SQL = f"""
SELECT file_path, file_name,
       CASE WHEN ends_with(lower(file_name), '.csv') THEN 'csv'
            WHEN ends_with(lower(file_name), '.xlsx') OR ends_with(lower(file_name), '.xls') THEN 'excel'
            ELSE 'unsupported' END AS format
FROM stt_file WHERE {_TOP_LEVEL_SQL}
"""


def run_route_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed file with the reader its suffix selects ('unsupported' files are skipped)."""
    return landing.route_by_extension(landing.scan_folder(landing_store(spark, data_dir), LANDING))


SKIPPED_FILES_SQL = """
SELECT file_path,
       CASE WHEN contains(substr(file_path, 9), '/') THEN 'subfolder'
            WHEN starts_with(file_name, '.') THEN 'hidden'
            ELSE 'unsupported' END AS reason,
       size_bytes
FROM stt_file
WHERE NOT starts_with(file_path, 'landing/') OR contains(substr(file_path, 9), '/')
   OR starts_with(file_name, '.')
   OR NOT (ends_with(lower(file_name), '.csv') OR ends_with(lower(file_name), '.xlsx'))
"""


def run_skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing file staging does not read, with the reason."""
    files = landing_store(spark, data_dir).select("file_path", "file_name", "size_bytes")
    return landing.skipped_files(files, LANDING)


# --- file scans -------------------------------------------------------------

def scan_csv(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """Text rows of every top-level CSV file, values as written, bound by header name."""
    return staging.scan_landing_text(files, folder, formats=("csv",))


def scan_excel(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """Text rows of the first sheet of every top-level .xlsx workbook, bound by header name."""
    return staging.scan_landing_text(files, folder, formats=("excel",))


def run_scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level CSV file read into text rows."""
    return scan_csv(landing_store(spark, data_dir))


def run_scan_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level Excel workbook's first sheet read into text rows."""
    return scan_excel(landing_store(spark, data_dir))


def run_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined CSV rows with tokens nulled and each column given its narrowest type."""
    text = normalize_missing(scan_csv(landing_store(spark, data_dir)), skip=(SOURCE_FILE,))
    return infer_column_types(text)


def run_tag_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV and workbook row's number with the exact base name of its file."""
    files = landing_store(spark, data_dir)
    return staging.scan_landing_text(files, LANDING, columns=["number"]).select("number", SOURCE_FILE)


# --- inventories ------------------------------------------------------------

def header_text() -> F.Column:
    """A file's header as its names in file order joined by commas."""
    return F.concat_ws(",", F.transform("header", lambda h: F.coalesce(h, F.lit(""))))


def header_inventory(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """Distinct headers (names in file order, joined by commas) with their files and data rows.

    One parse of the files; a file without data rows contributes a marker row,
    so it is counted with zero rows. Both aggregations combine map-side.
    """
    records = staging.landing_records(files, folder, keep_empty=True)
    per_file = records.groupBy("file_path", header_text().alias("header")).agg(F.count("row_no").alias("rows"))
    return per_file.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("data_rows"))


def run_header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct column headers of the landing files, with files and data rows per header."""
    return header_inventory(landing_store(spark, data_dir))


def rows_per_file(files: DataFrame, folder: str = LANDING) -> DataFrame:
    """For every file staging reads: data rows, and how many are complete after token nulling.

    One parse of the files; a header-only file contributes a marker row and
    appears with zero rows.
    """
    records = staging.landing_records(files, folder, keep_empty=True)
    text = normalize_missing(staging.bind_columns(records, BUSINESS_COLUMNS, keep=("row_no",)),
                             skip=(SOURCE_FILE,))
    is_row = F.col("row_no").isNotNull()
    return text.groupBy(SOURCE_FILE).agg(
        F.count("row_no").alias("rows"),
        F.count_if(is_row & complete_condition(text, BUSINESS_COLUMNS)).alias("complete"))


def run_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and complete rows of every file staging reads."""
    return rows_per_file(landing_store(spark, data_dir))


# --- staging and ingest -----------------------------------------------------

def run_stage_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every top-level CSV and Excel file into a new snapshot and read it back."""
    path = staging.new_snapshot_path(spark)
    report = staging.stage_folder(landing_store(spark, data_dir), path, LANDING)
    if report is None:
        raise RuntimeError("no usable landing file and no earlier snapshot")
    return spark.read.parquet(path)


def ingest_to_refined(spark: SparkSession, files: DataFrame, snapshot_path: str, as_of=None,
                      target: str = REFINED_TABLE, folder: str = LANDING) -> DataFrame:
    """Stage the landing files into the snapshot, then refine the snapshot into ``target``.

    When no file is usable the existing snapshot is refined instead. Each write
    replaces its target only after it is complete, so a failure leaves the
    earlier snapshot and table readable; the transient text rows are removed
    only after both writes succeeded.
    """
    staged_rows = staging.stage_rows(files, folder)
    transient = None
    if staged_rows is not None:
        rows, transient = staged_rows
        sinks.write_parquet_snapshot(rows, snapshot_path)
    snapshot = spark.read.parquet(snapshot_path)
    sinks.materialize_table(refine_transactions(snapshot, as_of), target,
                            layer_location(spark, target.split(".")[0]))
    if transient is not None:
        staging.remove_own_folder(spark, transient)
    return spark.table(target)


def run_ingest_to_refined(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Landing files through staging to the refined table, in one job."""
    return ingest_to_refined(spark, landing_store(spark, data_dir), staging.new_snapshot_path(spark), as_of)


def new_landing_files(snapshot: DataFrame, files: DataFrame, folder: str = LANDING) -> DataFrame:
    """Readable landing files whose base name is no ``source_file`` of the snapshot.

    Known names are found with a left-anti join of the files on the snapshot's
    distinct ``source_file`` values (one per file, so small); this is also the
    report of the files an append adds.
    """
    known = snapshot.select(F.col(SOURCE_FILE).alias("file_name")).distinct()
    return landing.readable(files, folder).join(known, "file_name", "left_anti")


def append_new_files(snapshot: DataFrame, files: DataFrame, folder: str = LANDING) -> tuple[DataFrame, str | None]:
    """The snapshot plus the staged rows of readable files whose name it does not hold yet.

    Columns that the snapshot keeps as text stay text in the new rows, so
    identifiers keep their leading zeros; other columns are widened as in
    ``union_by_name``. Returns the combined rows and the transient folder to
    remove after they are written (None when nothing is new).
    """
    new_files = new_landing_files(snapshot, files, folder)
    text_cols = tuple(f.name for f in snapshot.schema.fields if f.dataType.simpleString() == "string")
    staged_rows = staging.stage_rows(new_files, folder, keep_text=text_cols)
    if staged_rows is None:
        return snapshot, None
    rows, transient = staged_rows
    return union_by_name([snapshot, rows]), transient


@dataclass
class AppendReport:
    """What an append to the staging snapshot did."""
    files_appended: int
    rows_appended: int
    rewritten: bool


def append_to_snapshot(spark: SparkSession, snapshot_path: str, files: DataFrame,
                       folder: str = LANDING) -> AppendReport:
    """Add to the snapshot at ``snapshot_path`` the rows of landing files it does not hold yet.

    When the new rows fit the snapshot's columns and types they are written
    as additional files of the snapshot (appending commits all files of the
    job or none); when a column must be added or widened, the combined rows
    replace the snapshot through the side-by-side swap. Either way a failed
    run leaves the old snapshot readable, and a second run adds nothing.
    """
    snapshot = spark.read.parquet(snapshot_path)
    new_files = new_landing_files(snapshot, files, folder)
    count = new_files.select("file_path").count()
    if not count:
        return AppendReport(0, 0, False)
    text_cols = tuple(f.name for f in snapshot.schema.fields if f.dataType.simpleString() == "string")
    staged_rows = staging.stage_rows(new_files, folder, keep_text=text_cols)
    if staged_rows is None:
        return AppendReport(0, 0, False)
    rows, transient = staged_rows
    fits = union_by_name([snapshot.limit(0), rows.limit(0)]).schema == snapshot.schema
    if fits:
        aligned = union_by_name([snapshot.limit(0), rows])
        report = sinks.write_rows_appended(aligned, snapshot_path)
    else:
        old_rows = snapshot.count()
        report = sinks.write_parquet_snapshot(union_by_name([snapshot, rows]), snapshot_path)
        report.rows_written -= old_rows
    staging.remove_own_folder(spark, transient)
    return AppendReport(count, report.rows_written, not fits)


def run_append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend a copy of the staging snapshot with the rows of landing files it lacks."""
    path = staging.new_snapshot_path(spark)
    sinks.write_parquet_snapshot(staged(spark, data_dir), path)
    append_to_snapshot(spark, path, landing_store(spark, data_dir))
    return spark.read.parquet(path)


def arrival_order_conflicts(refined_rows: DataFrame, files: DataFrame, folder: str = LANDING) -> DataFrame:
    """Numbers whose latest version by file name is not the version that arrived last.

    Pairs (number, file) are made distinct first, joined to their file's
    arrival time (one row per file), then reduced per number with ``max`` and
    ``max_by``, all hash aggregations with map-side combining.
    """
    arrivals = landing.readable(files.select("file_path", "file_name", "modified_at"), folder).select(
        F.col("file_name").alias(SOURCE_FILE), "modified_at")
    pairs = refined_rows.select("number", SOURCE_FILE).distinct().join(arrivals, SOURCE_FILE)
    arrival_key = F.struct("modified_at", SOURCE_FILE)
    per_number = pairs.groupBy("number").agg(
        F.max(SOURCE_FILE).alias("name_winner"),
        F.max(arrival_key).alias("__arrival"),
        F.max_by(F.col("modified_at"), F.col(SOURCE_FILE)).alias("name_winner_arrived"),
    )
    return per_number.where(F.col("name_winner") != F.col("__arrival." + SOURCE_FILE)).select(
        "number", "name_winner", "name_winner_arrived",
        F.col("__arrival." + SOURCE_FILE).alias("arrival_winner"),
        F.col("__arrival.modified_at").alias("arrival_winner_arrived"))


def run_arrival_order_conflicts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Transactions whose file-name winner is not their last-arrived version."""
    files = landing_store(spark, data_dir)
    staged_rows = staging.stage_rows(files, LANDING)
    if staged_rows is None:
        raise RuntimeError("no usable landing file")
    rows, transient = staged_rows
    found = arrival_order_conflicts(refine_transactions(rows, as_of), files).checkpoint()
    staging.remove_own_folder(spark, transient)
    return found


def late_landing_files(files: DataFrame, max_days: int = 7, folder: str = LANDING) -> DataFrame:
    """Readable files that arrived more than ``max_days`` days after the latest
    transaction date among their rows, with that date and the delay.

    Such files rewrite billing days that may already be published. Dates are
    read as refinement reads them; unreadable or missing dates are ignored.
    One parse of the files, one aggregation per file.
    """
    from ledgerflow.functions.casts import parse_date
    text = normalize_missing(staging.scan_landing_text(files, folder, ["date"]), skip=(SOURCE_FILE,))
    latest = text.groupBy(SOURCE_FILE).agg(
        F.max(parse_date("date")).alias("latest_date"), F.count(F.lit(1)).alias("rows"))
    arrivals = landing.readable(files.select("file_path", "file_name", "modified_at"), folder).select(
        F.col("file_name").alias(SOURCE_FILE), F.col("modified_at").alias("arrived_at"))
    joined = latest.join(arrivals, SOURCE_FILE)
    delay = F.datediff(F.to_date("arrived_at"), F.col("latest_date"))
    return joined.select(SOURCE_FILE, "arrived_at", "latest_date", delay.alias("days_late"), "rows").where(
        F.col("days_late") > max_days)


def run_late_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that arrived more than a week after the latest date they carry."""
    return late_landing_files(landing_store(spark, data_dir))
