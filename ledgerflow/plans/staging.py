"""Landing folder to staging snapshot.

Combine every top-level CSV and Excel file of the landing folder into one
snapshot that records each row's source file:

1. select the readable files (top level, not hidden, ``.csv`` / ``.xlsx``);
2. parse every file once (CSV in Spark SQL, workbooks in ``mapInArrow``) into
   records that carry their file's header, and write them to the shared
   checkpoint folder; the same write gathers the distinct headers (a handful
   of short arrays) as an observed metric, which fixes the output columns:
   the union of header names;
3. bind each value to its own file's header name and turn missing-value
   tokens into NULL;
4. choose each column's type in one aggregation over the written records;
5. cast and write the snapshot beside the old one, then swap it in.

Nothing in these steps groups or sorts: every stage is narrow, so the job
scales with the number of input partitions and never shuffles file bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.clean import normalize_missing
from ledgerflow.operators.types import DEFAULT_KEEP_TEXT, infer_column_types
from ledgerflow.schema import SOURCE_FILE, STAGED_COLUMNS
from ledgerflow.session import run_folder
from ledgerflow.sources import sinks
from ledgerflow.sources.csv_split import assemble_records, write_marked_lines
from ledgerflow.sources.csv_text import csv_headers, csv_records
from ledgerflow.sources.excel import excel_headers, excel_records
from ledgerflow.sources.landing import read_landing_folder, readable, relative_path, skipped_files

# The staging layer's standard columns, always present and in this order; other
# header names follow alphabetically and the file name comes last.
PREFERRED_ORDER = tuple(c for c in STAGED_COLUMNS if c != SOURCE_FILE)


def _is_csv():
    return F.lower(F.col("file_name")).endswith(".csv")


def _is_xlsx():
    return F.lower(F.col("file_name")).endswith(".xlsx")


BOTH = ("csv", "excel")


def landing_records(files: DataFrame, folder: str = "landing", formats: Sequence[str] = BOTH,
                    keep_empty: bool = False) -> DataFrame:
    """Data records of every readable landing file: file_path, file_name, row_no, header,
    fields, format ('csv' or 'excel').

    With ``keep_empty`` a file without data rows gives one marker row whose
    row_no and fields are NULL.
    """
    chosen = readable(files, folder)
    parts = []
    if "csv" in formats:
        parts.append(csv_records(chosen.where(_is_csv()), keep_empty).withColumn("format", F.lit("csv")))
    if "excel" in formats:
        parts.append(excel_records(chosen.where(_is_xlsx()), keep_empty).withColumn("format", F.lit("excel")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def landing_headers(files: DataFrame, folder: str = "landing", formats: Sequence[str] = BOTH) -> DataFrame:
    """Each readable file's header: file_path, file_name, header, format."""
    chosen = readable(files, folder)
    parts = []
    if "csv" in formats:
        parts.append(csv_headers(chosen.where(_is_csv())).withColumn("format", F.lit("csv")))
    if "excel" in formats:
        parts.append(excel_headers(chosen.where(_is_xlsx())).withColumn("format", F.lit("excel")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def order_columns(names: Sequence[str], standard: Sequence[str] = PREFERRED_ORDER) -> list[str]:
    """The standard columns followed by the other header names (case-insensitively
    unique, alphabetical), so that the staging schema does not depend on which
    files happen to carry an optional column."""
    seen: dict[str, str] = {}
    for name in names:
        if name is None or name == "" or name.lower() == SOURCE_FILE:
            continue
        seen.setdefault(name.lower(), name)
    others = sorted(v for k, v in seen.items() if k not in standard)
    return list(standard) + others


def discover_columns(files: DataFrame, folder: str = "landing",
                     formats: Sequence[str] = BOTH) -> list[str] | None:
    """Output columns for the readable files, or None when there is no readable file.

    Only distinct headers reach the driver.
    """
    headers = landing_headers(files, folder, formats).select("header").distinct().collect()
    if not headers:
        return None
    names = [n for row in headers for n in (row["header"] or [])]
    return order_columns(names)


def bind_columns(records: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Text rows: each value under its own file's header name, NULL where the file
    lacks the column, plus ``source_file``, the file's base name, and the record
    columns named in ``keep``.

    A CSV record with more fields than its header, or a workbook row with a value
    beyond its header, fails the query.
    """
    lowered = F.transform("header", lambda h: F.lower(h))
    extra = F.size("fields") - F.size("header")
    beyond = F.slice("fields", F.size("header") + 1, F.greatest(extra, F.lit(0)))
    too_wide = F.coalesce((extra > 0) & ((F.col("format") == "csv") | F.exists(beyond, lambda v: F.coalesce(
        v != "", F.lit(False)))), F.lit(False))
    fields = F.when(~too_wide, F.col("fields")).otherwise(F.raise_error(F.concat(
        F.lit("more fields than header names in "), F.col("file_name"),
        F.lit(" data row "), F.col("row_no").cast("string"))))
    values = [F.get(fields, F.array_position(lowered, F.lit(c.lower())).cast("int") - 1).alias(c)
              for c in columns]
    return records.select(*values, F.col("file_name").alias(SOURCE_FILE), *keep)


def scan_landing_text(files: DataFrame, folder: str = "landing",
                      columns: Sequence[str] | None = None, formats: Sequence[str] = BOTH) -> DataFrame:
    """All readable landing rows as text, bound by header name, values exactly as written."""
    if columns is None:
        columns = discover_columns(files, folder, formats) or []
    return bind_columns(landing_records(files, folder, formats), columns)


def _persist(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage to the file bytes: later passes read compact parsed
    records instead of decoding files again, and a lost executor costs a
    re-read of written rows, not a re-parse.
    """
    path = f"{run_folder(df.sparkSession, label)}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the same run."""
    fs, hpath, _ = sinks.hadoop_fs(spark, path)
    fs.delete(hpath, True)


@dataclass
class ParsedLanding:
    """Parsed records of the readable landing files, written once to the checkpoint folder."""
    records: DataFrame
    path: str
    columns: list[str]

    def data(self) -> DataFrame:
        """The data records (marker rows of files without data are left out)."""
        return self.records.where(F.col("row_no").isNotNull())


def parse_records(records: DataFrame) -> ParsedLanding:
    """Write parsed records once to the checkpoint folder, gathering the distinct
    headers by an observed ``collect_set`` during that same write, so the file
    bytes are read by one job only and just the distinct headers reach the driver."""
    from pyspark.sql import Observation
    seen = Observation(f"landing_headers_{uuid.uuid4().hex[:8]}")
    observed = records.observe(seen, F.collect_set("header").alias("headers"))
    written, path = _persist(observed, "staging-records")
    headers = seen.get["headers"] or []
    columns = order_columns([n for h in headers for n in (h or [])])
    return ParsedLanding(written, path, columns)


def parse_landing(files: DataFrame, folder: str = "landing", formats: Sequence[str] = BOTH) -> ParsedLanding | None:
    """Parse every readable landing file once, or return None when there is none.

    The records (one marker row for a file without data) go to the checkpoint
    folder through ``parse_records``.
    """
    names = readable(files.select("file_path", "file_name"), folder)
    wanted = F.lit(False)
    if "csv" in formats:
        wanted = wanted | _is_csv()
    if "excel" in formats:
        wanted = wanted | _is_xlsx()
    if not names.where(wanted).limit(1).count():
        return None
    return parse_records(landing_records(files, folder, formats, keep_empty=True))


def parse_landing_folder(spark: SparkSession, root: str, folder: str = "landing") -> ParsedLanding | None:
    """Parse the readable files of a landing folder on any filesystem Spark reads.

    Every CSV file, whatever its size, is read in blocks by Spark's line reader
    (``csv_split``), so a very large file is spread over many tasks. Workbooks
    are decoded whole from their bytes. No file names reach the driver.
    """
    listing = read_landing_folder(spark, root, folder=folder, recursive=False).select("file_path", "file_name")
    found = readable(listing, folder).agg(F.count_if(_is_csv()).alias("csv"), F.count_if(_is_xlsx()).alias("xlsx")).first()
    parts, lines = [], None
    if found["csv"]:
        base = root.rstrip("/")
        lines = run_folder(spark, "landing-lines")
        marked = write_marked_lines(spark, f"{base}/{folder}", lines, pattern="*.[cC][sS][vV]")
        split = assemble_records(marked, relative_path(F.col("path"), base), keep_empty=True)
        parts.append(readable(split, folder).withColumn("format", F.lit("csv")))
    if found["xlsx"]:
        books = read_landing_folder(spark, root, "*.[xX][lL][sS][xX]", folder, recursive=False)
        parts.append(landing_records(books, folder, ("excel",), keep_empty=True))
    if not parts:
        return None
    parsed = parse_records(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))
    if lines:
        remove_own_folder(spark, lines)
    return parsed


@dataclass
class StageReport:
    """What a staging run did."""
    snapshot: str
    rows_written: int
    columns: list[str]
    files_read: int
    files_skipped: int
    replaced: str | None = None


def typed_rows(parsed: ParsedLanding, keep_text: Sequence[str] = DEFAULT_KEEP_TEXT,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Staging rows of parsed records: bound by header name, tokens nulled, types inferred."""
    text = normalize_missing(bind_columns(parsed.data(), columns or parsed.columns), skip=(SOURCE_FILE,))
    return infer_column_types(text, keep_text=tuple(keep_text) + (SOURCE_FILE,))


def stage_rows(files: DataFrame, folder: str = "landing", keep_text: Sequence[str] = DEFAULT_KEEP_TEXT,
               columns: Sequence[str] | None = None,
               formats: Sequence[str] = BOTH) -> tuple[DataFrame, str] | None:
    """Typed staging rows of the landing files and the transient folder holding their records.

    Returns None when no file is readable. The caller removes the folder when done.
    """
    parsed = parse_landing(files, folder, formats)
    if parsed is None:
        return None
    return typed_rows(parsed, keep_text, columns), parsed.path


def _replace_snapshot(rows: DataFrame, transient: str, snapshot_path: str, listing: DataFrame,
                      folder: str) -> StageReport:
    report = sinks.write_parquet_snapshot(rows, snapshot_path)
    files_read = readable(listing, folder).count()
    files_skipped = skipped_files(listing, folder).count()
    remove_own_folder(rows.sparkSession, transient)
    return StageReport(snapshot_path, report.rows_written, rows.columns, files_read, files_skipped,
                       report.replaced)


def stage_folder(files: DataFrame, snapshot_path: str, folder: str = "landing",
                 keep_text: Sequence[str] = DEFAULT_KEEP_TEXT) -> StageReport | None:
    """Replace the staging snapshot at ``snapshot_path`` with the rows of the landing files.

    Returns None, leaving the old snapshot in place, when no file is usable.
    Unsupported, hidden and subfolder files are skipped and counted in the report.
    """
    staged = stage_rows(files, folder, keep_text)
    if staged is None:
        return None
    rows, transient = staged
    return _replace_snapshot(rows, transient, snapshot_path,
                             files.select("file_path", "file_name", "size_bytes"), folder)


def stage_landing_folder(spark: SparkSession, root: str, snapshot_path: str, folder: str = "landing",
                         keep_text: Sequence[str] = DEFAULT_KEEP_TEXT) -> StageReport | None:
    """``stage_folder`` for a landing folder on a filesystem, reading CSV files in parallel blocks."""
    parsed = parse_landing_folder(spark, root, folder)
    if parsed is None:
        return None
    listing = read_landing_folder(spark, root, folder=folder).select("file_path", "file_name", "size_bytes")
    return _replace_snapshot(typed_rows(parsed, keep_text), parsed.path, snapshot_path, listing, folder)


def new_snapshot_path(spark: SparkSession) -> str:
    return f"{run_folder(spark, 'staging')}/stt_staged"
