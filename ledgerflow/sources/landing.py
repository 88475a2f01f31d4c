"""The landing store: a folder of transaction files, seen as a table of files.

A landing store is a DataFrame with one row per file:
``file_path`` (relative to the store root, e.g. ``landing/stt_1.csv``),
``file_name`` (base name), ``size_bytes``, ``modified_at`` (zone-less arrival
time) and ``content`` (the bytes). ``read_landing_folder`` builds it from any
filesystem Spark reads with the ``binaryFile`` source; a table of files with
the same columns works the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV = "csv"
EXCEL = "excel"
UNSUPPORTED = "unsupported"


def read_landing_folder(spark: SparkSession, root: str, pattern: str = "*", folder: str = "landing",
                        recursive: bool = True) -> DataFrame:
    """Files under ``root`` as a landing-store table (paths relative to ``root``).

    With ``recursive`` every file below ``root`` is listed, which the reports
    need (subfolder files are reported as skipped); select only names and
    sizes and ``binaryFile`` reads no file bytes. Without it only the files
    directly in ``root/folder`` are loaded, which is all staging reads, so
    archives in subfolders are never read.

    ``binaryFile`` lists files in parallel and reads each file's bytes on an
    executor. Spark's file listing skips names starting with ``_`` or ``.``.
    Dot files are hidden and never staged, but a data file named ``_*.csv`` or
    ``_*.xlsx`` directly in ``folder`` would silently lose billing rows, so
    such names fail the call instead.
    """
    base = root.rstrip("/")
    blocked = underscore_data_files(spark, f"{base}/{folder}")
    if blocked:
        raise ValueError(f"data files whose names start with '_' cannot be read: {', '.join(blocked[:10])}")
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    if recursive:
        raw = reader.option("recursiveFileLookup", "true").load(base)
    else:
        raw = reader.load(f"{base}/{folder}")
    path = relative_path(F.col("path"), base)
    return raw.select(
        path.alias("file_path"),
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content"),
    )


def relative_path(path: Column, root: str) -> Column:
    """The part of an absolute file path after ``root/`` (any scheme prefix ignored)."""
    local = root.rstrip("/").split("://", 1)[-1]
    if local.startswith("file:"):
        local = local[len("file:"):]
    return F.regexp_replace(path, r"^.*?\Q" + local + r"\E/", "")


def underscore_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of .csv / .xlsx files directly in ``folder`` that start with '_' (a filesystem glob)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/_*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    names = [st.getPath().getName() for st in found if st.isFile()]
    return sorted(n for n in names if n.lower().endswith((".csv", ".xlsx")))


def below(folder: str) -> Column:
    """The part of ``file_path`` below ``folder/``, or NULL for files outside it."""
    prefix = folder.rstrip("/") + "/"
    return F.when(F.col("file_path").startswith(prefix),
                  F.substring(F.col("file_path"), len(prefix) + 1, 1 << 30))


def is_top_level(folder: str) -> Column:
    rest = below(folder)
    return rest.isNotNull() & ~rest.contains("/")


def is_hidden() -> Column:
    return F.col("file_name").startswith(".")


def reader_format(name: Column | str = "file_name") -> Column:
    """'csv' for names ending in .csv, 'excel' for .xlsx or .xls, else 'unsupported'.

    Only the last suffix counts and case does not matter.
    """
    lower = F.lower(F.col(name) if isinstance(name, str) else name)
    return (F.when(lower.endswith(".csv"), F.lit(CSV))
            .when(lower.endswith(".xlsx") | lower.endswith(".xls"), F.lit(EXCEL))
            .otherwise(F.lit(UNSUPPORTED)))


def scan_folder(files: DataFrame, folder: str = "landing") -> DataFrame:
    """Files directly in ``folder`` whose names do not start with a dot: path, name, size.

    Only names and sizes are touched; the ``content`` column is pruned from the scan.
    """
    return files.where(is_top_level(folder) & ~is_hidden()).select("file_path", "file_name", "size_bytes")


def route_by_extension(listed: DataFrame) -> DataFrame:
    """Each listed file with the reader its name suffix selects."""
    return listed.select("file_path", "file_name", reader_format().alias("format"))


def readable(files: DataFrame, folder: str = "landing") -> DataFrame:
    """The landing files staging reads: top-level, not hidden, ending in .csv or .xlsx."""
    lower = F.lower(F.col("file_name"))
    return files.where(is_top_level(folder) & ~is_hidden()
                       & (lower.endswith(".csv") | lower.endswith(".xlsx")))


def skipped_files(files: DataFrame, folder: str = "landing") -> DataFrame:
    """Every file staging does not read, with the reason.

    'subfolder' for files below a subfolder of ``folder``, else 'hidden' for dot
    files, else 'unsupported' for names no reader accepts (including legacy
    ``.xls`` workbooks, which are not decoded). Files outside ``folder`` are
    reported as 'outside'.
    """
    rest = below(folder)
    lower = F.lower(F.col("file_name"))
    reason = (F.when(rest.isNull(), F.lit("outside"))
              .when(rest.contains("/"), F.lit("subfolder"))
              .when(is_hidden(), F.lit("hidden"))
              .when(~(lower.endswith(".csv") | lower.endswith(".xlsx")), F.lit(UNSUPPORTED)))
    return files.select("file_path", reason.alias("reason"), "size_bytes").where(F.col("reason").isNotNull())
