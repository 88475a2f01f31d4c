"""Continuous staging, quarantine, latest versions and billing from arriving landing files.

The input is a streaming DataFrame of landing files (the landing-store
columns: file_path, file_name, size_bytes, modified_at, content), for example
a ``binaryFile`` stream over the landing folder or a stream of file rows.
Two streaming queries share one output layout:

Staging query (``start_staging_stream``)
    Each micro-batch keeps only files whose path has not been staged by an
    earlier batch, parses them with the batch parsers into the fixed staging
    schema, and writes three outputs under its batch id: staged rows,
    quarantined rows (incomplete, with their missing columns) and the paths it
    staged. Earlier paths are looked up by joining the batch's own paths
    against the path log (broadcast when the batch holds at most
    ``BROADCAST_PATHS`` paths, shuffled otherwise), so file bytes are never
    shuffled. Outputs are written with dynamic partition overwrite
    keyed by batch id, so a batch replayed after a failure replaces its own
    output and nothing is lost or repeated.

Versions query (``start_versions_stream``)
    Rows are staged and refined as in batch. Of each transaction number in a
    micro-batch the latest version (greatest file name, ties by date, client,
    type, amount) is compared with the latest one in the change log of earlier
    batches. Where it wins, the batch appends the new version to the change
    log and the per-group count and amount deltas (-1 for the old group, +1
    for the new) to a delta log. Reading the logs gives the current latest
    versions and the current billing per group: a correction moves a
    transaction out of its old group, and a group whose count returns to zero
    disappears. Versions only ever move to a greater one, so replays and
    repeated files change nothing. ``start_versions_from_staged`` does the same
    on the staging query's staged-row log instead of the files, so each file is
    parsed once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.clean import normalize_missing, quarantine_incomplete
from ledgerflow.operators.types import NUMBER_PATTERN
from ledgerflow.operators.versions import latest_per_key
from ledgerflow.plans.refine import refine_transactions
from ledgerflow.plans.staging import bind_columns, landing_records, remove_own_folder
from ledgerflow.schema import CREDIT_TYPE, DEBIT_TYPE, SOURCE_FILE, STAGED_SCHEMA
from ledgerflow.sources.landing import readable
from ledgerflow.sources.sinks import hadoop_fs, path_exists

# Staged columns in landing order (the file name last), with fixed types.
STREAM_COLUMNS = ("number", "date", "client_code", "amount", "client_type", "note", "weight_kg")


@dataclass(frozen=True)
class StreamLayout:
    """Folders of the streaming outputs and checkpoints under one shared root."""
    root: str

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def staged_paths(self) -> str:
        return f"{self.root}/staged_paths"

    @property
    def latest_changes(self) -> str:
        return f"{self.root}/latest_changes"

    @property
    def mart_deltas(self) -> str:
        return f"{self.root}/mart_deltas"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def landing_file_stream(spark: SparkSession, root: str, folder: str = "landing",
                        max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Files arriving in ``root/folder`` as a stream of landing-store rows.

    Spark's file source remembers the files it has read in its checkpoint, so
    each arriving file is delivered once; ``max_files_per_trigger`` bounds a
    micro-batch. Only top-level files of ``folder`` are watched. As with any
    file source, a file must appear complete: write it elsewhere and move it
    into the folder.
    """
    from ledgerflow.schema import LANDING_FILE_SCHEMA
    from ledgerflow.sources.landing import relative_path
    base = root.rstrip("/")
    # The binaryFile source's own schema; streaming sources need it stated.
    binary = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
                           T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
    reader = spark.readStream.format("binaryFile").schema(binary)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(f"{base}/{folder}")
    path = relative_path(F.col("path"), base)
    rows = raw.select(
        path.alias("file_path"),
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("content"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in LANDING_FILE_SCHEMA.fields])


def stage_fixed(files: DataFrame, folder: str = "landing") -> DataFrame:
    """Staged rows of landing files with the fixed staging schema.

    Values bind by header name; missing-value tokens become NULL; amount and
    weight_kg become doubles (text that is not a decimal or exponent number becomes NULL).
    """
    text = normalize_missing(bind_columns(landing_records(files, folder), STREAM_COLUMNS), skip=(SOURCE_FILE,))
    types = {f.name: f.dataType for f in STAGED_SCHEMA.fields}
    return text.select(*[
        (F.when(F.col(f.name).rlike(NUMBER_PATTERN), F.col(f.name).try_cast(types[f.name]))
         if isinstance(types[f.name], T.DoubleType) else F.col(f.name)).alias(f.name) for f in STAGED_SCHEMA.fields if f.name in STREAM_COLUMNS
    ], F.col(SOURCE_FILE))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A log that `_write_batch` wrote, with its ``batch_id``; one that holds no rows yet is an empty table."""
    fields = [*schema.fields, T.StructField("batch_id", T.LongType())]
    return spark.read.schema(T.StructType(fields)).parquet(path)


# Largest number of distinct paths in one micro-batch that is broadcast for the
# lookup of already staged paths; larger batches use a shuffled join of paths.
BROADCAST_PATHS = 200_000


def _new_files(batch: DataFrame, layout: StreamLayout, batch_id: int, folder: str) -> DataFrame:
    """Readable files of the batch whose path no earlier batch staged, each path once."""
    spark = batch.sparkSession
    files = readable(batch, folder)
    paths = files.select("file_path")
    stats = paths.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("file_path").alias("d")).first()
    if stats["n"] > stats["d"]:
        files = files.dropDuplicates(["file_path"])
    if not path_exists(spark, layout.staged_paths):
        return files
    small = stats["d"] <= BROADCAST_PATHS
    batch_paths = paths.distinct()
    earlier = _staged_paths_before(spark, layout, batch_id)
    already = earlier.join(F.broadcast(batch_paths) if small else batch_paths, "file_path", "left_semi") \
        .select("file_path").distinct()
    return files.join(F.broadcast(already) if small else already, "file_path", "left_anti")


def _staged_paths_before(spark: SparkSession, layout: StreamLayout, batch_id: int) -> DataFrame:
    """Paths staged by batches before ``batch_id``: the newest compacted base of the
    path log that ends before it, plus the later batch partitions."""
    base = _latest_complete(spark, layout, "paths-base-", ("paths",), below=batch_id)
    log = spark.read.parquet(layout.staged_paths).where(F.col("batch_id") < batch_id)
    if base is None:
        return log.select("file_path")
    recent = log.where(F.col("batch_id") > base[0]).select("file_path")
    return spark.read.parquet(f"{base[1]}/paths").select("file_path").unionByName(recent)


def compact_staged_paths(spark: SparkSession, layout: StreamLayout) -> int | None:
    """Fold the staged-path log up to its last batch into a new base folder (nothing
    is removed), so the per-batch lookup of earlier paths reads one compact set
    plus recent batches. Returns the last batch folded in, or None."""
    last = spark.read.parquet(layout.staged_paths).agg(F.max("batch_id")).first()[0]
    base = _latest_complete(spark, layout, "paths-base-", ("paths",))
    if last is None or (base is not None and last <= base[0]):
        return None
    log = spark.read.parquet(layout.staged_paths).where(F.col("batch_id") <= last)
    if base is not None:
        log = log.where(F.col("batch_id") > base[0])
    paths = log.select("file_path")
    if base is not None:
        paths = spark.read.parquet(f"{base[1]}/paths").select("file_path").unionByName(paths)
    paths.distinct().write.mode("errorifexists").parquet(f"{layout.root}/paths-base-{last:012d}/paths")
    return last


def start_staging_stream(files_stream: DataFrame, layout: StreamLayout, folder: str = "landing",
                         trigger: dict | None = None) -> StreamingQuery:
    """Stage arriving files into the staged, quarantine and path logs of ``layout``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        files = _new_files(batch, layout, batch_id, folder)
        rows = stage_fixed(files, folder)
        _write_batch(rows, layout.staged, batch_id)
        # Files are parsed once: incomplete rows are found among the rows just written.
        written = _read_log(batch.sparkSession, layout.staged, rows.schema).where(F.col("batch_id") == batch_id)
        _write_batch(quarantine_incomplete(written.drop("batch_id")), layout.quarantine, batch_id)
        _write_batch(files.select("file_path", "file_name"), layout.staged_paths, batch_id)

    writer = (files_stream.writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", layout.checkpoint("staging")))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


VERSION_FIELDS = (("source_file", T.StringType()), ("date", T.DateType()), ("client_code", T.StringType()),
                  ("client_type", T.StringType()), ("amount", T.IntegerType()))
CHANGE_SCHEMA = T.StructType([T.StructField("number", T.StringType())] + [T.StructField(n, t) for n, t in VERSION_FIELDS])
# What decides between versions from files of one name, after the file name.
VERSION_TIES = tuple(n for n, _ in VERSION_FIELDS[1:])
# Largest number of transactions in one micro-batch that are broadcast to look up
# their earlier versions; larger batches use a shuffled join.
BROADCAST_NUMBERS = 200_000


def version_changes(arrived: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Numbers whose latest version changes: ``number``, ``old_...`` (NULL for a new number) and ``new_...``.

    ``arrived`` has one version per number, ``earlier`` any versions known before.
    """
    names = [n for n, _ in VERSION_FIELDS]
    version = F.struct(*names)
    new = arrived.select("number", version.alias("new"))
    if earlier is None:
        both = new.withColumn("old", F.lit(None).cast(T.StructType([T.StructField(n, t) for n, t in VERSION_FIELDS])))
    else:
        both = new.join(latest_per_key(earlier, tiebreak=VERSION_TIES).select("number", version.alias("old")), "number", "left")
        both = both.where(F.col("old").isNull() | (F.col("new") > F.col("old")))
    return both.select("number", *[F.col(f"{side}.{n}").alias(f"{side}_{n}") for side in ("old", "new") for n in names])


def _group_deltas(changes: DataFrame) -> DataFrame:
    old = changes.where(F.col("old_source_file").isNotNull()).select(
        F.col("old_date").alias("date"), F.col("old_client_code").alias("client_code"),
        F.col("old_client_type").alias("client_type"), F.lit(-1).cast("bigint").alias("d_count"),
        (-F.col("old_amount").cast("bigint")).alias("d_amount"))
    new = changes.select(
        F.col("new_date").alias("date"), F.col("new_client_code").alias("client_code"),
        F.col("new_client_type").alias("client_type"), F.lit(1).cast("bigint").alias("d_count"),
        F.col("new_amount").cast("bigint").alias("d_amount"))
    return (old.unionByName(new).groupBy("date", "client_code", "client_type")
            .agg(F.sum("d_count").alias("d_count"), F.sum("d_amount").alias("d_amount")))


def start_versions_stream(files_stream: DataFrame, layout: StreamLayout, as_of=None, folder: str = "landing",
                          trigger: dict | None = None) -> StreamingQuery:
    """Maintain latest versions and billing deltas of arriving files in ``layout``."""
    return _start_versions(refine_transactions(stage_fixed(files_stream, folder), as_of), layout, trigger)


def staged_row_stream(spark: SparkSession, layout: StreamLayout, max_files_per_trigger: int | None = 100) -> DataFrame:
    """The staging query's staged rows, read back as a stream of new files in its log.

    A staging batch replayed after a failure rewrites its rows under new file
    names; those rows are identical, and files it replaced are skipped.
    """
    schema = T.StructType(list(STAGED_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(layout.staged).drop("batch_id")


def start_versions_from_staged(spark: SparkSession, layout: StreamLayout, as_of=None,
                               trigger: dict | None = None) -> StreamingQuery:
    """Maintain latest versions and billing deltas from the staging query's output.

    Files are parsed once, by the staging query; this query refines its rows.
    Rows delivered twice change nothing, since a number only moves to a greater version.
    """
    staged = staged_row_stream(spark, layout)
    return _start_versions(refine_transactions(staged, as_of), layout, trigger, name="versions_from_staged")


def _versions_before(numbers: DataFrame, layout: StreamLayout, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` logged about ``numbers`` (each once): the newest
    compacted base that ends before it, plus the later batches. None without a log."""
    spark = numbers.sparkSession
    if not path_exists(spark, layout.latest_changes):
        return None
    log = _read_log(spark, layout.latest_changes, CHANGE_SCHEMA).where(F.col("batch_id") < batch_id)
    base = _latest_complete(spark, layout, "base-", ("latest", "deltas"), below=batch_id)
    if base is not None:
        log = log.where(F.col("batch_id") > base[0])
    log = log.drop("batch_id")
    if base is not None:
        log = spark.read.schema(CHANGE_SCHEMA).parquet(f"{base[1]}/latest").unionByName(log)
    if numbers.count() > BROADCAST_NUMBERS:
        return log
    return log.join(F.broadcast(numbers), "number", "left_semi")


def _start_versions(refined_stream: DataFrame, layout: StreamLayout, trigger: dict | None,
                    name: str = "versions") -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark fits the number of tasks to the data only for tables, not for a stream's batch or for persisted rows.
        # So these steps write their rows and read them back; otherwise most tasks would handle next to no rows.
        spark, own = batch.sparkSession, f"{layout.root}/_batch-{uuid.uuid4().hex[:12]}"
        spark.conf.set("spark.sql.adaptive.enabled", True)
        try:
            batch.select(CHANGE_SCHEMA.names).write.parquet(f"{own}/rows")
            rows = spark.read.schema(CHANGE_SCHEMA).parquet(f"{own}/rows")
            earlier = _versions_before(rows.select("number").distinct(), layout, batch_id)
            found = version_changes(latest_per_key(rows, tiebreak=VERSION_TIES), earlier)
            found.write.parquet(f"{own}/changes")
            changes = spark.read.schema(found.schema).parquet(f"{own}/changes")
            latest = changes.select("number", *[F.col(f"new_{n}").alias(n) for n, _ in VERSION_FIELDS])
            _write_batch(latest, layout.latest_changes, batch_id)
            _write_batch(_group_deltas(changes), layout.mart_deltas, batch_id)
        finally:
            remove_own_folder(spark, own)

    writer = (refined_stream.writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", layout.checkpoint(name)))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --- reading the outputs ------------------------------------------------------

def staged_rows(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Every row staged so far (each file once)."""
    return spark.read.parquet(layout.staged).drop("batch_id")


def quarantined_rows(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Every staged row refinement would drop, with its missing columns."""
    return spark.read.parquet(layout.quarantine).drop("batch_id")


def _latest_complete(spark: SparkSession, layout: StreamLayout, prefix: str, parts: tuple[str, ...],
                     below: int | None = None) -> tuple[int, str] | None:
    """Newest folder ``<prefix><batch>`` under the layout root whose parts all carry
    Spark's completion marker (optionally only bases of batches before ``below``)."""
    fs, root, jvm = hadoop_fs(spark, layout.root)
    if not fs.exists(root):
        return None
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        number = name[len(prefix):]
        if status.isDirectory() and name.startswith(prefix) and number.isdigit():
            if below is not None and int(number) >= below:
                continue
            folder = f"{layout.root}/{name}"
            if all(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{part}/_SUCCESS")) for part in parts):
                found.append((int(number), folder))
    return max(found) if found else None


def latest_base(spark: SparkSession, layout: StreamLayout) -> tuple[int, str] | None:
    """The newest complete compaction of the version logs: (last batch folded in, folder)."""
    return _latest_complete(spark, layout, "base-", ("latest", "deltas"))


def _log_since(spark: SparkSession, path: str, after: int | None) -> DataFrame:
    log = spark.read.parquet(path)
    return (log if after is None else log.where(F.col("batch_id") > after)).drop("batch_id")


def _current_changes(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    base = latest_base(spark, layout)
    changes = _log_since(spark, layout.latest_changes, base[0] if base else None)
    return changes if base is None else spark.read.parquet(f"{base[1]}/latest").unionByName(changes)


def _current_deltas(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    base = latest_base(spark, layout)
    deltas = _log_since(spark, layout.mart_deltas, base[0] if base else None)
    return deltas if base is None else spark.read.parquet(f"{base[1]}/deltas").unionByName(deltas)


def latest_versions(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The current latest complete version of every number."""
    best = latest_per_key(_current_changes(spark, layout), tiebreak=VERSION_TIES)
    return best.select("number", "date", "client_code", "amount", "client_type", "source_file")


def _fold_deltas(deltas: DataFrame) -> DataFrame:
    return (deltas.groupBy("date", "client_code", "client_type")
            .agg(F.sum("d_count").alias("d_count"), F.sum("d_amount").alias("d_amount")))


def billing_groups(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Current billing per (date, client, type): count, and debit or credit total."""
    totals = _fold_deltas(_current_deltas(spark, layout)).where(F.col("d_count") > 0)
    return totals.select(
        "date", "client_code", "client_type", F.col("d_count").cast("bigint").alias("stt_count"),
        F.when(F.col("client_type") == DEBIT_TYPE, F.col("d_amount")).cast("bigint").alias("debit"),
        F.when(F.col("client_type") == CREDIT_TYPE, F.col("d_amount")).cast("bigint").alias("credit"))


def compact_version_logs(spark: SparkSession, layout: StreamLayout) -> int | None:
    """Fold the change and delta logs up to the last batch both hold into a new base folder.

    Readers then combine the newest complete base with later batches only, so
    reading stays proportional to recent activity. The base goes to a new
    folder (nothing is removed); one without both completion markers is
    ignored, so a failed compaction changes nothing. Safe while the stream
    runs: batches after the folded one are read from the logs as before.
    Returns the last batch folded in, or None when there is nothing new.
    """
    last = min(spark.read.parquet(layout.latest_changes).agg(F.max("batch_id")).first()[0],
               spark.read.parquet(layout.mart_deltas).agg(F.max("batch_id")).first()[0])
    base = latest_base(spark, layout)
    if last is None or (base is not None and last <= base[0]):
        return None
    after = base[0] if base else None

    def upto(path: str) -> DataFrame:
        log = spark.read.parquet(path).where(F.col("batch_id") <= last)
        if after is not None:
            log = log.where(F.col("batch_id") > after)
        return log.drop("batch_id")

    changes, deltas = upto(layout.latest_changes), upto(layout.mart_deltas)
    if base is not None:
        changes = spark.read.parquet(f"{base[1]}/latest").unionByName(changes)
        deltas = spark.read.parquet(f"{base[1]}/deltas").unionByName(deltas)
    folder = f"{layout.root}/base-{last:012d}"
    _fold_deltas(deltas).where(F.col("d_count") != 0).write.mode("errorifexists").parquet(f"{folder}/deltas")
    latest_per_key(changes, tiebreak=VERSION_TIES) \
        .write.mode("errorifexists").parquet(f"{folder}/latest")
    return last
