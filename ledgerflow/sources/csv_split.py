"""Splittable reading of CSV files.

A file held as one value must be parsed by one task. This module lets Spark
split files into blocks with its line reader and puts records back together:

1. Each line of each block gets, in one ordered pass over its partition
   (vectorized over Arrow batches), the parity of double quotes seen before
   it within its block and the running counts of lines that would start a
   record under either parity at the block start. These marked lines are
   written once: how files split into blocks depends on the cluster's size,
   so steps that each read the files anew could disagree about the blocks.
2. A per-block summary (quote parity, record starts under each parity) is
   aggregated and prefixed over the blocks of each file. It is broadcast when
   it measures under ``BROADCAST_BYTES`` and joined by shuffle otherwise. A
   file whose quotes do not pair up fails here, before any record is assembled.
3. Every line then knows whether it starts a record and the record's number.
   Lines that are whole records on their own (the common case) are final;
   only lines of records that span lines are grouped by (file, record) and
   joined in order, so a shuffle moves just those lines.

A line starts a record when it is not empty and the quotes before it are
balanced. LF, CR LF and CR all end lines; every line keeps its own line end
until records are put together, so line ends inside quoted fields come back
exactly.

The records have the same columns as the whole-file parser
(file_path, file_name, row_no, header, fields), so the rest of staging
does not care which reader produced them.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import ship_with_tasks
from ledgerflow.sources.csv_text import record_fields

# Largest measured size of a table of blocks or headers that is broadcast to every task.
BROADCAST_BYTES = 64 * 1024 * 1024

_LINE_SCHEMA = ("path string, block bigint, pos bigint, line string, q int, prefix int, "
                "c0 bigint, c1 bigint")


def _mark_lines(batches):
    """Per partition, in order: quote parity before each line within its block, and
    running counts of record-starting lines for a block starting outside (c0) or
    inside (c1) quotes."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    state: dict[tuple[str, int], list[int]] = {}
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        paths = batch.column("path").to_pylist()
        blocks = batch.column("block").to_numpy(zero_copy_only=False)
        lines = batch.column("line")
        q = (pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64) % 2)
        nonblank = (pc.utf8_length(pc.utf8_rtrim(lines, characters="\r\n")).to_numpy(zero_copy_only=False) > 0)
        prefix = np.empty(n, dtype=np.int64)
        c0 = np.empty(n, dtype=np.int64)
        c1 = np.empty(n, dtype=np.int64)
        pos = np.empty(n, dtype=np.int64)
        start = 0
        while start < n:
            key = (paths[start], int(blocks[start]))
            end = start + 1
            while end < n and paths[end] == key[0] and blocks[end] == key[1]:
                end += 1
            parity, n0, n1, seen = state.get(key, [0, 0, 0, 0])
            seg_q = q[start:end]
            before = (parity + np.concatenate(([0], np.cumsum(seg_q)[:-1]))) % 2
            starts0 = (before == 0) & nonblank[start:end]
            starts1 = (before == 1) & nonblank[start:end]
            prefix[start:end] = before
            c0[start:end] = n0 + np.cumsum(starts0)
            c1[start:end] = n1 + np.cumsum(starts1)
            pos[start:end] = seen + np.arange(end - start)
            state[key] = [int((parity + seg_q.sum()) % 2), int(c0[end - 1]), int(c1[end - 1]), seen + end - start]
            start = end
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("block"), pa.array(pos), lines,
             pa.array(q.astype(np.int32)), pa.array(prefix.astype(np.int32)), pa.array(c0), pa.array(c1)],
            names=["path", "block", "pos", "line", "q", "prefix", "c0", "c1"])


def _block_offsets(marked: DataFrame) -> DataFrame:
    """Per block: quote parity at its start, the records started in earlier blocks, and its file's
    quote parity and number of records."""
    per_block = marked.groupBy("path", "block").agg(
        (F.sum("q") % 2).cast("int").alias("parity"),
        F.max("c0").alias("s0"), F.max("c1").alias("s1"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("path")
    with_start = per_block.withColumn(
        "p0", F.coalesce(F.sum("parity").over(earlier), F.lit(0)).cast("bigint") % 2).withColumn(
        "file_parity", F.sum("parity").over(whole_file) % 2)
    # Records started by a block depend on its start parity, which depends on the blocks before it.
    started = F.when(F.col("p0") == 0, F.col("s0")).otherwise(F.col("s1"))
    return with_start.select(
        "path", "block", "p0", F.coalesce(F.sum(started).over(earlier), F.lit(0)).cast("bigint").alias("offset"),
        "file_parity", F.sum(started).over(whole_file).alias("file_records"))


def _small(df: DataFrame, size: int | None) -> DataFrame:
    return F.broadcast(df) if (size or 0) <= BROADCAST_BYTES else df


def write_marked_lines(spark: SparkSession, paths: str | Sequence[str], target: str, pattern: str = "*") -> DataFrame:
    """Write the marked lines of the files in ``paths`` whose names match ``pattern`` to the new folder ``target``."""
    text = spark.read.format("text").option("lineSep", "\n").option("pathGlobFilter", pattern).load(
        paths if isinstance(paths, str) else list(paths))
    # The metadata column holds the path as a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = text.select(path.alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.concat(F.validate_utf8("value"), F.lit("\n")).alias("line"))
    by_cr = F.when(F.col("line").rlike(r"\r(?!\n)"), F.split("line", r"(?<=\r)(?!\n)")).otherwise(F.array("line"))
    lines.select("path", "block", F.explode(by_cr).alias("line")).mapInArrow(
        _mark_lines, _LINE_SCHEMA).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def assemble_records(marked: DataFrame, relative: Column | None = None, keep_empty: bool = False) -> DataFrame:
    """Records of marked lines: file_path, file_name, row_no, header, fields, like ``csv_records``.

    ``relative`` maps the absolute ``path`` column to the landing-relative
    ``file_path`` (default: the absolute path). With ``keep_empty`` a file that
    holds only a header gives one marker row whose row_no and fields are NULL.
    """
    # One row per block, kept for the joins below instead of being recomputed.
    offsets = _block_offsets(marked).cache()
    odd = F.when(F.col("file_parity") == 1, F.col("path"))
    summary = offsets.agg(F.sum(F.octet_length("path") + 40).alias("size"), F.min(odd).alias("bad")).first()
    if summary["bad"]:
        raise ValueError(f"unbalanced quotes in {summary['bad']}")
    placed = marked.join(_small(offsets.select("path", "block", "p0", "offset"), summary["size"]), ["path", "block"])
    inside = (F.col("p0") + F.col("prefix")) % 2 == 1
    record_no = F.col("offset") + F.when(F.col("p0") == 0, F.col("c0")).otherwise(F.col("c1"))
    starts = ~inside & ~F.col("line").isin("\n", "\r\n", "\r")
    placed = placed.select("path", "block", "pos", "line", "q", starts.alias("starts"), inside.alias("inside"),
                           record_no.alias("record_no"))
    # A record is one line when it starts outside quotes and its own quotes balance;
    # empty lines outside quotes belong to no record.
    single = placed.where(F.col("starts") & (F.col("q") == 0)).select("path", "record_no", F.col("line").alias("text"))
    spanning = placed.where((F.col("starts") & (F.col("q") == 1)) | F.col("inside"))
    in_order = F.array_sort(F.collect_list(F.struct("block", "pos", "line")))
    joined = spanning.groupBy("path", "record_no").agg(
        F.array_join(F.transform(in_order, lambda s: s["line"]), "").alias("text"))
    records = single.unionByName(joined).withColumn("text", F.rtrim("text", F.lit("\r\n")))
    headers = records.where(F.col("record_no") == 1).select(
        "path", record_fields(F.regexp_replace("text", r"^\uFEFF", "")).alias("header")).cache()
    header_size = headers.agg(F.sum(F.octet_length("path") + F.octet_length(F.array_join("header", ",", "")))).first()[0]
    data = records.where(F.col("record_no") > 1).join(_small(headers, header_size), "path").select(
        "path", "header", (F.col("record_no") - 1).cast("bigint").alias("row_no"), record_fields(F.col("text")).alias("fields"))
    if keep_empty:
        no_data = offsets.where((F.col("block") == 0) & (F.col("file_records") == 1)).select("path")
        data = data.unionByName(headers.join(no_data, "path", "left_semi"), allowMissingColumns=True)
    file_path = relative if relative is not None else F.col("path")
    return data.select(file_path.alias("file_path"), F.element_at(F.split("path", "/"), -1).alias("file_name"),
                       "row_no", "header", "fields")


# The functions above run in Python workers. Shipping this module by value
# with them means executors need no installed copy of the package.
ship_with_tasks(sys.modules[__name__])
