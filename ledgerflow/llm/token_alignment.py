"""Which tokens of two tokenizers cover the same bytes of a text."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm.byte_bpe import PIECES, binaries, gathered
from ledgerflow.llm.byte_text import runs
from ledgerflow.llm.components import stored
from ledgerflow.llm.piece_bpe import read_pieces, text_ids
from ledgerflow.session import read_table, run_folder

#: Most pairs of token ids whose counts are sent to every task; the rarer ones are joined by a shuffle.
FREQUENT = 1 << 20


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE model in a tokenizer's JSON file, without special tokens.

    Such files write every byte as a printable character: printable ones as
    themselves, the others as the characters from U+0100 on, in order.
    """
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    special = {token["content"] for token in whole["added_tokens"]}
    found = {bytes(map(byte_of.__getitem__, token)): i for token, i in whole["model"]["vocab"].items() if token not in special}
    if sorted(found.values()) != list(range(len(found))):
        raise ValueError(f"{path} does not number its tokens in the order of its merges")
    return found


def aligned_run(ids: pa.Array, texts: list[str | None], encoding, vocabulary: dict, tables: tuple) -> pa.RecordBatch:
    """`align_tokens` for some texts. Positions run on from text to text, so that a text's tokens only meet each other."""
    lines = [f" {text}" if text else "" for text in texts]
    raw = [line.encode() for line in lines]
    sides = []
    for found, (data, sizes, _, _) in zip(([encoding.encode_to_numpy(x, disallowed_special=()) for x in lines], [np.frombuffer(text_ids(x or "", vocabulary), "<i4") for x in texts]), tables):
        tokens, counts = np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64), np.array([len(x) for x in found])
        joined, ends = gathered(data, sizes, tokens)
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        sides.append((tokens, counts, [joined[a:b].tobytes() == x for a, b, x in zip(bounds[:-1], bounds[1:], raw)]))
    whole = np.logical_and(sides[0][2], sides[1][2])
    frames, docs, starts, ends = [], [], [], []
    for (tokens, counts, _), (_, sizes, _, _) in zip(sides, tables):
        doc = np.repeat(np.arange(len(texts)), counts)
        tokens, doc = tokens[whole[doc]], doc[whole[doc]]
        ends.append(np.cumsum(sizes[tokens]))
        starts.append(ends[-1] - sizes[tokens])
        docs.append(doc)
        frames.append(pd.DataFrame({"at": starts[-1], "token": tokens, "start": starts[-1], "doc": doc}))

    # Each token's start lies in one token of the other side; where both start together, both directions find the same link.
    covered = pd.merge_asof(frames[0], frames[1], on="at", suffixes=("_a", "_b"))
    covering = pd.merge_asof(frames[1], frames[0], on="at", suffixes=("_b", "_a"))
    links = pd.concat([covered, covering[covering["start_a"] < covering["start_b"]]])
    width_a, width_b = len(tables[0][1]), len(tables[1][1])
    keys = (links["doc_a"].to_numpy() * width_a + links["token_a"].to_numpy()) * width_b + links["token_b"].to_numpy()
    keys, times = np.unique(keys.astype(np.int64), return_counts=True)
    pair = keys % (width_a * width_b)
    held = [pa.array(x.astype(np.int32)) for x in (pair // width_b, pair % width_b, times)]
    first = np.searchsorted(keys // (width_a * width_b), np.arange(len(texts) + 1)).astype(np.int32)
    linked = pa.ListArray.from_arrays(first, pa.StructArray.from_arrays(held, names=["a", "b", "n"]))

    # Groups end where both sides end; a group's A tokens stand before its B tokens.
    closes = [np.isin(own, other, assume_unique=True) for own, other in (ends, ends[::-1])]
    group = [np.cumsum(x) - x for x in closes]
    per_group = [np.bincount(x, minlength=int(closes[0].sum())) for x in group]
    place = [np.arange(len(group[0])) + (np.cumsum(per_group[1]) - per_group[1])[group[0]], np.arange(len(group[1])) + np.cumsum(per_group[0])[group[1]]]
    total = len(place[0]) + len(place[1])
    digits = np.zeros((total, 12), np.uint8)
    lengths, owner = np.zeros(total, np.int64), np.zeros(total, np.int64)
    for side, mark in enumerate(b"|;"):
        names, sizes, at = tables[side][2], tables[side][3], place[side]
        tokens = frames[side]["token"].to_numpy()
        digits[at, : names.shape[1]] = names[tokens]
        digits[at, sizes[tokens]] = np.where(closes[side], mark, ord(","))
        lengths[at], owner[at] = sizes[tokens] + 1, docs[side]
    last = np.flatnonzero(np.diff(owner, append=-1))
    lengths[last] -= 1
    written = digits[np.arange(12) < lengths[:, None]]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, lengths, len(texts)).astype(np.int64))])
    count = lambda x, weights=None: pa.array(np.bincount(x, weights, len(texts)).astype(np.int64))
    doc_of = keys // (width_a * width_b)
    columns = [ids, count(docs[0]), count(docs[1]), count(docs[0][closes[0]]), count(doc_of, times), binaries(written, bounds).cast(pa.string()), linked]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def align_tokens(docs: DataFrame, byte_vocabulary: dict[bytes, int], vocabulary: dict, text: str = "text") -> DataFrame:
    """How the byte-level tokens (A) of a blank and the text line up with its SentencePiece tokens (B), per row.

    Columns: `doc_id`; `n_a`, `n_b`, `n_groups` and `n_links`, how many tokens,
    groups and links there are; `groups`, all ids in groups that cover the same
    bytes (`a1,a2|b1;a3|b2,b3`); `links`, the distinct pairs of an A and a B id
    whose bytes overlap and how often. Null and empty texts, and those that a
    side's tokens do not spell exactly, have no tokens: zeros and empty values.
    Repeated rows give repeated rows, an empty table gives an empty one, and
    extra columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def table(tokens: list[bytes]) -> tuple:
        names = np.array([str(i) for i in range(len(tokens))], "S")
        return b"".join(tokens), np.array([len(x) for x in tokens]), names.view(np.uint8).reshape(len(tokens), -1), np.char.str_len(names)

    tables = table([token for _, token in sorted((i, token) for token, i in byte_vocabulary.items())]), table(vocabulary["tokens"])
    held = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, vocabulary, tables))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, pieces, tables = held.value
        encoding = tiktoken.Encoding("bytes", pat_str=PIECES.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
        tables = [(np.frombuffer(data, np.uint8), *rest) for data, *rest in tables]
        for batch in batches:
            for run in runs(batch):
                yield aligned_run(run.column("doc_id"), run.column("text").to_pylist(), encoding, pieces, tables)

    schema = f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<struct<a int, b int, n int>>"
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(aligned, schema)


def weighed_links(rows: DataFrame) -> DataFrame:
    """Per `row` of a stored table with `links`: `n_best` and `count_sum` over its links.

    A pair's count is how many links of all rows hold it; `n_best` counts the
    links whose pair has the highest count of its B id. Rows without links are
    left out. Counts of frequent pairs go to every task (at most `FREQUENT`), so
    no task gathers all links of a frequent pair.
    """
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = stored(counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("bigint").alias("best")))
    level, sent = F.floor(F.log2("count")).cast("int").alias("level"), 0
    for least, pairs in sorted(counts.groupBy(level).count().collect(), reverse=True):
        sent += pairs
        if sent > FREQUENT:
            break
    else:
        least = -1
    frequent = F.broadcast(counts.where(F.floor(F.log2("count")) > least))
    found = links.join(frequent, ["a", "b"])
    if least >= 0:
        rare = counts.where(F.floor(F.log2("count")) <= least)
        found = found.unionByName(links.join(frequent, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    return found.groupBy("row").agg(F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment of two tokenizers: sizes, a digest of its groups, and how usual its links are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_table(spark, data_dir, "documents"), read_byte_vocabulary(f"{folder}/byte_bpe_50k.json"), read_pieces(f"{folder}/piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    path = run_folder(spark, "alignment")
    found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links").write.parquet(path)
    rows = spark.read.parquet(path)
    weighed = rows.drop("links").join(weighed_links(rows), "row", "left")
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
