"""Byte-level BPE: token ids of whole texts by a table of ranks, and back."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm.byte_text import text_block
from ledgerflow.session import read_table

#: How a text is split before merging, in Java's syntax; white space as Unicode defines it.
PIECES = r"""(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of more bytes are merged with a heap, whose time does not grow with the square of their length.
LONG_PIECE = 100
#: Bytes of pieces from which one set of distinct pieces is made.
BLOCK_BYTES = 24 << 20
_NEVER = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    pair = lambda i: parts[i] + parts[after[i]] if 0 <= i and after[i] < len(parts) else b""
    heap = [(ranks[p], i, p) for i in range(len(parts)) if (p := pair(i)) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, both = heapq.heappop(heap)
        if parts[i] is None or pair(i) != both:
            continue
        gone = after[i]
        parts[i], parts[gone], after[i] = both, None, after[gone]
        if after[i] < len(parts):
            before[after[i]] = i
        for j in (before[i], i):
            if (p := pair(j)) in ranks:
                heapq.heappush(heap, (ranks[p], j, p))
    return [ranks[p] for p in parts if p is not None]


def merge_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of token ids that merge, as sorted keys, and the id each pair merges to (which is its rank)."""
    pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
    return np.array([p for p, _ in pairs], np.int64), np.array([r for _, r in pairs], np.int32)


def merge_pieces(pieces: pa.Array, ranks: dict[bytes, int], table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct pieces, end to end, and how many ids each piece has.

    All pieces of about one length fold together: every round merges the leftmost
    pair of lowest rank in each piece, until no pair is in the table.
    """
    keys, values = table
    raw = pieces.to_pylist()
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    _, offsets, data = pieces.buffers()
    starts = np.frombuffer(offsets, np.int32)[pieces.offset : pieces.offset + len(pieces)].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
    whole = np.fromiter((ranks.get(x, -1) for x in raw), np.int32, len(raw))
    counts, found = np.ones(len(raw), np.int64), []

    def pair_rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where((keys[at] == key) & (left >= 0) & (right >= 0), values[at], _NEVER)

    order = np.argsort(sizes, kind="stable")
    order = order[whole[order] < 0]
    short = order[: np.searchsorted(sizes[order], LONG_PIECE, "right")]
    for at in range(0, len(short), 8192):
        rows = short[at : at + 8192]
        width = int(sizes[rows].max())
        column = np.arange(width)
        inside = column < sizes[rows, None]
        ids = np.where(inside, single[flat[np.where(inside, starts[rows, None] + column, 0)]], -1)
        rank = np.full(ids.shape, _NEVER, np.int32)
        rank[:, :-1] = pair_rank(ids[:, :-1], ids[:, 1:])
        live = np.arange(len(rows))
        while True:
            best = rank[live].argmin(1)
            least = rank[live, best]
            live, best, least = live[least < _NEVER], best[least < _NEVER], least[least < _NEVER]
            if not len(live):
                break
            # What stands right of the merged pair moves one place to the left.
            source = np.minimum(column + (column > best[:, None]), width)
            moved = np.take_along_axis(np.pad(ids[live], ((0, 0), (0, 2)), constant_values=-1), source, 1)
            ranked = np.take_along_axis(np.pad(rank[live], ((0, 0), (0, 2)), constant_values=_NEVER), source, 1)
            row = np.arange(len(live))
            moved[row, best] = least
            after = np.where(best + 1 < width, moved[row, np.minimum(best + 1, width - 1)], -1)
            ranked[row, best] = pair_rank(least, after)
            inner = best > 0
            ranked[row[inner], best[inner] - 1] = pair_rank(moved[row[inner], best[inner] - 1], least[inner])
            ids[live], rank[live] = moved, ranked
        counts[rows] = (ids >= 0).sum(1)
        found.append((rows, ids))
    long = {int(i): merge_long(raw[i], ranks) for i in order[len(short) :]}
    for i, x in long.items():
        counts[i] = len(x)
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
    begins = ends - counts
    out[begins[whole >= 0]] = whole[whole >= 0]
    for rows, ids in found:
        held = ids >= 0
        out[(begins[rows, None] + np.arange(ids.shape[1]))[held]] = ids[held]
    for i, x in long.items():
        out[begins[i] : ends[i]] = x
    return out, counts


def gathered(flat: np.ndarray, counts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of `flat` (of `counts` items each) in the order of `places`, and where each begins in the result."""
    starts, sizes = (np.cumsum(counts) - counts)[places], counts[places]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column of the stretches of `data` between bounds."""
    bounds = bounds - bounds[0]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """`doc_id` and `ids`, the token ids of the whole text as little-endian unsigned 32-bit integers, for every row.

    Texts are split by `PIECES` and each piece is merged on its own, without
    special tokens; extra columns are left out. A null or empty text has no ids.
    Repeated rows give repeated rows. The distinct pieces of a block of
    documents are merged once.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = docs.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))
    split = docs.select("doc_id", F.coalesce(F.regexp_extract_all(F.col(text), F.lit(PIECES), F.lit(0)), F.array().cast("array<string>")).alias("pieces"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            pieces = table["pieces"].combine_chunks()
            coded = pieces.flatten().dictionary_encode()
            ids, counts = merge_pieces(coded.dictionary.cast(pa.binary()), *held.value)
            places, first = coded.indices.to_numpy(), np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy())])
            for at in range(0, table.num_rows, 500):
                edges = first[at : at + 501]
                some, ends = gathered(ids, counts, places[edges[0] : edges[-1]])
                lists = binaries(some.astype("<u4").view(np.uint8), ends[edges - edges[0]] * 4)
                yield pa.RecordBatch.from_arrays([table["doc_id"].combine_chunks().slice(at, 500), lists], names=["doc_id", "ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                waiting.append(batch.slice(at, 500))
                if sum(x.nbytes for x in waiting) >= BLOCK_BYTES:
                    yield from block()
        if waiting:
            yield from block()

    return split.mapInArrow(encoded, f"doc_id {kind}, ids binary")


def decode_documents(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of `encode_documents` with `decoded`, the bytes of each one's tokens put together."""
    pieces = sorted((rank, token) for token, rank in ranks.items())
    counts = np.zeros(pieces[-1][0] + 1, np.int64)
    counts[[rank for rank, _ in pieces]] = [len(token) for _, token in pieces]
    held = tokens.sparkSession.sparkContext.broadcast((b"".join(token for _, token in pieces), counts))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, counts = np.frombuffer(held.value[0], np.uint8), held.value[1]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                data, bounds = text_block(some.column("ids"))
                out, ends = gathered(flat, counts, np.frombuffer(data.tobytes(), "<u4").astype(np.int64))
                yield pa.RecordBatch.from_arrays([*some.columns, binaries(out, ends[bounds // 4])], names=[*some.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decoded, f"{schema}, decoded binary")


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the bytes they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rows = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
