"""SentencePiece models of the merge type: token ids of whole texts, and back."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm.byte_bpe import binaries, gathered
from ledgerflow.llm.byte_text import runs
from ledgerflow.session import read_table

#: The character that stands for a blank inside pieces.
BLANK = "▁"
#: Ways to cut a text into chunks that merge on their own, finest first; a vocabulary takes the first that cuts none of its pieces.
CHUNKS = (rf"{BLANK}*(?:_|[^\w{BLANK}])*[^\W_]+|{BLANK}*(?:_|[^\w{BLANK}])+|{BLANK}+", rf"{BLANK}*[^{BLANK}]+|{BLANK}+", r"(?s).+")
#: A worker remembers the ids of this many chunks, none of them longer than `LONGEST` characters.
KNOWN, LONGEST = 1 << 20, 64
#: Texts by which `read_pieces` makes sure that a model only marks blanks and changes no other character.
PROBES = ("", " ", "  Two  blanks ", "line\r\n\tend", "ﬁ Ａ ½ é \x00​")


def read_pieces(path: str) -> dict:
    """The vocabulary of a SentencePiece model file, as plain values that travel to the tasks.

    The model must be of the merge type, fall back to bytes and normalize
    nothing but blanks; any other one is refused.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    special = [model.is_control(i) or model.is_unknown(i) for i in range(len(pieces))]
    plain = {piece: i for i, piece in enumerate(pieces) if not special[i] and not model.is_byte(i)}
    order = {score: n for n, score in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True), 1)}
    vocabulary = {
        "ids": plain,
        # Best score first; the lower 32 bits are free for a place in the text.
        "ranks": {piece: order[model.get_score(i)] << 32 for piece, i in plain.items()},
        "bytes": [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
        "tokens": [b"" if special[i] else bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(BLANK, " ").encode() for i, piece in enumerate(pieces)],
        "blank_first": [piece.startswith(BLANK) for piece in pieces],
        "end": model.eos_id(),
        "chunks": next(p for p in CHUNKS if all(re.findall(p, piece) == [piece] for piece in plain)),
        "known": {},
    }
    for probe in PROBES:
        if text_ids(probe, vocabulary) != np.array(model.encode(probe), "<i4").tobytes():
            raise ValueError(f"{path} does not encode {probe!r} by merges of its characters and bytes alone")
    return vocabulary


def merged(chunk: str, ranks: dict[str, int]) -> list[str]:
    """The pieces of a chunk: of all adjacent symbols that make a piece, those of the best score merge first, the leftmost of equals.

    The agenda holds a pair's rank and place in one integer; `live` tells which entry of a place still stands.
    """
    parts, size = list(chunk), len(chunk)
    live = [ranks.get(a + b, 0) + i for i, (a, b) in enumerate(zip(parts, parts[1:]))]
    agenda = [entry for entry in live if entry >> 32]
    heapify(agenda)
    live.append(0)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    while agenda:
        entry = heappop(agenda)
        at = entry & 0xFFFFFFFF
        if live[at] != entry:
            continue
        gone = after[at]
        parts[at] += parts[gone]
        parts[gone], live[gone], live[at] = "", -1, 0
        after[at] = after[gone]
        if after[at] < size:
            before[after[at]] = at
        for left, right in ((before[at], at), (at, after[at])):
            if left >= 0 and right < size:
                live[left] = entry = ranks.get(parts[left] + parts[right], 0) + left
                if entry >> 32:
                    heappush(agenda, entry)
    return [part for part in parts if part]


def text_ids(text: str, vocabulary: dict) -> bytes:
    """A text's token ids as little-endian 32-bit integers, without an end id."""
    if not text:
        return b""
    known, ids = vocabulary["known"], vocabulary["ids"]
    chunks = re.findall(vocabulary["chunks"], BLANK + text.replace(" ", BLANK))
    fresh = set(chunks).difference(known)
    for chunk in fresh:
        found: list[int] = []
        for piece in merged(chunk, vocabulary["ranks"]):
            found += [ids[piece]] if piece in ids else [vocabulary["bytes"][byte] for byte in piece.encode()]
        known[chunk] = np.array(found, "<i4").tobytes()
    out = b"".join(map(known.__getitem__, chunks))
    for chunk in fresh:
        if len(chunk) > LONGEST:
            del known[chunk]
    if len(known) > KNOWN:
        known.clear()
    return out


def encode_pieces(docs: DataFrame, vocabulary: dict, text: str = "text") -> DataFrame:
    """`doc_id` and `ids`, the token ids of the whole text and the end id, for every row.

    Ids are those that the sentencepiece library gives. A null or empty text
    has the end id alone. Strings of special tokens inside a text are plain
    text. Repeated rows give repeated rows, an empty table gives an empty one,
    and extra columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([held.value["end"]], "<i4").tobytes()
        for batch in batches:
            for run in runs(batch):
                found = [text_ids(x, held.value) + end for x in run.column("text").to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.ListArray.from_arrays(ends, flat)], names=["doc_id", "ids"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode_pieces(tokens: DataFrame, vocabulary: dict) -> DataFrame:
    """The rows of `encode_pieces` with `decoded`, the bytes of the text that the ids stand for.

    Special tokens stand for nothing, and the blank that encoding puts before a text goes.
    """
    pieces = vocabulary["tokens"]
    table = b"".join(pieces), np.array([len(x) for x in pieces]), np.array(vocabulary["blank_first"])
    held = tokens.sparkSession.sparkContext.broadcast(table)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, sizes, blank_first = held.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                lists = some.column("ids")
                ids, first = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                out, ends = gathered(np.frombuffer(data, np.uint8), sizes, ids)
                bounds = ends[first]
                filled = np.flatnonzero(bounds[1:] > bounds[:-1])
                # The token that holds a text's first byte; special tokens hold none.
                opening = ids[np.searchsorted(ends, bounds[filled], "right") - 1]
                cut = filled[blank_first[opening]]
                gone = np.zeros(len(bounds), np.int64)
                gone[cut + 1] = 1
                yield pa.RecordBatch.from_arrays([*some.columns, binaries(np.delete(out, bounds[cut]), bounds - np.cumsum(gone))], names=[*some.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decoded, f"{schema}, decoded binary")


def run_piece_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text they decode to."""
    vocabulary = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    written = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
