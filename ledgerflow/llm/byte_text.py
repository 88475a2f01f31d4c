"""Whole text columns as flat NumPy arrays: words, windows and their 64-bit hashes.

Every function takes the UTF-8 bytes of many texts laid end to end (`data`) and
the offsets where texts begin (`bounds`, one more than there are texts). A null
text counts as an empty one. Nothing ever crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Texts are handled in runs of about this many bytes, so that work arrays stay in the CPU's cache.
RUN_BYTES = 1 << 20

#: Which bytes belong to words, and which to runs of letters (all bytes of non-ASCII characters count as letters).
IN_WORD = np.ones(256, bool)
IN_WORD[list(SEPARATORS)] = False
LETTERS = np.arange(256) >= 128
LETTERS[65:91] = LETTERS[97:123] = True
_EXACT = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_BASE = 0x9E3779B97F4A7C15


class _Kept(dict):
    """Tables that a process makes for itself: functions that travel to tasks leave them behind."""

    def __reduce__(self):
        return _Kept, ()


_powers: dict[str, np.ndarray] = _Kept()


def text_block(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, pa.scalar(b"" if pa.types.is_binary(column.type) else "", column.type))
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(batch: pa.RecordBatch, text: str = "text", run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `run_bytes` of text; a longer text is a slice of its own."""
    _, bounds = text_block(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + run_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words(data: np.ndarray, bounds: np.ndarray, inner: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of `inner` bytes starts and ends, and each text's first run (one more than there are texts)."""
    inside = inner[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[heads], closes[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, RUN_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def running_hash(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running sums from which `span_hashes` takes the hash of any span in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * powers(len(data))[0], out=sums[1:])
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread evenly (a bijection of 64-bit integers)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal spans hash alike wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and each text's first word."""
    starts, ends, first = words(data, bounds)
    return span_hashes(running_hash(data, fold_case=True), starts, ends), first
