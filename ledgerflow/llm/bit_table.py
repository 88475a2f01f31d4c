"""Bit tables of fixed size, by which tasks leave out most rows that a later join or comparison would drop.

A table says "no" only where that is certain; what it lets through by chance
costs work, not correctness. Its size never depends on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

#: Bits of a table (16 MB).
SLOTS = 1 << 27
_SHIFT = 64 - SLOTS.bit_length() + 1


def slot_column(key: Column) -> Column:
    """The slot of a 64-bit hash, as `slots` gives it."""
    return F.shiftrightunsigned(key, _SHIFT)


def slots(hashes: np.ndarray) -> np.ndarray:
    """The slots of unsigned 64-bit hashes."""
    return (hashes >> np.uint64(_SHIFT)).astype(np.int64)


def bit_table(rows: DataFrame) -> np.ndarray:
    """A table with the bits of all `slot` values set; bits are joined before they travel."""
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    words = rows.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(SLOTS // 64, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def marked(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bit of each slot is set."""
    return (table[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
