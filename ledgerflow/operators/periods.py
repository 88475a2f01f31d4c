"""How the latest version of each key changes as rows arrive over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schema import SOURCE_FILE, VERSION_TIEBREAK


def latest_changes(df: DataFrame, at: str, key: str = "number", version: str = SOURCE_FILE,
                   tiebreak: Sequence[str] = VERSION_TIEBREAK) -> DataFrame:
    """Every key's changes of its latest version: ``key``, ``at``, ``current`` and ``previous`` (NULL at first).

    A row counts from its ``at`` on; rows with equal ``at`` arrive together. The
    latest version is the greatest one that arrived so far, as in
    ``latest_per_key`` (no ordering column may be NULL), so a late row with a
    smaller version changes nothing. Rows are reduced to one per key and time
    before the shuffle: a key never has more rows to order than there are times.
    """
    best = df.groupBy(key, at).agg(F.max(F.struct(version, *[c for c in tiebreak if c in df.columns])).alias("best"))
    over_time = Window.partitionBy(key).orderBy(at)
    current = best.withColumn("current", F.max("best").over(over_time)).drop("best")
    changes = current.withColumn("previous", F.lag("current").over(over_time))
    return changes.where(~F.col("current").eqNullSafe(F.col("previous")))


def value_periods(changes: DataFrame, at: str, values: Sequence[str], key: str = "number") -> DataFrame:
    """Unbroken periods in which the ``values`` of a key's latest version stay the same.

    Columns: ``key``, ``valid_from``, ``valid_to`` (NULL for the last period) and
    ``current``, the version that began the period. Values that return after
    others begin a new period.
    """
    same = F.lit(True)
    for name in values:
        same = same & F.col(f"current.{name}").eqNullSafe(F.col(f"previous.{name}"))
    starts = changes.where(F.col("previous").isNull() | ~same)
    ended = F.lead(at).over(Window.partitionBy(key).orderBy(at))
    return starts.select(key, F.col(at).alias("valid_from"), ended.alias("valid_to"), "current")
