"""Mix documents of many sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerflow.llm.components import stored
from ledgerflow.session import read_table

#: A word is a run of anything but blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 if it is null or empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """One row per source with its weight and target in words.

    `sizes` has `source` and `source_size`. Sources in code point order, null
    last, take the weights in turn. All targets sum to all sizes; none is above
    `repeats` times its source's size, and what such a source leaves is shared
    among the others by weight.
    """
    by_name, by_ratio = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "lane")
    cap = F.col("source_size") * repeats
    lanes = sizes.withColumn("lane", F.row_number().over(by_name) - 1)
    lanes = lanes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("lane") % len(weights) + 1).cast("int")))
    lanes = lanes.withColumn("full_at", cap / F.col("weight"))
    # In this order sources fill up one after the other while the common level rises.
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    lanes = lanes.withColumn("level", F.when(level <= F.col("full_at"), level))
    first = F.first("level", ignorenulls=True).over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return lanes.select("source", "lane", "source_size", "weight", F.least(cap.cast("double"), first * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 17) -> DataFrame:
    """Every row of `docs` with how often the mix takes it.

    Each source's documents are shuffled (by a seeded hash of `doc_id`) and
    queued up to `repeats` times over. A copy's virtual finish time is the
    source's words so far, itself included, over the source's target. The mix
    is all copies in order of finish time, cut where their words reach the total
    of all sizes. Adds the struct `mix`: `size` (words), `source_size`,
    `target`, `finish` (time of the first copy), `copies` and `taken`
    (`copies` times `size`); other columns pass through unchanged.

    Null or empty texts have size 0; they take no words and `copies` 0. Null
    sources form one source. Repeated rows each count. An empty table gives an
    empty one. Reruns agree.
    """
    docs = docs.drop("mix")
    keys = ["source", "doc_id"]
    sized = docs.withColumns({"__size": word_count(F.col("text")), "__turn": F.xxhash64(F.lit(seed), "doc_id")})
    narrow = stored(sized.select(*keys, "__size", "__turn"))
    # Both levels of the running sums, slices of a source and rows of a slice, stay near the square root of all rows.
    slices = math.isqrt(narrow.count()) + 1
    slice_of = F.floor(F.shiftrightunsigned("__turn", 11) / F.lit(float(1 << 53)) * slices).cast("int")
    lanes = stored(source_targets(narrow.groupBy("source").agg(F.sum("__size").alias("source_size")), weights, repeats))
    parts = narrow.groupBy("source", slice_of.alias("__k")).agg(F.sum("__size").alias("part"))
    earlier = Window.partitionBy("source").orderBy("__k").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__offset", F.coalesce(F.sum("part").over(earlier), F.lit(0)))
    lanes = lanes.select(F.col("source").alias("__s"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target"))
    parts = stored(parts.join(lanes, F.col("source").eqNullSafe(F.col("__s"))).drop("source", "part"))

    def queued(rows: DataFrame) -> DataFrame:
        """The rows with the finish times of their copies."""
        order = Window.partitionBy("source", "__slice").orderBy("__turn", "doc_id", "__size").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("__slice", slice_of).withColumn("__sum", F.sum("__size").over(order))
        rows = rows.join(parts, F.col("source").eqNullSafe(F.col("__s")) & (F.col("__slice") == F.col("__k")))
        finish = lambda i: (F.col("__offset") + F.col("__sum") + F.col("__source_size") * i) / F.col("__target")
        copy = lambda i: F.struct(finish(i).alias("finish"), F.col("__turn").alias("turn"), F.col("doc_id").alias("id"), F.lit(i).alias("copy"))
        return rows.withColumn("__copies", F.when(F.col("__size") > 0, F.array(*map(copy, range(repeats)))))

    copies = queued(narrow).select(F.col("__size").alias("size"), F.explode("__copies").alias("at"))
    # Equal spans of finish time hold about equal numbers of words: only the one where the budget ends needs sorting.
    copies = stored(copies.withColumn("span", F.least(F.col("at.finish") * slices, F.lit(4.0 * slices)).cast("int")))
    spans = copies.groupBy("span").agg(F.sum("size").alias("words"))
    spans = spans.select("span", "words", F.sum("words").over(Window.orderBy("span")).alias("upto"))
    budget = narrow.agg(F.coalesce(F.sum("__size"), F.lit(0))).first()[0]
    last = spans.where(F.col("upto") > budget).orderBy("span").first()
    taken = F.lit(0)
    if last is not None:
        running = F.sum("size").over(Window.partitionBy("span").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
        over = copies.where(F.col("span") == last["span"]).withColumn("upto", running + (last["upto"] - last["words"]))
        end = over.where(F.col("upto") > budget).agg(F.min("at").alias("end")).first()["end"]
        kind = copies.schema["at"].dataType
        limit = F.struct(*[F.lit(end[f.name]).cast(f.dataType).alias(f.name) for f in kind.fields])
        taken = F.coalesce(F.size(F.filter("__copies", lambda x: x < limit)), F.lit(0))
    mix = F.struct(F.col("__size").alias("size"), F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
                   F.col("__copies")[0]["finish"].alias("finish"), taken.alias("copies"), (taken * F.col("__size")).cast("long").alias("taken"))
    return queued(sized).select(*[F.col(f"`{c}`") for c in docs.columns], mix.alias("mix"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as it is taken, with their columns unchanged."""
    rows = mix_sources(docs, weights, repeats, seed).where("mix.copies > 0")
    return rows.withColumn("mix", F.explode(F.sequence(F.lit(1), "mix.copies"))).drop("mix")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a fair mix of all documents takes of each one."""
    rows = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return rows.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
