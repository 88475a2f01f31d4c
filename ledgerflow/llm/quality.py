"""Text quality by supervised subword embeddings: hashed vectors, averaged per document, under a softmax."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerflow.llm.byte_text import running_hash, runs, span_hashes, text_block, words
from ledgerflow.session import read_table

#: Buckets for hashed words and for hashed character n-grams; lengths of the n-grams in bytes.
BUCKETS, GRAMS = 1 << 17, (3, 5)
#: Most bytes of a text that are learned from; scores always go by whole texts.
SAMPLE_BYTES = 50_000


class Model(NamedTuple):
    """Vectors of all buckets, and the weights and biases of the classes."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and n-gram of each text, text after text, and where each text's begin."""
    starts, ends, first = words(data, bounds)
    codes = span_hashes(running_hash(data), starts, ends)
    again = np.zeros(len(codes) + 1, np.int64)
    again[1:-1] = codes[1:] == codes[:-1]
    again[first[:-1]] = 0
    # A word that repeats the one before it adds a feature of its own, the same for all words.
    found = [(codes % np.uint64(BUCKETS), first), (np.full(again[:-1].sum(), 2 * BUCKETS, np.uint64), np.concatenate([[0], np.cumsum(again[:-1])])[first])]
    wide = data.astype(np.uint64)
    for size in GRAMS:
        # An n-gram that would run into the next text is left out, so short texts may have none.
        n = max(0, len(data) - size + 1)
        code = np.zeros(n, np.uint64)
        for i in range(size):
            code = (code + wide[i : i + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        last = np.maximum(bounds[1:] - size + 1, bounds[:-1])
        keep = np.zeros(n + 1, np.int32)
        np.add.at(keep, np.minimum(bounds[:-1], n), 1)
        np.add.at(keep, np.minimum(last, n), -1)
        keep = np.cumsum(keep[:n]) > 0
        found.append(((code[keep] >> np.uint64(64 - 17)) % np.uint64(BUCKETS) + np.uint64(BUCKETS), np.concatenate([[0], np.cumsum(last - bounds[:-1])])))
    sizes = [np.diff(edges) for _, edges in found]
    total = np.concatenate([[0], np.cumsum(sum(sizes))])
    out, shift = np.empty(total[-1], np.int64), total[:-1].copy()
    for (codes, edges), size in zip(found, sizes):
        out[np.repeat(shift - edges[:-1], size) + np.arange(edges[-1])] = codes
        shift += size
    return out, total


def fit(texts: pa.Array, labels: np.ndarray, size: int = 8, epochs: int = 4, rate: float = 1.5, seed: int = 5) -> Model:
    """Learn vectors and class weights by stochastic gradient descent on the sampled texts."""
    chance = np.random.default_rng(seed)
    classes = int(labels.max(initial=1)) + 1
    vectors = chance.normal(0, 0.1, (2 * BUCKETS + 1, size)).astype(np.float32)
    weights, bias = np.zeros((size, classes), np.float32), np.zeros(classes, np.float32)
    weights += chance.normal(0, 0.1, weights.shape)
    seen = np.full(2 * BUCKETS + 1, 1e-6, np.float32)
    docs = []
    for at in range(len(texts)):
        codes, _ = features(*text_block(texts.slice(at, 1)))
        unique, counts = np.unique(codes, return_counts=True)
        docs.append((unique, (counts / max(1, counts.sum())).astype(np.float32)))
    for epoch in range(epochs):
        for i in chance.permutation(len(docs)):
            codes, share = docs[i]
            mean = share @ vectors[codes]
            odds = mean @ weights + bias
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            slope = weights @ wrong
            step = rate * (1 - epoch / epochs)
            weights -= step * np.outer(mean, wrong)
            bias -= 0.1 * step * wrong
            # Each bucket's step shrinks with the squared gradients that it has seen.
            seen[codes] += (share * share) * float(slope @ slope)
            vectors[codes] -= (step * share / np.sqrt(seen[codes]))[:, None] * slope
    return Model(vectors, weights, bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """`text` and `label` of at most `most` labelled documents, picked by a hash of their id.

    Of a text above `SAMPLE_BYTES` a stretch comes, from a place that its checksum picks.
    """
    some = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    some = some.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    # A character takes up to four bytes.
    stretch = SAMPLE_BYTES // 4
    place = F.pmod(F.crc32(F.encode("text", "UTF-8")), F.greatest(F.char_length("text") - stretch, F.lit(1))).cast("int") + 1
    text = F.when(F.octet_length("text") <= SAMPLE_BYTES, F.col("text")).otherwise(F.substring("text", place, F.lit(stretch)))
    held = docs.where(F.col("text").isNotNull()).select("doc_id", text.alias("text"))
    return held.join(F.broadcast(some), held["doc_id"] == some["id"]).select("id", "text", "label").orderBy(F.xxhash64("id"), "text", "label")


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 3000) -> Model:
    """A model of `labels.quality` from at most `most` of the labelled documents."""
    rows = labelled_sample(docs, labels, "quality", most).toArrow()
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.int64))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` with `score`, the probability of class 1 for the whole text; a column of that name is replaced.

    Null and empty texts get the score that the classes' frequencies alone give.
    Repeated rows get equal scores.
    """
    docs = docs.drop("score")
    # The mean of vectors times weights is the mean of one number per bucket.
    lean = (model.weights[:, 1] - model.weights[:, 0]).astype(np.float64)
    held = docs.sparkSession.sparkContext.broadcast(((model.vectors @ lean).astype(np.float32), float(model.bias[1] - model.bias[0])))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = held.value
        for batch in batches:
            for run in runs(batch):
                codes, bounds = features(*text_block(run.column("text")))
                sums = np.concatenate([[0], np.cumsum(table[codes], dtype=np.float64)])
                odds = bias + (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds))
                yield pa.RecordBatch.from_arrays([*run.columns, pa.array(1 / (1 + np.exp(-odds)))], names=[*run.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scored, f"{schema}, score double")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: its id's checksum falls in one of `parts` equal parts."""
    return F.crc32(doc_id.cast("string")) % parts == part


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a model of the labels of two thirds of them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    unseen = held_out(F.col("doc_id"), 3, 1)
    rows = score_documents(docs.select("doc_id", "text"), train_quality(docs, labels.where(~unseen)))
    return rows.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
