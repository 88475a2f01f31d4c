"""Best documents for each query by the words they share, with posting lists in geometric blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerflow.llm.byte_text import LETTERS, running_hash, runs, span_hashes, text_block, words
from ledgerflow.session import read_table

#: Bytes that belong to terms: letters, digits and all of non-ASCII characters.
TERM = LETTERS.copy()
TERM[48:58] = True
#: Bytes of query texts searched at a time; longer sets of queries take several turns over the documents.
QUERY_BYTES = 1 << 17
#: Bytes of the matrix that holds a segment's documents, and documents per block of a posting list.
SEGMENT_BYTES, BLOCK = 32 << 20, 64
#: Summaries hold a document's part for a term in steps of this size, rounded up.
STEP = 4096
#: Dimensions in which documents are compared to form blocks.
SKETCH = 32


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms with A-Z in lower case, and each text's first term."""
    data, bounds = text_block(column)
    starts, ends, first = words(data, bounds, TERM)
    return span_hashes(running_hash(data, fold_case=True), starts, ends), first


def term_counts(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and occurrences of each of the sorted `terms` in each text, and how many terms of any kind each text has."""
    hashes, first = term_hashes(column)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[at] == hashes
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[hit]
    keys, times = np.unique(doc * len(terms) + at[hit], return_counts=True)
    return keys // len(terms), keys % len(terms), times, np.diff(first)


def corpus_counts(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int, int]:
    """In how many texts each term occurs, how many texts have any term, and how many terms all texts have."""
    held = docs.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = held.value
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for run in runs(batch):
                _, term, _, lengths = term_counts(run.column("text"), terms)
                total[:-2] += np.bincount(term, minlength=len(terms))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    rows = docs.select("text").mapInArrow(counted, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(terms) + 2, np.int64)
    for row in rows:
        total[row["term"]] = row["n"]
    return total[:-2], int(total[-2]), int(total[-1])


class Segment:
    """An index of some documents: per term a posting list in blocks of similar documents, with a summary of each block."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, part: np.ndarray, size: int, weights: np.ndarray):
        self.term, self.part = term, part
        self.first = np.searchsorted(doc, np.arange(size + 1))
        self.levels = np.zeros((size, len(weights)), np.uint8)
        self.levels[doc, term] = part // STEP + 1
        by_term = np.argsort(term, kind="stable")
        self.lists, self.starts = doc[by_term], np.searchsorted(term[by_term], np.arange(len(weights) + 1))
        axes = np.random.default_rng(7).normal(size=(len(weights), SKETCH)) * weights[:, None]
        self.sketch = np.concatenate([self.levels[at : at + 1024].astype(np.float32) @ axes.astype(np.float32) for at in range(0, size, 1024)])
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocked(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents block by block, where blocks start, and the highest level of every term in each block.

        Evenly spaced documents of the list stand for a block each; every document joins the one most like it.
        """
        if term not in self.blocks:
            docs = self.lists[self.starts[term] : self.starts[term + 1]]
            heads = self.sketch[docs[::BLOCK]]
            nearest = np.concatenate([np.argmax(self.sketch[docs[at : at + 4096]] @ heads.T, 1) for at in range(0, len(docs), 4096)] or [docs])
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            summary = np.maximum.reduceat(self.levels[docs[order]], starts, 0) if len(docs) else self.levels[:0]
            self.blocks[term] = docs[order], np.append(starts, len(docs)), summary
        return self.blocks[term]

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; `weights` are 0 for terms that the query lacks."""
        sizes = self.first[docs + 1] - self.first[docs]
        at = np.repeat(self.first[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.concatenate([[0], np.cumsum(weights[self.term[at]] * self.part[at])])
        ends = np.cumsum(sizes)
        return total[ends] - total[ends - sizes]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Documents that may be among the k best of a query, their scores, and the score below which none counts.

        Terms come by falling weight. A document is met first in the list of
        its weightiest term, so that a block's bound needs only this term and
        those after it; a block is left out only if no document in it can
        reach the k-th best score.
        """
        terms = terms[np.argsort(-weights[terms], kind="stable")]
        own = np.zeros(len(weights), np.int64)
        own[terms] = weights[terms]
        met = np.zeros(len(self.levels), bool)
        docs, scores = [np.zeros(0, np.int64)], np.zeros(0, np.int64)
        for i, term in enumerate(terms):
            listed, starts, summary = self.blocked(term)
            bounds = summary[:, terms[i:]].astype(np.int64) @ (own[terms[i:]] * STEP)
            opened = np.repeat(bounds >= least, np.diff(starts))
            fresh = listed[opened]
            fresh = fresh[~met[fresh]]
            if len(fresh):
                met[fresh] = True
                docs.append(fresh)
                scores = np.concatenate([scores, self.scores(fresh, own)])
                if len(scores) >= k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
        keep = scores >= least
        return np.concatenate(docs)[keep], scores[keep], least


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each query: `item_id`, `rank` from 1, `doc_id`, `score`.

    `docs` has `doc_id` and `text`, `queries` has `item_id` and `text`. A term
    weighs more the fewer documents hold it, and counts for more the more often
    it occurs and the shorter the document is. Only documents with a score above 0
    count; equal scores go by `doc_id`. Null texts and texts without terms
    neither find nor are found, repeated rows count as rows of their own, and
    extra columns are left out. Empty tables give an empty result.

    Every task indexes its documents and searches them for all queries; only
    each segment's k best for a query leave it. Terms are told apart by 64-bit
    hashes.
    """
    docs, queries = docs.select("doc_id", "text"), queries.select("item_id", "text")
    turns = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(turns))
    return reduce(DataFrame.unionAll, [search_at_once(docs, queries.where(turn == i), k) for i in range(turns)])


def search_at_once(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """`search_documents` for queries of about `QUERY_BYTES`, which all tasks hold."""
    asked = queries.toArrow().combine_chunks()
    names = asked["item_id"].combine_chunks() if asked.num_rows else pa.nulls(0, asked.schema.field("item_id").type)
    hashes, first = term_hashes(asked["text"])
    terms = np.unique(hashes) if len(hashes) else np.zeros(1, np.uint64)
    wanted = [np.unique(np.searchsorted(terms, hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
    holding, n, total = corpus_counts(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()])
    held = docs.sparkSession.sparkContext.broadcast((terms, wanted, weights, names))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, wanted, weights, names = held.value
        least, waiting, size = np.ones(len(wanted), np.int64), [], 0

        def segment() -> Iterator[pa.RecordBatch]:
            ids = pa.chunked_array([x for x, *_ in waiting]).combine_chunks()
            place = np.empty(size, np.int64)
            place[pc.array_sort_indices(ids).to_numpy()] = np.arange(size)
            index = Segment(*(np.concatenate(x) for x in list(zip(*waiting))[1:]), size, weights)
            waiting.clear()
            for query, own in enumerate(wanted):
                found, scores, least[query] = index.best(own, weights, k, least[query])
                top = np.lexsort((place[found], -scores))[:k]
                if len(top):
                    columns = [pa.array(np.full(len(top), query)), names.take(pa.array(np.full(len(top), query))), ids.take(pa.array(found[top])), pa.array(scores[top])]
                    yield pa.RecordBatch.from_arrays(columns, names=["query", "item_id", "doc_id", "score"])

        for batch in batches:
            for run in runs(batch):
                doc, term, times, lengths = term_counts(run.column("text"), terms)
                spread = np.array([10 + 90 * x * n // max(total, 1) for x in lengths.tolist()], np.int64)
                waiting.append((run.column("doc_id"), doc + size, term, 1_000_000_000 * times // (1000 * times + 8 * spread[doc])))
                size += run.num_rows
                if size * len(terms) >= SEGMENT_BYTES:
                    yield from segment()
                    size = 0
        if waiting:
            yield from segment()

    kinds = queries.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInArrow(searched, f"query bigint, item_id {kinds[0]}, doc_id {kinds[1]}, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item by the words they share."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
