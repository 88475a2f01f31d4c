"""Language of texts, word by word, with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerflow.llm.byte_text import LETTERS, running_hash, runs, span_hashes, text_block, words
from ledgerflow.llm.quality import held_out
from ledgerflow.session import read_table

#: Hash buckets of word features; words of a sequence that are chained at a time.
BUCKETS, CHAIN = 1 << 16, 32
#: Documents sampled per language, and words taken from each.
SAMPLE_DOCS, SAMPLE_WORDS = 400, 200
#: Bytes kept of each end of a sampled word: all that its affixes and inner n-grams lie in.
WORD_ENDS = 32
#: What texts without a letter get.
UNDETERMINED = "und"


class Model(NamedTuple):
    """Language names, weights of features for each language, and weights of moves between languages."""

    names: list[str]
    weights: np.ndarray
    moves: np.ndarray


def word_features(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Feature buckets of words, one row each: the word itself, its affixes and inner n-grams (0: no such feature)."""
    spans = [(starts, ends)]
    for size in (1, 2, 3, 4):
        spans += [(starts, np.minimum(starts + size, ends)), (np.maximum(ends - size, starts), ends)]
    for at in range(1, 9):
        spans += [(starts + at, starts + at + size) for size in (2, 3)]
    out = np.zeros((len(starts), len(spans)), np.int64)
    for kind, (a, b) in enumerate(spans):
        held = b <= ends
        # Affixes are told apart from each other and from n-grams, which may stand anywhere.
        salt = np.uint64(min(kind, 9) * 0x51ED2701)
        out[held, kind] = ((span_hashes(sums, a[held], b[held]) + salt) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    return out


def word_scores(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's score for each language, and each text's first word. Equal words are scored once."""
    starts, ends, first = words(data, bounds, LETTERS)
    sums = running_hash(data, fold_case=True)
    _, at, back = np.unique(span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
    codes = word_features(sums, starts[at], ends[at])
    scores = np.zeros((len(at), weights.shape[1]), np.float64)
    for column in codes.T:
        scores += weights[column]
    return scores[back], first


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every language for every word, and the expected moves between languages.

    `first` says where sequences begin. Long sequences are cut into links of
    `CHAIN` words; the matrix that a link stands for carries the exact messages
    from one link to the next, so all links of all sequences run side by side.
    """
    languages = scores.shape[1]
    sizes = np.diff(first)
    links = -(-sizes // CHAIN)
    head = np.concatenate([[0], np.cumsum(links)])
    number = np.arange(head[-1]) - np.repeat(head[:-1], links)
    begin = np.repeat(first[:-1], links) + number * CHAIN
    length = np.minimum(CHAIN, np.repeat(first[1:], links) - begin)
    place = np.minimum(begin[:, None] + np.arange(CHAIN), max(0, len(scores) - 1))
    inside = np.arange(CHAIN) < length[:, None]
    emit = np.exp(scores - scores.max(1, keepdims=True))[place]
    move = np.exp(moves - moves.max())
    norm = lambda x, axes: x / x.sum(axes, keepdims=True)

    into, back = np.ones((len(begin), languages)), np.ones((len(begin), languages))
    if links.max(initial=0) > 1:
        whole = np.eye(languages) * emit[:, 0, None, :]
        for t in range(1, CHAIN):
            whole = np.where(inside[:, t, None, None], norm((whole @ move) * emit[:, t, None, :], (1, 2)), whole)
        order = np.argsort(-links, kind="stable")
        for j in range(1, int(links.max())):
            some = order[: np.searchsorted(-links[order], -j, "left")]
            now, last = head[some] + j, head[some + 1] - 1 - j
            into[now] = norm(np.einsum("nk,nkl->nl", into[now - 1], whole[now - 1]) @ move, 1)
            back[last] = norm(np.einsum("nkl,nl->nk", whole[last + 1], back[last + 1]) @ move.T, 1)
    ahead, behind = np.empty_like(emit), np.empty_like(emit)
    for t in range(CHAIN):
        ahead[:, t] = norm(into * emit[:, t], 1)
        into = ahead[:, t] @ move
    for t in range(CHAIN - 1, -1, -1):
        behind[:, t] = back
        back = np.where(inside[:, t, None], norm((back * emit[:, t]) @ move.T, 1), back)
    each = norm(ahead * behind, 2)
    pairs = ahead[:, :-1, :, None] * move * (emit[:, 1:] * behind[:, 1:])[:, :, None, :] if len(begin) < 1000 else np.zeros((0, 1, 1, 1))
    expected = (norm(pairs, (2, 3)) * inside[: len(pairs), 1:, None, None]).sum((0, 1)) if len(pairs) else np.zeros_like(moves)
    return each[inside], expected


def fit(texts: list[bytes], labels: np.ndarray, names: list[str], epochs: int = 6, seed: int = 3) -> Model:
    """Learn weights from texts of known language, joined into sequences that switch language now and then."""
    chance = np.random.default_rng(seed)
    pieces: list[tuple[np.ndarray, int]] = []
    for text, label in zip(texts, labels):
        data = np.frombuffer(text, np.uint8)
        starts, ends, _ = words(data, np.array([0, len(data)]), LETTERS)
        codes = word_features(running_hash(data, fold_case=True), starts, ends)
        cuts = np.cumsum(chance.integers(3, 30, len(codes) // 3 + 1))
        pieces += [(part, int(label)) for part in np.split(codes, cuts[cuts < len(codes)]) if len(part)]
    weights, moves = np.zeros((BUCKETS, len(names))), np.zeros((len(names), len(names)))
    seen, moved = np.full((BUCKETS, len(names)), 1e-3), np.full_like(moves, 1e-3)
    for _ in range(epochs):
        order = chance.permutation(len(pieces))
        for at in range(0, len(order), 120):
            some = [pieces[i] for i in order[at : at + 120]]
            codes = np.concatenate([x for x, _ in some])
            truth = np.repeat([y for _, y in some], [len(x) for x, _ in some])
            # Two to four pieces follow each other in a sequence, so moves between languages are seen as well.
            first = np.unique(np.concatenate([[0], np.cumsum([len(x) for x, _ in some])[:: 3], [len(codes)]]))
            each, expected = forward_backward(weights[codes].sum(1), first, moves)
            each[np.arange(len(each)), truth] -= 1
            slope = np.zeros_like(weights)
            for column in codes.T:
                np.add.at(slope, column, each)
            slope[0] = 0
            seen += slope * slope
            weights -= 0.3 * slope / np.sqrt(seen)
            joined = np.ones(len(truth), bool)
            joined[first[:-1]] = False
            at_move = np.flatnonzero(joined)
            np.add.at(expected, (truth[at_move - 1], truth[at_move]), -1)
            moved += expected * expected
            moves -= 0.1 * expected / np.sqrt(moved)
    return Model(names, weights.astype(np.float32), moves)


def some_words(text: bytes) -> bytes:
    """At most `SAMPLE_WORDS` words that follow each other in the text, from a place that its checksum picks."""
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = words(data, np.array([0, len(data)]), LETTERS)
    at = crc32(text) % max(1, len(starts) - SAMPLE_WORDS + 1)
    spans = zip(starts[at : at + SAMPLE_WORDS].tolist(), ends[at : at + SAMPLE_WORDS].tolist())
    # Scripts without blanks make words as long as a text.
    return b" ".join(text[a:b] if b - a <= 2 * WORD_ENDS else text[a : a + WORD_ENDS] + text[b - WORD_ENDS : b] for a, b in spans)


def train_language(docs: DataFrame, most: int = SAMPLE_DOCS) -> Model:
    """A model of `lang` from at most `most` documents of each language, picked by a hash of their id.

    Texts of any length count; only the words taken from them leave the tasks.
    Without a text of known language the model's only name is `und`.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = pa.array([some_words(x.as_py().encode()) for x in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), cut], names=["doc_id", "lang", "words"])

    known = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= most)
    picked = picked.select(F.col("doc_id").alias("id"), F.col("lang").alias("name"))
    rows = known.join(F.broadcast(picked), (F.col("doc_id") == F.col("id")) & (F.col("lang") == F.col("name"))).select("doc_id", "lang", "text")
    rows = rows.mapInArrow(sampled, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, words binary").orderBy("lang", "doc_id", "words").toArrow()
    names = sorted(set(rows["lang"].to_pylist())) or [UNDETERMINED]
    number = {name: i for i, name in enumerate(names)}
    return fit(rows["words"].to_pylist(), np.array([number[x] for x in rows["lang"].to_pylist()], np.int64), names)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of `docs` with `lang_pred`, `score` and `certainty`; columns of those names are replaced.

    Each word of the whole text gets a probability for every language; the
    text's language has the highest mean, which is the score. The certainty is
    the mean of each word's highest probability, whichever languages those are.
    Texts that are null or have no letter get `und` and 0 for both. Repeated
    rows get equal results.
    """
    docs = docs.drop("lang_pred", "score", "certainty")
    held = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, moves = held.value
        for batch in batches:
            for run in runs(batch):
                data, bounds = text_block(run.column("text"))
                scores, first = word_scores(data, bounds, weights)
                counts = np.diff(first)
                plain = np.concatenate([[0], np.cumsum(LETTERS[data] & (data < 128))])
                sure = plain[bounds[1:]] > plain[bounds[:-1]]
                found = [bool(s) or any(map(str.isalpha, data[a:b].tobytes().decode())) for s, a, b in zip(sure, bounds[:-1], bounds[1:])]
                shares = np.zeros((len(counts), len(names) + 1))
                if len(scores):
                    each = forward_backward(scores, first, moves)[0]
                    each = np.cumsum(np.concatenate([each, each.max(1, keepdims=True)], 1), 0)
                    each = np.concatenate([np.zeros((1, len(names) + 1)), each])
                    shares = (each[first[1:]] - each[first[:-1]]) / np.maximum(1, counts)[:, None]
                shares, certain = shares[:, :-1], np.where(found, np.clip(shares[:, -1], 0, 1), 0.0)
                best = shares.argmax(1)
                guess = [names[i] if ok else UNDETERMINED for i, ok in zip(best, found)]
                score = np.where(found, np.clip(shares[np.arange(len(best)), best], 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*run.columns, pa.array(guess, pa.string()), pa.array(score), pa.array(certain)], names=[*run.schema.names, "lang_pred", "score", "certainty"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(identified, f"{schema}, lang_pred string, score double, certainty double")


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of the stated languages of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    unseen = held_out(F.col("doc_id"), 4, 2)
    rows = identify_languages(docs.drop("lang"), train_language(docs.where(~unseen)))
    return rows.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")
