"""Remove text that repeats earlier text, byte for byte, across a whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm.bit_table import bit_table, marked, slots
from ledgerflow.llm.byte_text import mixed, running_hash, runs, span_hashes, text_block
from ledgerflow.llm.components import stored
from ledgerflow.session import read_table

#: Bytes of the shortest repeat, and of the grams by which repeats are found.
LENGTH, GRAM = 100, 24
#: Bytes to which suffixes are sorted word by word before blind tries take over.
SHALLOW = 64
#: Suffixes of one anchor sorted in one task; beyond it their windows are compared by hash, spread over all tasks.
TOGETHER = 1000
#: Bits of anchor and run hashes that travel. Anchors only bring runs together; runs must also agree in their anchor.
ANCHOR_BITS, RUN_BITS = 48, 56
#: Bytes of text whose windows are looked at together: each byte takes about a hundred in work arrays.
BLOCK_BYTES = 1 << 18


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows of `LENGTH` bytes with the same anchor, the window's least-hashed gram.

    Returns for each run its text, first and last window start, anchor position
    and anchor hash, and then the running hash sums. Equal windows have equal
    anchors at equal places, so repeats need comparing only where anchors are equal.
    """
    sums = running_hash(data)
    n = len(data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none.astype(np.uint64), sums
    starts = np.arange(len(data) - GRAM + 1)
    # The position in the low bits makes the leftmost of equal grams the least.
    bits = np.uint64(int(len(data)).bit_length())
    least = (span_hashes(sums, starts, starts + GRAM) >> bits << bits) | starts.astype(np.uint64)
    width, window = 1, LENGTH - GRAM + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    inside = np.arange(n) + LENGTH <= bounds[text + 1]
    change = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(inside & np.concatenate([[True], change]))
    ends = np.flatnonzero(inside & np.concatenate([change | ~inside[1:], [True]]))
    at = anchor[heads]
    return text[heads], heads, ends, at, span_hashes(sums, at, at + GRAM), sums


def text_marks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A small number for each text that tells apart different texts under one document number."""
    return (span_hashes(running_hash(data), bounds[:-1], bounds[1:]) >> np.uint64(46)).astype(np.int64)


def order_suffixes(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of byte strings (rows of equal width) within their groups, by deep-shallow sorting.

    Down to `SHALLOW` bytes, all strings that are still equal split by their
    next eight bytes (multikey quicksort, all groups at a time). Groups that
    are equal to that depth have long common prefixes: blind tries order them.
    """
    words = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8)))).view(">u8").astype(np.uint64)
    order = np.argsort(group, kind="stable")
    tied = np.concatenate([[False], group[order][1:] == group[order][:-1]])
    for depth in range(SHALLOW // 8):
        open_ = tied | np.concatenate([tied[1:], [False]])
        if not open_.any():
            break
        places = np.flatnonzero(open_)
        number = np.cumsum(~tied[places])
        some = order[places]
        new = np.lexsort((words[some, depth], number))
        order[places] = some[new]
        same = (number[1:] == number[:-1]) & (words[order[places[1:]], depth] == words[order[places[:-1]], depth])
        tied[places] = np.concatenate([[False], same])
    heads = np.flatnonzero(~tied)
    for a, b in zip(heads, np.append(heads[1:], len(order))):
        if b - a > 1:
            order[a:b] = order[a:b][blind_trie_order([rows[i, SHALLOW:].tobytes() for i in order[a:b]])]
    return order


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Order of equally long byte strings by a trie whose nodes know only where their branches part.

    A string first runs down the trie looking at the parting bytes alone. One
    comparison with the leaf it meets shows how far both really agree, and
    there it branches off. Equal strings share a leaf, in their given order.
    """
    width = len(strings[0])
    leaves: dict[bytes, list[int]] = {}
    root: list | bytes | None = None
    for i, text in enumerate(strings):
        if text in leaves:
            leaves[text].append(i)
            continue
        leaves[text] = [i]
        if root is None:
            root = text
            continue
        node = root
        while type(node) is list:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        apart = width - (int.from_bytes(node) ^ int.from_bytes(text)).bit_length().__add__(7) // 8
        above, node = None, root
        while type(node) is list and node[0] < apart:
            above, node = node, node[1][text[node[0]]]
        if type(node) is list and node[0] == apart:
            node[1][text[apart]] = text
            continue
        other = node
        while type(other) is list:
            other = next(iter(other[1].values()))
        branch = [apart, {other[apart]: node, text[apart]: text}]
        if above is None:
            root = branch
        else:
            above[1][text[above[0]]] = branch
    out: list[int] = []
    stack = [root]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            out += leaves[node]
    return out


def repeated_windows(anchors: np.ndarray, places: np.ndarray, texts: list[bytes], offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which windows of each run repeat a window of an earlier run with the same anchor.

    `texts` hold each run's bytes, `offsets` how far its first window starts
    before the anchor, `counts` its number of windows; `places` is sorted order
    by document and position. Column o of the result is the window that starts
    o bytes before the anchor. Such a window is equal to another if both agree
    on o bytes before the anchor and LENGTH - o from it on.
    """
    reach = LENGTH - GRAM + 1
    group = np.unique(anchors, return_inverse=True)[1]
    after, before = np.zeros((len(texts), LENGTH), np.uint8), np.zeros((len(texts), reach - 1), np.uint8)
    for i, (text, offset) in enumerate(zip(texts, offsets)):
        row = np.frombuffer(text, np.uint8)
        after[i, : len(row) - offset] = row[offset:]
        before[i, :offset] = row[:offset][::-1]

    def shared(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = order_suffixes(rows, group)
        apart = rows[order[1:]] != rows[order[:-1]]
        common = np.where(apart.any(1), apart.argmax(1), rows.shape[1])
        return order, np.concatenate([[-1], np.where(group[order[1:]] == group[order[:-1]], common, -1)])

    sides = [shared(after), shared(before)]

    def classes(side: int, depth: int) -> np.ndarray:
        order, common = sides[side]
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(common < depth)
        return out

    repeat = np.zeros((len(texts), reach), bool)
    for offset in range(reach):
        some = np.flatnonzero((offset <= offsets) & (offset > offsets - counts))
        if len(some) > 1:
            same = classes(0, LENGTH - offset)[some] * (len(texts) + 1) + classes(1, offset)[some]
            order = np.lexsort((places[some], same))
            heads = np.concatenate([[True], same[order[1:]] != same[order[:-1]]])
            earliest = places[some[order[heads]]][np.cumsum(heads) - 1]
            repeat[some[order[places[some[order]] > earliest]], offset] = True
    return repeat


def batch_of(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) if not isinstance(x, pa.Array) else x for x in columns.values()], names=list(columns))


def packed_run(mark: np.ndarray, start: np.ndarray, offset: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Text mark, first window start, its distance from the anchor and number of windows, as one sortable integer."""
    return (((mark << 31 | start) << 7 | offset) << 7) | (count - 1)


def run_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Hashes that are equal for runs of equal bytes with the anchor at the same place."""
    shape = (anchor + ((at - start) * 128 + end - start).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(span_hashes(sums, start, end + LENGTH) ^ shape).view(np.int64)


def run_slots(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Slots in a bit table for runs, by document and packed place."""
    return slots(mixed(mixed(doc.astype(np.uint64)) + at.astype(np.uint64)))


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs (`doc` and packed place `at`) that repeat an earlier run of windows as a whole.

    Where `doc` is null, `at` holds a slot of a bit table, doubled. Even ones are those of
    runs to compare: the earliest of equal runs, where the anchor also has
    others. Odd ones are those of anchors with very many runs.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def sent() -> pa.RecordBatch:
            """Of runs that are equal within the task only the first travels; the others are known to repeat (run 0)."""
            anchor, run, doc, run_at = np.concatenate(waiting, 1)
            waiting.clear()
            order = np.lexsort((run_at, doc, run))
            first = np.concatenate([[True], run[order[1:]] != run[order[:-1]]]) if len(order) else np.zeros(0, bool)
            known = np.zeros(len(order), bool)
            known[order] = ~first
            # Equal rows of the table are one text and repeat nothing of each other.
            same = np.zeros(len(order), bool)
            pairs = order[1:][~first[1:]], order[:-1][~first[1:]]
            same[pairs[0]] = (doc[pairs[0]] == doc[pairs[1]]) & (run_at[pairs[0]] == run_at[pairs[1]])
            keep = ~same
            # What is known already travels under its own place, which spreads it evenly.
            key = np.where(known, mixed((run_at + doc).astype(np.uint64)).view(np.int64), anchor)
            # Zeros side by side in a row take no room in the shuffle.
            key, run = key >> 64 - ANCHOR_BITS << 64 - ANCHOR_BITS, run >> 64 - RUN_BITS << 64 - RUN_BITS
            return batch_of(anchor=key[keep], doc=doc[keep], run=np.where(known, 0, run)[keep], at=run_at[keep])

        for batch in batches:
            for part in runs(batch, run_bytes=BLOCK_BYTES):
                data, bounds = text_block(part.column("text"))
                text, start, end, at, anchor, sums = anchored_runs(data, bounds)
                place = packed_run(text_marks(data, bounds)[text], start - bounds[text], at - start, end - start + 1)
                run = run_hashes(sums, start, end, at, anchor)
                waiting.append(np.stack([anchor.view(np.int64), run, part.column("doc_id").to_numpy()[text], place]))
                if sum(x.shape[1] for x in waiting) > 1_000_000:
                    yield sent()
        if waiting:
            yield sent()

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor, run and place: a run after an equal one repeats it."""
        last = (None, None, None, None)
        # The latest run that differs from the one before it, and whether its slot has left already.
        held, sent = np.zeros((3, 0), np.int64), False
        for batch in batches:
            anchor, run, doc, at = (batch.column(c).to_numpy() for c in ("anchor", "run", "doc", "at"))
            known = run == 0
            prior = [np.concatenate([[x[0] if y is None else y], x[:-1]]) for x, y in zip((anchor, run, doc, at), last)]
            fresh = np.arange(len(run)) == (0 if last[0] is None else -1)
            equal = (prior[0] == anchor) & (prior[1] == run) & ~fresh
            repeats = known | equal & ~((prior[2] == doc) & (prior[3] == at))
            last = anchor[-1], run[-1], doc[-1], at[-1]
            yield batch_of(doc=doc[repeats], at=at[repeats])

            first = np.concatenate([held, np.stack([anchor, doc, at])[:, ~known & ~equal]], 1)
            marks = np.zeros(0, np.int64)
            if first.shape[1]:
                same = first[0, 1:] == first[0, :-1]
                differs = np.concatenate([[False], same]) | np.concatenate([same, [False]])
                fresh_slots = differs.copy()
                fresh_slots[0] &= not sent
                marks = run_slots(*first[1:, fresh_slots]) * 2
                held, sent = first[:, -1:], bool(differs[-1]) if first.shape[1] > 1 else sent
            # An anchor with many runs fills a good part of some batch.
            often, counts = np.unique(anchor[~known], return_counts=True)
            often = slots(often[counts >= TOGETHER // 2].view(np.uint64)) * 2 + 1
            marks = np.concatenate([marks, often])
            yield batch_of(doc=pa.nulls(len(marks), pa.int64()), at=marks)

    rows = docs.mapInArrow(asked, "anchor bigint, doc bigint, run bigint, at bigint")
    rows = rows.repartition("anchor").sortWithinPartitions("anchor", "run", "doc", "at")
    return stored(rows.mapInArrow(answered, "doc bigint, at bigint"))


def spans_of(doc: np.ndarray, at: np.ndarray, offsets: np.ndarray, repeat: np.ndarray) -> pa.RecordBatch:
    """The bytes that repeated windows cover, neighbouring windows as one span."""
    padded = np.pad(repeat, ((0, 0), (1, 1)))
    row, low = np.nonzero(padded[:, 1:] & ~padded[:, :-1])
    high = np.nonzero(padded[:, :-1] & ~padded[:, 1:])[1] - 1
    anchor = (at[row] >> 14 & (1 << 31) - 1) + offsets[row]
    return batch_of(doc=doc[row], mark=at[row] >> 45, start=anchor - high, end=anchor - low + LENGTH)


def compare_runs(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Spans of windows that repeat an earlier one although their runs differ.

    `marks` are the slots that `find_runs` gives. Runs of one anchor meet in one task,
    which sorts their bytes. Those of an anchor with very many runs are sent
    window by window instead, by hash, so that they spread over all tasks.
    """
    open_, often = (bit_table(marks.where(F.col("at") % 2 == kind).select(F.shiftright("at", 1).alias("slot"))) for kind in (0, 1))
    held = docs.sparkSession.sparkContext.broadcast((open_, often))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def sent() -> Iterator[pa.RecordBatch]:
            """Of equal runs within the task only the earliest goes on: the others are known to repeat it."""
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            if not table.num_rows:
                return
            run, doc, at = (table[c].to_numpy() for c in ("run", "doc", "at"))
            order = np.lexsort((at, doc, run))
            table = table.take(pa.array(np.sort(order[np.concatenate([[True], run[order[1:]] != run[order[:-1]]])])))
            many = marked(held.value[1], slots(table["anchor"].to_numpy().view(np.uint64)))
            few = table.filter(pa.array(~many))
            for x in few.to_batches():
                yield batch_of(key=x["anchor"], doc=x["doc"], at=x["at"], bytes=x["bytes"], known=pa.array(np.zeros(x.num_rows, bool)))
            yield windows(table.filter(pa.array(many)).combine_chunks())

        for batch in batches:
            for part in runs(batch, run_bytes=BLOCK_BYTES):
                data, bounds = text_block(part.column("text"))
                text, start, end, at, anchor, sums = anchored_runs(data, bounds)
                doc = part.column("doc_id").to_numpy()[text]
                place = packed_run(text_marks(data, bounds)[text], start - bounds[text], at - start, end - start + 1)
                some = marked(held.value[0], run_slots(doc, place))
                doc, place, start, end, at, anchor = (x[some] for x in (doc, place, start, end, at, anchor))
                raw = data.tobytes()
                texts = pa.array([raw[a : b + LENGTH] for a, b in zip(start, end)], pa.binary())
                waiting.append(batch_of(anchor=anchor.view(np.int64), run=run_hashes(sums, start, end, at, anchor), doc=doc, at=place, bytes=texts))
                if sum(x.num_rows for x in waiting) > 300_000:
                    yield from sent()
        if waiting:
            yield from sent()

    def windows(table: pa.Table) -> pa.RecordBatch:
        """A row for every window of some runs, by the hash of its bytes."""
        data, bounds = text_block(table["bytes"])
        at = table["at"].to_numpy()
        counts = (at & 127) + 1
        row = np.repeat(np.arange(len(at)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        codes = span_hashes(running_hash(data), bounds[row] + step, bounds[row] + step + LENGTH).view(np.int64)
        doc, place = table["doc"].to_numpy()[row], (at[row] >> 14) + step
        order = np.lexsort((place, doc, codes))
        known = np.zeros(len(order), bool)
        known[order[1:]] = codes[order[1:]] == codes[order[:-1]]
        return batch_of(key=np.where(known, mixed(place.astype(np.uint64)).view(np.int64), codes), doc=doc, at=place, bytes=pa.nulls(len(row), pa.binary()), known=known)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key and place; runs of whole anchors are compared some ten thousand at a time."""
        waiting: list[pa.RecordBatch] = []
        last = (None, None, None)

        def compared(table: pa.Table) -> pa.RecordBatch:
            anchor, doc, at = (table[c].to_numpy() for c in ("key", "doc", "at"))
            offsets = at >> 7 & 127
            order = np.lexsort(((at >> 14) + offsets, doc))
            step = np.concatenate([[True], (doc[order[1:]] != doc[order[:-1]]) | (at[order[1:]] != at[order[:-1]])])
            places = np.empty(len(at), np.int64)
            places[order] = np.cumsum(step)
            return spans_of(doc, at, offsets, repeated_windows(anchor, places, table["bytes"].to_pylist(), offsets, (at & 127) + 1))

        for batch in batches:
            single = batch.column("bytes").is_null()
            rows = batch.filter(single)
            if rows.num_rows:
                code, doc, place = (rows.column(c).to_numpy() for c in ("key", "doc", "at"))
                same = [np.concatenate([[x[0] == y], x[1:] == x[:-1]]) for x, y in zip((code, doc, place), last)]
                # Equal rows of the table repeat nothing of each other.
                again = rows.column("known").to_numpy(zero_copy_only=False) | same[0] & ~(same[1] & same[2])
                last = code[-1], doc[-1], place[-1]
                start = place[again] & (1 << 31) - 1
                yield batch_of(doc=doc[again], mark=place[again] >> 31, start=start, end=start + LENGTH)
            waiting.append(batch.filter(pc.invert(single)))
            if sum(x.num_rows for x in waiting) >= 10_000:
                table = pa.Table.from_batches(waiting)
                anchor = table["key"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield compared(table.slice(0, whole))
                    waiting = table.slice(whole).to_batches()
        if sum(x.num_rows for x in waiting):
            yield compared(pa.Table.from_batches(waiting))

    rows = docs.mapInArrow(contexts, "key bigint, doc bigint, at bigint, bytes binary, known boolean")
    rows = rows.repartition("key").sortWithinPartitions("key", "doc", "at")
    return rows.mapInArrow(answered, "doc bigint, mark bigint, start bigint, end bigint")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with `kept` (the text's UTF-8 bytes without repeats), `n_bytes`, `n_removed` and `n_spans`.

    A byte goes if some string of `LENGTH` bytes that covers it also starts
    earlier: in a document with a smaller `doc_id`, or further left in the same
    one. All is judged on the input, and nothing matches across documents.
    Columns of the new names are replaced, others pass through. A null text
    counts as empty. Different texts under one `doc_id` count as documents of
    their own; equal rows repeat nothing of each other. An empty table gives an empty one.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(number.alias("doc_id"), "text")
    found = find_runs(texts)
    start = F.shiftright("at", 14).bitwiseAND(F.lit((1 << 31) - 1))
    whole = found.where("doc is not null").select("doc", F.shiftright("at", 45).alias("mark"), start.alias("start"), (start + F.col("at").bitwiseAND(F.lit(127)) + LENGTH).alias("end"))
    spans = whole.union(compare_runs(texts, found.where("doc is null").select("at")))
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("mark", "start", "end")).alias("spans"))
    joined = docs.withColumn("__doc", number).join(spans, F.col("__doc") == F.col("doc"), "left").drop("__doc", "doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, run_bytes=BLOCK_BYTES):
                data, bounds = text_block(part.column("text"))
                marks, lists = text_marks(data, bounds), part.column("spans")
                sizes = lists.value_lengths().fill_null(0).to_numpy()
                flat = lists.flatten()
                mark, start, end = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
                row = np.repeat(np.arange(len(sizes)), sizes)
                own = mark == marks[row]
                cover = np.zeros(len(data) + 1, np.int64)
                np.add.at(cover, bounds[row[own]] + start[own], 1)
                np.add.at(cover, bounds[row[own]] + end[own], -1)
                gone = np.cumsum(cover[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                heads = bounds[:-1][bounds[:-1] < bounds[1:]]
                begins[heads] = gone[heads]
                total, number = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(begins)])
                size, removed = np.diff(bounds), np.diff(total[bounds])
                left = data[~gone].tobytes()
                edges = bounds - total[bounds]
                kept = pa.array([left[a:b] for a, b in zip(edges[:-1], edges[1:])], pa.binary())
                columns = [part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, kept, pa.array(size), pa.array(removed), pa.array(np.diff(number[bounds]))], names=[*names, "kept", "n_bytes", "n_removed", "n_spans"])

    names = docs.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(cut, f"{schema}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with repeats removed from `text`, and `n_chars`, where there is one, counted anew.

    A character of which a removed span held some bytes goes wholly. Documents of
    which nothing is left go; those that were empty before stay.
    """

    rows, names, place = without_repeats(docs).where("n_removed < n_bytes or n_bytes = 0"), docs.columns, docs.columns.index("text")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("text").is_valid().to_pylist()
            cut = [kept.decode("utf-8", "ignore") if valid else None for kept, valid in zip(batch.column("kept").to_pylist(), held)]
            yield batch.select(names).set_column(place, "text", pa.array(cut, pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    rows = rows.select(*[F.col(f"`{c}`") for c in names], "kept").mapInArrow(texts, schema)
    return rows.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in names else rows


def run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once text that repeats earlier text is removed."""
    rows = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
