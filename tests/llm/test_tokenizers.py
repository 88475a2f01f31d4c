"""Token ids and alignments against the tokenizer libraries and brute force."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ledgerflow.llm import piece_bpe, token_alignment

SCHEMA = "doc_id bigint, text string, ids string, decoded string"


def made_up_texts() -> list:
    """Invented texts: odd blanks, many scripts, marks of the vocabulary, long runs without blanks, nulls."""
    chance = random.Random(8)
    signs = "aeiou  stln\n\t.,'-_(){}<>0129éñüßжд日本語한글🙂é▁​\x00\r"
    texts = [None, "", " ", "   ", "a", " a", "▁", "▁a b", "<s>", "</s> <unk><0x0A>", "x" * 3000, "日本語" * 700, "a\u0000b", "the the  the", "'s 't　x"]
    texts += ["".join(chance.choice(signs) for _ in range(chance.randint(1, 60))) for _ in range(300)]
    return texts + [" ".join("".join(chance.choice("aeioustlnr") for _ in range(chance.randint(1, 9))) for _ in range(4000)), "a", "a"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_pieces_equal_the_library(spark, docs, texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = piece_bpe.read_pieces(path)
    rows = piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == want and bytes(row.decoded).decode() == library.decode(want)
    for chunks in piece_bpe.CHUNKS:
        coarse = vocabulary | {"chunks": chunks, "known": {}}
        assert all(piece_bpe.text_ids(t or "", coarse) == piece_bpe.text_ids(t or "", vocabulary) for t in texts)
    nothing = piece_bpe.encode_pieces(spark.createDataFrame([], SCHEMA), vocabulary)
    assert piece_bpe.decode_pieces(nothing, vocabulary).count() == 0


def expected_alignment(text, byte_level, pieces) -> tuple[int, int, str, Counter]:
    """Tokens of both sides, groups as text and links by comparing every token with every other."""
    spelled = []
    if text:
        decoder = {c: b for b, c in bytes_to_characters().items()}
        ids = byte_level.encode(" " + text, add_special_tokens=False).ids
        spelled.append([(i, bytes(decoder[c] for c in byte_level.id_to_token(i))) for i in ids])
        part = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        spelled.append([(i, part(i)) for i in pieces.encode(text)])
    if not text or any(b"".join(b for _, b in side) != (" " + text).encode() for side in spelled):
        return 0, 0, "", Counter()
    spans = []
    for side in spelled:
        at, found = 0, []
        for i, b in side:
            found.append((i, at, at := at + len(b)))
        spans.append(found)
    links = Counter((i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e)
    cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    inside = lambda side, low, high: ",".join(str(i) for i, s, e in side if low <= s and e <= high)
    groups = ";".join(f"{inside(spans[0], low, high)}|{inside(spans[1], low, high)}" for low, high in zip([0, *cuts], cuts))
    return len(spans[0]), len(spans[1]), groups, links


def bytes_to_characters() -> dict[int, str]:
    """Every byte's character in byte-level vocabularies."""
    kept = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    return {b: chr(b) for b in kept} | {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in kept)}


@pytest.mark.parametrize("frequent", [1 << 20, 40])
def test_alignment_equals_brute_force(spark, docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    few = docs.where("length(text) < 2500 or text is null")
    found = token_alignment.align_tokens(few, token_alignment.read_byte_vocabulary(f"{folder}/byte_bpe_50k.json"), piece_bpe.read_pieces(f"{folder}/piece_bpe_32k.model"))
    rows = spark.createDataFrame(found.withColumn("row", F.col("doc_id")).toArrow())
    want = {r.doc_id: expected_alignment(texts[r.doc_id], byte_level, pieces) for r in few.select("doc_id").collect()}
    total = Counter()
    for r in rows.collect():
        n_a, n_b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, Counter({(x.a, x.b): x.n for x in r.links})) == (n_a, n_b, groups, links)
        assert (r.n_groups, r.n_links) == (groups.count("|") if n_a else 0, sum(links.values()))
        total += links
    highest = {b: max(n for (_, y), n in total.items() if y == b) for _, b in total}
    weighed = {r.row: (r.n_best, r.count_sum) for r in token_alignment.weighed_links(rows).collect()}
    assert weighed == {i: (sum(n for p, n in x[3].items() if total[p] == highest[p[1]]), sum(n * total[p] for p, n in x[3].items())) for i, x in want.items() if x[3]}
    assert token_alignment.align_tokens(docs.limit(0), {b"a": 0}, piece_bpe.read_pieces(f"{folder}/piece_bpe_32k.model")).count() == 0
