"""Corpus operators on small made-up texts, against brute force."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from ledgerflow.llm import byte_bpe, language, page_text, quality, repeats, source_mix

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, score string"
SEPARATED = r"[^\x20\x09-\x0D]+"


def made_up_texts() -> list:
    """Invented texts: near and exact copies, shared passages, nulls, blanks, one long text and repeated words."""
    chance = random.Random(4)
    word = lambda: "".join(chance.choice("aeiourstlné") for _ in range(chance.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(90), text(40)
    near = base.split()
    near[50] = "other"
    texts = [base, base.upper(), " ".join(near), base, None, "", " \t\n", "one", "one two", "One two", passage + " " + text(60)]
    texts += [text(50) + "\n" + passage + "\n" + text(20) for _ in range(6)] + [text(3000), "ab " * 300, "x" * 700, "日本語のテキスト " * 20, "12 34 !?"]
    chain = text(120).split()
    for step in range(25):
        chain[step * 4 % 120] = word()
        texts.append(" ".join(chain))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xy"[i % 2], None if i % 7 == 3 else f"s{i % 4}", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text) -> list[str]:
    return re.findall(SEPARATED, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_components(texts: list) -> dict:
    sets = []
    for text in texts:
        words = lowered(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("together", [1000, 2])
def test_repeats_equal_brute_force(docs, texts, nothing, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(window)
        want[i] = (sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    rows = repeats.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in rows} == want
    assert rows[0]["size"] == "clash"
    assert repeats.without_repeats(nothing).count() == 0


def test_equal_rows_repeat_nothing_of_each_other(docs, texts):
    long = docs.where("doc_id = 17")
    assert {r.n_removed for r in repeats.without_repeats(long.union(long)).collect()} == {0}


def test_blind_tries_order_like_sorting():
    chance = random.Random(1)
    strings = [bytes(chance.choice(b"ab") for _ in range(12)) for _ in range(300)]
    order = repeats.blind_trie_order(strings)
    assert [strings[i] for i in order] == sorted(strings) and sorted(order) == list(range(300))


def test_byte_bpe_equals_the_tokenizer_library(docs, texts, nothing):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    assert len(rows) == len(texts) and byte_bpe.encode_documents(nothing, ranks).count() == 0


def test_source_mix_meets_targets_and_limits(spark, docs, nothing):
    rows = source_mix.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row["size"]
        assert row.taken == row.copies * row["size"] and row.copies <= 3
    total = sum(sizes.values())
    assert math.isclose(sum({r.source: r.target for r in rows}.values()), total)
    assert all(r.source_size == sizes[r.source] and r.target <= 3 * r.source_size + 1e-6 for r in rows)
    assert total - max(r["size"] for r in rows) <= sum(r.taken for r in rows) <= total
    assert sorted(rows, key=str) == sorted(source_mix.mix_sources(docs.repartition(5)).select("doc_id", "source", "mix.*").collect(), key=str)
    assert source_mix.mix_sources(nothing).count() == 0 and source_mix.mixed_documents(docs).columns == docs.columns


def test_languages_of_code_switched_and_letterless_texts(spark):
    chance = random.Random(2)
    kinds = {"aa": ["thing", "that", "with", "other", "worth"], "bb": ["keit", "schön", "zug", "pfad", "auf"]}
    text = lambda k, n: " ".join(chance.choice(kinds[k]) for _ in range(n))
    known = spark.createDataFrame([(i, text(k, 40), k) for i, k in enumerate(["aa", "bb"] * 20)], "doc_id bigint, text string, lang string")
    model = language.train_language(known)
    asked = [text("aa", 90), text("bb", 3), text("aa", 70) + " " + text("bb", 20), None, "", "12 !? —", text("bb", 5000)]
    rows = language.identify_languages(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["aa", "bb", "aa", "und", "und", "und", "bb"]
    assert 0.6 < rows[2].score < 0.9 and rows[3].score == 0


def test_linked_chains_give_the_same_as_one_long_chain(monkeypatch):
    chance = np.random.default_rng(3)
    scores, moves, first = chance.normal(size=(150, 3)), chance.normal(size=(3, 3)), np.array([0, 1, 1, 90, 150])
    cut, _ = language.forward_backward(scores, first, moves)
    monkeypatch.setattr(language, "CHAIN", 200)
    whole, _ = language.forward_backward(scores, first, moves)
    assert np.allclose(cut, whole) and np.allclose(cut.sum(1), 1)


def test_quality_is_learned_from_labels(spark, nothing):
    chance = random.Random(5)
    text = lambda good: " ".join(chance.choice(["river", "stone", "light", "tree"]) + ("" if good else "###") for _ in range(30))
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(120)] + [(200, None), (201, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(200, None)], "doc_id bigint, quality int")
    rows = quality.score_documents(docs, quality.train_quality(docs, labels)).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in rows if r.doc_id < 120)
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_is_learned_from_long_texts(spark):
    text = lambda good, i: f"{i} " + ("river stone light tree " if good else "river### stone### light### tree### ") * 2500
    docs = spark.createDataFrame([(i, text(i % 2, i)) for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id bigint, quality int")
    rows = quality.score_documents(docs, quality.train_quality(docs, labels)).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in rows)


def test_page_text_keeps_the_article_alone(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="ad">Buy now</div><article><h1>A &amp; B</h1><p>First <b>bo</b>ld.<br>Next&nbsp;line<p>Last.</article>
    <section id="comments"><p>I disagree with all of this, and at some length too.</p></section><footer>&copy; us</footer>"""
    assert page_text.main_text(page) == "A & B First bold. Next line Last."
    plain = "<div><a href=x>One</a></div><div><a href=y>Two</a></div><br><div></div><div></div><div>" + "Some long text. " * 9 + "</div><div>More.</div>"
    assert page_text.main_text(plain) == ("Some long text. " * 9).strip() + " More."
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "w", "", "x")], "page_id bigint, url string, html string, text string")
    assert [r.text for r in page_text.extract_pages(pages).orderBy("page_id").collect()][1:] == ["", ""]


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "nav-fixed", "elementor-widget", "sidebar"])
def test_page_text_survives_the_names_of_what_holds_it(name):
    side = '<div class="sidebar"><p>Other things to read.</p></div><div class="site-footer">All rights reserved.</div>'
    for tag in ("article", "div"):
        page = f'<body><div class="{name}"><{tag}><p>{"Some long text. " * 9}</p></{tag}></div>{side}</body>'
        assert page_text.main_text(page) == ("Some long text. " * 9).strip()
    assert page_text.main_text(f'<form id="all"><div class="{name}"><main>Short.</main></div>{side}</form>') == "Short."


def test_page_text_without_marks_keeps_all_between_surge_and_dive():
    long, last = ("Some long text. " * 50).strip(), ("The closing words. " * 6).strip()
    advert = '<div class="ad"><p>Buy</p><p>now</p></div>'
    page = f"""<div><a href=x>One</a> | <a href=y>Two</a></div><div><h1>Title</h1></div><div></div><div><div></div></div>
    <div><p>{long}</p></div>{advert}<div><p>Short one.</p></div><div></div>{advert}<div><p>{last}</p></div><div><a href=z>Next</a></div>"""
    assert page_text.main_text(page) == f"Title {long} Short one. {last}"


ARTICLE = ("Some long text. " * 20).strip()


@pytest.mark.parametrize("icon", ['<svg class="i"/>', '<iframe src="x" />', "<svg><text>No</text></svg>", "<title-bar></title-bar>", "<style-guide>", "<canvas/>"])
def test_page_text_goes_on_after_icons_and_custom_elements(icon):
    for tag in ("article", "div"):
        assert page_text.main_text(f"<body><header>{icon}</header><{tag}><p>{ARTICLE}</p>{icon}<p>{ARTICLE}</p></{tag}></body>") == f"{ARTICLE} {ARTICLE}"


@pytest.mark.parametrize("name", ["cookie-banner", "cookie-notice", "ad-container", "ad-slot", "comments-section", "comment-respond",
                                  "related-posts", "newsletter-signup", "social-share", "sidebar-right"])
def test_page_text_leaves_out_blocks_beside_the_article(name):
    block = f'<div class="{name}"><p>Words that are not of the article, at some length.</p><a href=x>More</a></div>'
    for tag in ("article", "div"):
        assert page_text.main_text(f"<body>{block}<{tag}><p>{ARTICLE}</p>{block}<p>{ARTICLE}</p></{tag}>{block}</body>") == f"{ARTICLE} {ARTICLE}"


def test_page_text_keeps_whole_articles():
    chapter = f'<section id="related-work"><p>{ARTICLE * 2}</p></section>'
    for tag in ("article", "div"):
        page = f"<body><{tag}><p>{ARTICLE}</p><p><a href=x>All of it a link</a></p><p>***</p>{chapter}<p>{ARTICLE}</p></{tag}></body>"
        assert page_text.main_text(page) == f"{ARTICLE} All of it a link *** {ARTICLE * 2} {ARTICLE}"


def test_pages_may_repeat_or_be_missing(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{ARTICLE}</p>")] * 2, "page_id bigint, url string, html string")
    assert [tuple(r) for r in page_text.extract_pages(pages).collect()] == [(1, "u", ARTICLE)] * 2
    assert page_text.extract_pages(pages.limit(0)).collect() == []
