"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import ranked_search

TERMS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text) -> list[str]:
    return re.findall(TERMS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list, items: list, k: int) -> dict:
    counts = {i: Counter(terms(t)) for i, t in docs}
    n, total = sum(map(bool, counts.values())), sum(sum(c.values()) for c in counts.values())
    out = {}
    for item, text in items:
        scores = []
        for i, own in counts.items():
            m, score = 100 - 90 + (90 * sum(own.values()) * n) // max(total, 1), 0
            for t in set(terms(text)) & set(own):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in counts.values()) + 1)))
                score += w * ((1000000000 * own[t]) // (1000 * own[t] + 8 * m))
            scores += [(-score, i)] * (score > 0)
        out[item] = [(i, -s) for s, i in sorted(scores)[:k]]
    return {item: found for item, found in out.items() if found}


@pytest.mark.parametrize("settings", [{}, {"SEGMENT_BYTES": 4000, "BLOCK": 3}, {"QUERY_BYTES": 300, "BLOCK": 5}])
def test_search_equals_brute_force(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(ranked_search, name, value)
    chance = random.Random(6)
    # Invented words of very different frequency, some equal but for case.
    words = ["the", "The", "señor", "42", "日本語", *("w%d" % i for i in range(120))]
    text = lambda n: chance.choice(" -_'").join(words[min(int(chance.expovariate(0.06)), 124)] for _ in range(n))
    docs = [(i, text(chance.randint(1, 80))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "?! -"), (903, "w5 " * 4000), *((1000 + i, docs[7][1]) for i in range(25))]
    items = [(i, text(chance.randint(1, 25))) for i in range(20)] + [(50, None), (51, ""), (52, "unheard"), (53, docs[7][1])]
    frames = [spark.createDataFrame(rows, f"{name} bigint, text string, score string, rank string").repartition(4) for name, rows in
              (("doc_id", [(*x, "clash", "clash") for x in docs]), ("item_id", [(*x, "clash", "clash") for x in items]))]
    found = {}
    for row in ranked_search.search_documents(*frames).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row.rank == len(found[row.item_id])
    assert found == expected(docs, items, 10)
    assert ranked_search.search_documents(frames[0].limit(0), frames[1]).count() == 0
    assert ranked_search.search_documents(frames[0], frames[1].limit(0)).count() == 0
    twice = ranked_search.search_documents(frames[0].union(frames[0]), frames[1].where("item_id = 53").union(frames[1].where("item_id = 53")), 3)
    assert twice.count() == 6
