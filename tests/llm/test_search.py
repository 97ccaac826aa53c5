"""Lexical search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from fallwatch.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_scoring_all(docs, items, places):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(sorted(scores)[:places], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [search.BLOCK_TERMS, 20])
def test_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    rnd = random.Random(12)
    words = ["É", "é", "The", "the", "a_b", "x-1", "日本", "\x7f"] + [f"w{int(rnd.paretovariate(0.5))}" for _ in range(300)]
    docs = [(i, " ".join(rnd.choices(words, k=int(rnd.paretovariate(0.4)) % 900))) for i in range(700)]
    docs += [(800 + i, docs[5][1]) for i in range(15)] + [(900, None), (901, ""), (902, "?!"), (None, "w1 w2"), (7, docs[7][1])]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randrange(12)))) for i in range(12)] + [(20, None), (21, "unheard"), (22, docs[5][1]), (None, "W3")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    found = sorted((tuple(r) for r in search.top_documents(table, asked, 10).collect()), key=str)
    assert found == best_by_scoring_all(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert [tuple(r)[:3] for r in search.top_documents(docs, items).collect()] == [(1, 1, 1)]
    assert search.top_documents(docs.limit(0), items).count() == search.top_documents(docs, items.limit(0)).count() == 0
