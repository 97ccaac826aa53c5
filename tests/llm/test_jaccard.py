import random
import re

import pytest
from pyspark.sql import functions as F

from fallwatch.llm import jaccard

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, words, percent):
    sets = {}
    for doc, text in rows:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    low = {doc: doc for doc in sets}

    def root(x):
        while low[x] != x:
            x = low[x]
        return x

    for a, s in sets.items():
        for b, t in sets.items():
            if a < b and s and t and 100 * len(s & t) >= percent * len(s | t):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: unrelated ones, copies with a few changed words, a shared passage."""
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rnd.choices(words, k=25))
    texts = [None, "", " \t\n", "one", "one", "One two", "one TWO", "one two three", "Ünder ünder", "ünder ünder"]
    for n in (8, 20, 60, 200):
        for _ in range(12):
            base = rnd.choices(words, k=n)
            texts.append(" ".join(base))
            texts.append(passage + " " + " ".join(base))
            for changes in (0, 1, 1, 2, 3, 6):
                copy = list(base)
                for _ in range(changes):
                    copy[rnd.randrange(n)] = rnd.choice(words)
                texts.append("  ".join(copy))
    hot = rnd.choices(words, k=100)
    for _ in range(120):
        copy = list(hot)
        for _ in range(rnd.randrange(5)):
            copy[rnd.randrange(100)] = rnd.choice(words)
        texts.append(" ".join(copy))
    rnd.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, rows, words, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_NGRAMS", 3000)  # several blocks in a group
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("x")).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_one_of_each_group_stays_and_rows_without_ids_do(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(None, text), (2, text), (2, text), (7, text), (9, None), (8, "")],
                                 "doc_id long, text string").withColumn("component", F.lit("x"))
    kept = jaccard.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 2, 8, 9, None]


def test_no_rows(spark):
    assert jaccard.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blocks_are_bounded_by_documents_and_ngrams(spark):
    members = spark.range(13_800).select(F.lit(1).alias("component"), F.lit(19).alias("n_shingles")).union(
        spark.range(10).select(F.lit(2), F.lit(100_000)))
    assert {r.component: r.blocks for r in jaccard._block_counts(members).collect()} == {1: 7, 2: 4}
