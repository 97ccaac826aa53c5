"""Exact lexical search: the best documents for each of many queries.

A term counts more the rarer it is, and a document's share of it grows with its
occurrences and falls with the document's length.  All arithmetic but one logarithm
is in whole numbers, so scores are equal on every machine.

Each document folds the shares of all its terms into a sketch: a term's hash names a
cell, and the cell keeps the largest share.  Looking a query's terms up there and
weighing them gives a bound that no exact score exceeds.  Documents are scored exactly in
the order of their bounds, until the bounds fall below the last place a query has to
give.  Every task keeps only the best so far, however many documents it reads.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.llm import tables
from fallwatch.llm.flat import characters, chunks, hash_words, lower_ascii, mix, word_spans

CELLS = 4096
CHUNK_TEXTS = 512  # sketches held at once
BLOCK_TERMS = 1 << 14  # query terms sent to the tasks at once
STEP = 4  # documents scored exactly per query before looking at the bounds again
NO_ID = -(1 << 63)


def text_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in a row, and the index of each text's first one.

    A term is a longest run of ASCII letters, digits and characters outside ASCII, with
    A to Z in lower case.
    """
    codes, bounds = characters(texts)
    codes = lower_ascii(codes)
    digit, letter = (codes >= 48) & (codes <= 57), (codes >= 97) & (codes <= 122)
    starts, lengths, first = word_spans(codes, bounds, ~(digit | letter | (codes >= 128)))
    return hash_words(codes, starts, lengths), first


@dataclass
class Postings:
    """The distinct terms of a chunk of documents with their counts, sorted for lookups."""

    sizes: np.ndarray  # terms of each document, with repeats
    keys: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Postings:
        terms, first = text_terms(texts)
        rows = np.repeat(np.arange(len(texts)), np.diff(first))
        keys, sample, counts = np.unique(cls.key(rows, terms), return_index=True, return_counts=True)
        return cls(np.diff(first), keys, rows[sample], terms[sample], counts)

    @staticmethod
    def key(rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return mix(terms + mix(rows.astype(np.uint64) + np.uint64(1)))

    def count(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Occurrences of each term in the document beside it."""
        keys = self.key(rows, terms)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


@dataclass
class Queries:
    """The distinct terms of several queries in a row; ``first`` has one more entry than queries."""

    terms: np.ndarray
    first: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, texts: Sequence[str]) -> Queries:
        terms, first = text_terms(texts)
        own = [np.unique(terms[a:b]) for a, b in zip(first[:-1], first[1:])]
        return cls(np.concatenate(own), np.cumsum([0, *map(len, own)]))


@dataclass
class Best:
    """The best documents of each query so far."""

    queries: int
    places: int

    def __post_init__(self) -> None:
        self.query, self.doc, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.needed = np.ones(self.queries, dtype=np.int64)  # a lower score can't get a place

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        found = score > 0
        query, doc, score = (np.append(a, b[found]) for a, b in zip((self.query, self.doc, self.score), (query, doc, score)))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.places
        last = place == self.places - 1
        self.needed[query[last]] = score[last]
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]


def _shares(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 8 * lengths)


def _search(texts: Sequence[str], ids: np.ndarray, queries: Queries, documents: int, total: int, best: Best) -> None:
    """Enters those of a chunk of documents into ``best`` that get a place there."""
    found = Postings.of(texts)
    if not len(found.keys):
        return
    lengths = 10 + 90 * found.sizes * documents // total
    cell = (found.terms % np.uint64(CELLS)).astype(np.int64)
    sketches = np.zeros((len(texts), CELLS), dtype=np.int64)
    np.maximum.at(sketches, (found.rows, cell), _shares(found.counts, lengths[found.rows]))
    asked = np.flatnonzero(np.diff(queries.first))
    lookups = sketches[:, (queries.terms % np.uint64(CELLS)).astype(np.int64)] * queries.weights
    bounds = np.add.reduceat(lookups, queries.first[asked], axis=1).T
    # the pairs that may get a place, each query's by falling bound
    row, doc = np.nonzero(bounds >= best.needed[asked][:, None])
    order = np.lexsort((-bounds[row, doc], row))
    row, doc = row[order], doc[order]
    query, bound = asked[row], bounds[row, doc]
    turn = (np.arange(len(row)) - np.searchsorted(row, row)) // STEP
    while len(query):
        now = turn == turn.min()
        q, d = query[now], doc[now]
        sizes = queries.first[q + 1] - queries.first[q]
        begins = np.cumsum(sizes) - sizes
        term = np.arange(sizes.sum()) + np.repeat(queries.first[q] - begins, sizes)
        d_term = np.repeat(d, sizes)
        parts = queries.weights[term] * _shares(found.count(d_term, queries.terms[term]), lengths[d_term])
        best.add(q, ids[d], np.add.reduceat(parts, begins))
        left = ~now & (bound >= best.needed[query])
        query, doc, bound, turn = query[left], doc[left], bound[left], turn[left]


def _weigh(docs: DataFrame, queries: Queries) -> tuple[int, int]:
    """Sets the weights of the queries' terms; returns how many documents have terms, and all their terms."""
    distinct = np.unique(queries.terms)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, documents, total = np.zeros(len(distinct), dtype=np.int64), 0, 0
        for batch in batches:
            for texts in chunks(batch["text"]):
                found = Postings.of(texts)
                documents, total = documents + int((found.sizes > 0).sum()), total + int(found.sizes.sum())
                at = np.minimum(np.searchsorted(distinct, found.terms), len(distinct) - 1)
                held += np.bincount(at[distinct[at] == found.terms], minlength=len(distinct))
        yield pd.DataFrame({"term": np.arange(-2, len(distinct)), "n": np.concatenate([[documents, total], held])})

    sums = docs.select("text").mapInPandas(counted, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = sums.toPandas().set_index("term")["n"].reindex(range(-2, len(distinct)), fill_value=0).tolist()
    documents, total, *held = counts
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held], dtype=np.int64)
    queries.weights = weights[np.searchsorted(distinct, queries.terms)]
    return documents, total


def _blocks(items: DataFrame) -> Iterator[tuple[list[int | None], Queries]]:
    """Ids and terms of the items, as many at once as stay below ``BLOCK_TERMS``."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        terms = len(Queries.of([text or ""]).terms)
        if ids and size + terms > BLOCK_TERMS:
            yield ids, Queries.of(texts)
            ids, texts, size = [], [], 0
        if terms:
            ids, texts, size = [*ids, item_id], [*texts, text], size + terms
    if ids:
        yield ids, Queries.of(texts)


def top_documents(docs: DataFrame, items: DataFrame, places: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the best ``doc_id, text`` rows for each ``item_id, text``.

    Only scores above 0 count; equal scores go by ascending ``doc_id``, null first.  Null texts
    have no terms, repeated rows all take part, and items that share an id are ranked apart.
    Items are searched in blocks, each of which reads the documents twice.
    """
    empty = items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")

    def ranked(item_ids: list[int | None], queries: Queries) -> DataFrame:
        documents, total = _weigh(docs, queries)

        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = Best(len(item_ids), places)
            for batch in batches:
                ids, at = batch["doc_id"].to_numpy(), 0
                for texts in chunks(batch["text"], max_texts=CHUNK_TEXTS):
                    _search(texts, ids[at:at + len(texts)], queries, documents, total, best)
                    at += len(texts)
            yield pd.DataFrame({"query": best.query, "item_id": pd.array(item_ids, dtype="Int64")[best.query],
                                "doc_id": best.doc, "score": best.score})

        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        return (rows.mapInPandas(found, "query int, item_id long, doc_id long, score long")
                .withColumn("rank", place).where(F.col("rank") <= places)
                .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))

    return reduce(DataFrame.unionByName, (ranked(*block) for block in _blocks(items)), empty)


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return top_documents(tables.documents(spark, data_dir), tables.benchmark(spark, data_dir))
