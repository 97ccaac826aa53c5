"""Documents whose word n-grams overlap: an exact Jaccard join, and its groups.

A document is the set of its distinct n-grams, as 64-bit hashes, whose order is cut into
fragments.  Two documents link when their Jaccard similarity reaches a threshold in
percent.  The job finds every link, but writes down only enough of them to connect each
group:

1. Documents with equal sets become one class.
2. Linked documents differ in a few n-grams at most.  Cut into more fragments than that, their
   sets are equal in one fragment at least.  A task gives each fragment's n-grams one hash, and
   classes that share a hash become candidates.  Passages that many documents quote don't
   bring them together, as each document's own n-grams fall into the same fragments.
   Below 90 percent, fragments would hold too few n-grams for that; there, classes become candidates that
   share one of their rarest n-grams.
3. Candidates that hang together form a group, cut into blocks of bounded size.
4. For each pair of blocks, overlaps are counted in one fragment after the other by
   matrix products and summed for each pair of documents.  The task returns a spanning forest of the links that it
   finds.

No step writes all pairs of a group, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.llm import tables
from fallwatch.llm.flat import characters, chunks, hash_words, lower_ascii, mix, word_spans
from fallwatch.operators.components import connected_components

BLOCK_NGRAMS = 1 << 18
BLOCK_DOCS = 2000  # a task compares every two documents of two blocks
FRAGMENT = 4096
SEEN_SETS = 1 << 18  # sets that a task remembers, to offer equal ones once


def ngram_sets(texts: Sequence[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct word n-grams, A to Z lower-cased.

    A text with fewer words has one n-gram, the whole sequence; one without words
    or null has none.
    """
    for held in chunks(texts):
        codes, bounds = characters(held)
        codes = lower_ascii(codes)
        starts, lengths, first = word_spans(codes, bounds)
        hashes = hash_words(codes, starts, lengths)
        grams = hashes[:max(0, len(hashes) - words + 1)]
        for k in range(1, words):
            grams = mix(grams + np.uint64(k)) + hashes[k:k + len(grams)]
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            elif b > a:
                short = hashes[a:a + 1]
                for k in range(1, b - a):
                    short = mix(short + np.uint64(k)) + hashes[a + k:a + k + 1]
                yield mix(short + np.uint64(b - a))
            else:
                yield hashes[:0]


class Fragments:
    """One hash for the n-grams that a set has in each fragment of their order.

    Two linked sets have a hash in common.  Sizes are cut into classes so that linked sets lie in
    one class or in neighbouring ones, and a set takes part in its own class and the next.  There,
    linked sets differ in ``differing`` n-grams at most.  So many fragments can differ, and more are
    filled; where a set fills fewer, it also offers the fragments of another order of the
    n-grams, until one fills enough.
    """

    def __init__(self, percent: int):
        self._percent = percent
        self._classes: list[tuple[int, int, np.ndarray]] = []

    def _class(self, i: int) -> tuple[int, int, np.ndarray]:
        """Largest size, n-grams that linked sets up to it differ in, and where fragments begin."""
        while len(self._classes) <= i:
            high = ((self._classes[-1][0] if self._classes else 0) + 1) * 100 // self._percent
            differing = 2 * high * (100 - self._percent) // (100 + self._percent)
            count = differing + differing // 8 + 3
            starts = (np.arange(count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
            self._classes.append((high, differing, starts))
        return self._classes[i]

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        own = 0
        while self._class(own)[0] < len(grams):
            own += 1
        out = []
        for i in (own, own + 1):
            _, differing, starts = self._class(i)
            ordered, order = grams, 0
            while True:
                first = np.searchsorted(ordered, starts)
                filled = np.flatnonzero(np.diff(first, append=len(ordered)))
                salt = np.uint64((order << 48) + (i << 32))
                sums = np.add.reduceat(mix(ordered + np.uint64(1)), first[filled])
                out.append(mix(sums + mix(filled.astype(np.uint64) + salt)))
                if len(filled) > differing:
                    break
                order += 1
                ordered = np.sort(mix(grams + np.uint64(order)))
        return np.concatenate(out)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Each document's set size and a 128-bit key of the set."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(len(s), *(int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (s, mix(s + np.uint64(1)))))
                   for s in ngram_sets(batch["text"], words)]
            frame = pd.DataFrame(out, columns=["n_shingles", "key_1", "key_2"])
            frame.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield frame

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        rows, "doc_id long, n_shingles int, key_1 long, key_2 long")


def _offered(docs: DataFrame, words: int, offers: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``node, n_shingles, offers`` of every set, by ``key_1``; a task offers equal sets once."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            out = []
            for s in ngram_sets(batch["text"], words):
                node = int(s.sum(dtype=np.uint64).astype(np.int64))
                if len(s) and node not in seen:
                    seen.add(node)
                    out.append((node, len(s), offers(s).view(np.int64)))
            if len(seen) > SEEN_SETS:
                seen.clear()
            yield pd.DataFrame(out, columns=["node", "n_shingles", "offers"])

    return docs.where("doc_id is not null").select("text").mapInPandas(rows, "node long, n_shingles int, offers array<long>")


def _same_fragments(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges between sets that are equal in a fragment."""
    offers = _offered(docs, words, Fragments(percent)).select("node", F.explode("offers").alias("fragment"))
    least = F.min("node").over(Window.partitionBy("fragment").orderBy("node"))
    return offers.withColumn("least", least).where("node > least").select(F.col("node").alias("src"), F.col("least").alias("dst"))


def _same_rare_ngrams(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges between sets that share one of their rarest n-grams.

    A set offers its first n-grams in hash order: as many as a partner may lack, and half as many
    again.  A partner has some of these, so a set can do without that many of the most frequent.
    """
    def first(s: np.ndarray) -> np.ndarray:
        lacking = (100 - percent) * len(s) // 100
        return s[:lacking + lacking // 2 + 1] >> np.uint64(16)

    sets = tables.stored(_offered(docs, words, first), "first-ngrams")
    smallest_partner = f"((n_shingles * {percent} + 99) div 100)"
    shared = F.expr(f"({100 - percent} * {smallest_partner} div 100) div 2 + 1").alias("shared")
    offers = sets.select("node", shared, F.explode("offers").alias("ngram"))
    repeated = (offers.groupBy("ngram").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
                .where("low < high").select("ngram", "n"))
    own = Window.partitionBy("node")
    rare = (offers.join(repeated, "ngram").withColumn("place", F.dense_rank().over(own.orderBy("n", "ngram")))
            .withColumn("repeats", F.max("place").over(own)).where("place <= repeats - shared + 1"))
    rare = tables.stored(rare.select("node", "ngram"), "rare-ngrams")
    least = rare.groupBy("ngram").agg(F.min("node").alias("dst"))
    return rare.join(least, "ngram").select(F.col("node").alias("src"), "dst").where("src > dst")


def _candidate_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component`` for sets, by ``key_1``, that may link with another."""
    edges = _same_fragments if percent >= 90 else _same_rare_ngrams
    return connected_components(edges(docs, words, percent).distinct())


def _overlaps(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> np.ndarray:
    """Number of shared n-grams of every set on the left with every one on the right.

    Counted fragment by fragment of the n-gram order and summed for each pair.
    """
    def cells(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        grams, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(grams, kind="stable")
        return grams[order], row[order]

    (a, row_a), (b, row_b) = cells(left), cells(right)
    common = np.intersect1d(a, b)
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, len(common), FRAGMENT):
        fragment = common[start:start + FRAGMENT]
        presence = []
        for grams, row, n in ((a, row_a, len(left)), (b, row_b, len(right))):
            cut = slice(np.searchsorted(grams, fragment[0]), np.searchsorted(grams, fragment[-1], side="right"))
            at = np.searchsorted(fragment, grams[cut])
            known = fragment[at] == grams[cut]
            held = np.zeros((n, len(fragment)), dtype=np.float32)
            held[row[cut][known], at[known]] = 1.0
            presence.append(held)
        total += presence[0] @ presence[1].T
    return total


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """One edge for each document to the smallest one it is connected to."""
    far = np.iinfo(np.int64).max
    low_left, low_right = left, right
    while True:
        new_left = np.minimum(low_left, np.where(linked, low_right, far).min(axis=1))
        new_right = np.minimum(low_right, np.where(linked, new_left[:, None], far).min(axis=0))
        if (new_left == low_left).all() and (new_right == low_right).all():
            break
        low_left, low_right = new_left, new_right
    edges = pd.DataFrame({"src": np.append(left, right), "dst": np.append(low_left, low_right)})
    return edges[edges.src != edges.dst]


def _block_counts(members: DataFrame) -> DataFrame:
    """``component, blocks``: enough blocks to bound the n-grams and the documents of each."""
    needed = F.greatest(F.sum("n_shingles") / BLOCK_NGRAMS, F.count(F.lit(1)) / BLOCK_DOCS)
    return members.groupBy("component").agg(F.ceil(needed).cast("int").alias("blocks"))


def _links(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``src, dst`` that connect the linked classes of every candidate group."""
    sizes = _block_counts(members)
    members = tables.stored(members.join(sizes, "component"), "candidate-groups")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["grams"] = [s.view(np.int64) for s in ngram_sets(batch.pop("text"), words)]
            yield batch

    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
    paired = (tables.likely_among(texts, members, "rep").join(members, "rep")
              .select("component", "rep", "blocks", "text")
              .mapInPandas(sets, "component long, rep long, blocks int, grams array<long>")
              .select("component", "rep", "grams", block.alias("block"), other.alias("other"))
              .select("component", "rep", "grams", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        sides = [group[group.block == group[side].iloc[0]] for side in ("low", "high")]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame({"src": [], "dst": []}, dtype="int64")
        grams = [[np.asarray(g, dtype=np.int64) for g in side.grams] for side in sides]
        shared = _overlaps(*grams)
        size = [np.array([len(g) for g in side]) for side in grams]
        union = size[0][:, None] + size[1][None, :] - shared.astype(np.int64)
        return _forest(100 * shared.astype(np.int64) >= percent * union, *(side.rep.to_numpy() for side in sides))

    return paired.groupBy("component", "low", "high").applyInPandas(linked, "src long, dst long")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest id that a document reaches by links, itself
    included.  Null, empty and blank texts link with nothing.  Ids should be unique
    and not null: a row without an id stands alone, with a null component.
    ``percent`` must be 80 or more: less alike sets differ in too many fragments.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    described = tables.stored(_described(docs, words), "ngram-sets")
    key = ["n_shingles", "key_1", "key_2"]
    filled = described.where("n_shingles > 0 and doc_id is not null")
    reps = tables.stored(filled.groupBy(*key).agg(F.min("doc_id").alias("rep")), "ngram-classes")
    groups = _candidate_groups(docs, words, percent).withColumnRenamed("node", "key_1")
    members = reps.join(groups, "key_1").select("component", "rep", "n_shingles")
    found = connected_components(_links(members, docs, words, percent)).withColumnRenamed("node", "rep")
    reps = reps.join(found, "rep", "left").select(*key, F.coalesce("component", "rep").alias("component"))
    return described.join(reps, key, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.least("component", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that are similar to one with a smaller id.

    One document of each group stays; rows without an id or words all stay.
    """
    copies = similar_groups(docs, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their distinct 3-word sequences."""
    return similar_groups(tables.documents(spark, data_dir), words=3, percent=90)
