"""Near-duplicate embeddings through a pruned neighbour graph.

Vectors with one label are dealt to shards by their nearest centres.  Each vector
lies in several shards, so shards overlap.  A tight group of vectors has one centre,
however large it is, so that all of it meets in one shard.  Every shard links its vectors to a few
neighbours each, chosen so that no neighbour is much closer to another one than to
the vector (robust pruning).  The neighbour lists of a vector from all of its shards
are united.  A search starts at a shard's medoid and at the vector itself, walks to
the closest vectors, and goes on from every vector in range until it meets no new
one.  Only vectors that the walk meets are compared with the query.  What it finds is
verified in double precision.

The links of some vectors are then checked against all others.  Where too many are missing, the
search runs again with each vector in more shards.

A shard that holds many vectors, such as a large group of near copies, is cut into
parts with a graph each, and its vectors search the graphs of all parts.

Equal vectors are one node with a count, and tasks return a count and one link per
vector, never all pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.llm import tables
from fallwatch.operators.components import connected_components

SHARD_SIZE = 1000      # vectors per centre
MAX_CENTRES = 1000     # per label; above that, shards have more parts
PART_SIZE = 1024       # vectors in one graph, about
OVERLAPS = (3, 12, 48)  # shards that hold a vector, and more of them if links are missing
LEAST_RECALL = 0.9
CANDIDATES = 48        # nearest vectors considered as neighbours
DEGREE = 16            # neighbours kept
SLACK = 1.2            # how much closer a neighbour must be to prune another
BEAM = 16              # vectors a walk expands before it looks at the range
AUDITED = 200          # vectors compared with all others to measure recall
ROUGH = 1e-5           # more than single precision is off
_BLOCK = 512


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.to_list(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def robust_prune(x: np.ndarray, candidates: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours for each of ``rows`` from its candidates, nearest first; -1 pads."""
    held = x[candidates]
    own = 1 - np.einsum("rd,rcd->rc", x[rows], held)
    between = 1 - held @ held.transpose(0, 2, 1)
    own[candidates == rows[:, None]] = np.inf
    out = np.full((len(rows), DEGREE), -1)
    line = np.arange(len(rows))
    for k in range(DEGREE):
        pick = own.argmin(axis=1)
        open_ = np.isfinite(own[line, pick])
        out[open_, k] = candidates[line, pick][open_]
        own[SLACK * between[line, pick] <= own] = np.inf
        own[line, pick] = np.inf
    return out


def build_graph(x: np.ndarray) -> np.ndarray:
    """Neighbours of each unit vector of a shard: pruned near ones and some far ones."""
    n, x = len(x), x.astype(np.float32)
    far = np.random.default_rng(0).integers(0, n, size=(n, 8))
    out = []
    for a in range(0, n, _BLOCK):
        rows = np.arange(a, min(a + _BLOCK, n))
        near = np.argpartition(-(x[rows] @ x.T), min(CANDIDATES, n - 1), axis=1)[:, :CANDIDATES]
        out.append(robust_prune(x, np.concatenate([near, far[rows]], axis=1), rows))
    return np.concatenate(out)


def cosines(left: np.ndarray, right: np.ndarray, wanted: np.ndarray) -> tuple[tuple, np.ndarray]:
    """Where ``wanted`` holds, and the products of these rows of ``left`` with those of ``right``."""
    at = np.nonzero(wanted)
    rows, columns = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    if 4 * len(at[0]) <= len(rows) * len(columns):
        return at, np.einsum("pd,pd->p", left[at[0]], right[at[1]])
    return at, (left[rows] @ right[columns].T)[wanted[np.ix_(rows, columns)]]


def range_search(x: np.ndarray, linked: np.ndarray, queries: np.ndarray, own: np.ndarray | None,
                 threshold: float) -> np.ndarray:
    """For each query vector, which rows of ``x`` with a cosine of ``threshold`` or more the walk meets.

    ``linked[i, j]`` is 1.0 where ``j`` is a neighbour of ``i``.  ``own`` gives the
    queries' rows if they are in ``x``; a walk starts there too, and leaves them out.
    Walks go by single precision, and what they find is verified in double precision.
    """
    line, neighbours = np.arange(len(queries)), linked > 0
    rough_queries, rough_x = queries.astype(np.float32), x.astype(np.float32)
    seen = np.zeros((len(queries), len(x)), dtype=bool)
    in_range = seen.copy()
    ahead = np.full(seen.shape, -np.inf, dtype=np.float32)  # vectors that a walk has met but not gone on from

    def meet(reached: np.ndarray) -> None:
        at, closeness = cosines(rough_queries, rough_x, reached & ~seen)
        ahead[at], seen[at], in_range[at] = closeness, True, closeness >= threshold - ROUGH

    start = np.zeros_like(seen)
    start[:, int((x @ x.mean(axis=0)).argmax())] = True
    if own is not None:
        start[line, own] = True
    meet(start)
    for _ in range(BEAM):
        best = ahead.argmax(axis=1)
        moves = ahead[line, best] > -np.inf
        ahead[line, best] = -np.inf
        meet(neighbours[best] & moves[:, None])
    while (step := ahead >= threshold - ROUGH).any():
        ahead[step] = -np.inf
        active = np.flatnonzero(step.any(axis=1))
        reached = np.zeros_like(seen)
        reached[active] = step[active].astype(np.float32) @ linked > 0
        meet(reached)
    if own is not None:
        in_range[line, own] = False
    at, exact = cosines(queries, x, in_range)
    in_range[at] = exact >= threshold
    return in_range


def _smallest_reached(ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest id that each vector reaches by the found pairs: queries, targets, and which of them link."""
    low = ids.copy()
    far = np.iinfo(np.int64).max
    while True:
        new = low.copy()
        for queries, targets, hit in found:
            new[queries] = np.minimum(new[queries], np.where(hit, new[targets], far).min(axis=1, initial=far))
            new[targets] = np.minimum(new[targets], np.where(hit, new[queries][:, None], far).min(axis=0, initial=far))
        if (new == low).all():
            return low
        low = new


def _linked(ids: np.ndarray, near: pd.Series) -> np.ndarray:
    """Neighbour lists as a symmetric matrix over ascending ``ids``; other ids are left out."""
    linked = np.zeros((len(ids), len(ids)), dtype=np.float32)
    for i, others in enumerate(near):
        at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
        linked[i, at[ids[at] == others]] = 1.0
    return np.maximum(linked, linked.T)


def _nodes(vectors: DataFrame) -> DataFrame:
    """One row for each distinct usable vector of a label: smallest id and number of copies."""
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    return (vectors.where(F.coalesce(usable, F.lit(False)))
            .withColumn("space", F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string")))
            .groupBy("space", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))


def spread_centres(x: np.ndarray, threshold: float) -> np.ndarray:
    """Rows of the unit vectors ``x`` to keep as centres: no two within twice the angle of ``threshold``.

    Those with the most others that near come first, so the middle of a dense group
    is kept and not its edge.
    """
    near = x @ x.T >= 2 * max(threshold, 0.0) ** 2 - 1
    kept, free = [], np.ones(len(x), dtype=bool)
    for i in np.argsort(-near.sum(axis=1), kind="stable"):
        if free[i]:
            kept.append(i)
            free &= ~near[i]
    return np.sort(kept)


def _dealt(nodes: DataFrame, threshold: float, overlap: int) -> DataFrame:
    """Nodes in the shards of their ``overlap`` nearest centres; ``home`` marks the nearest.

    Centres are vectors drawn by a hash of their ids, one for every ``SHARD_SIZE`` and
    at most ``MAX_CENTRES`` for each label, without those close to another centre.
    """
    def spread(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("centre", ignore_index=True)
        kept = spread_centres(_unit(group["embedding"]), threshold)
        return pd.DataFrame({"space": group["space"][:1], "centres": [list(group["embedding"][kept])]})

    order = Window.partitionBy("space").orderBy(F.xxhash64("node"), "node")
    sizes = nodes.groupBy("space").agg(F.count(F.lit(1)).alias("n"))
    centres = (nodes.select("space", "node", "embedding").withColumn("centre", F.row_number().over(order))
               .where(F.col("centre") <= MAX_CENTRES).join(sizes, "space")
               .where(F.col("centre") <= F.ceil(F.col("n") / SHARD_SIZE))
               .select("space", "centre", "embedding").groupBy("space")
               .applyInPandas(spread, "space string, centres array<array<float>>"))

    def deal(batches):
        for batch in batches:
            for _, group in batch.groupby("space"):
                centre = _unit(pd.Series(list(group["centres"].iloc[0])))
                near = np.argsort(-(_unit(group["embedding"]) @ centre.T), axis=1, kind="stable")[:, :overlap]
                rows = np.repeat(np.arange(len(group)), near.shape[1])
                out = group.drop(columns="centres").iloc[rows].copy()
                out["shard"] = near.ravel()
                out["home"] = np.tile(np.arange(near.shape[1]) == 0, len(group))
                yield out

    return nodes.join(centres, "space").mapInPandas(
        deal, "space string, embedding array<float>, node long, copies long, shard int, home boolean")


def _audit(nodes: DataFrame, found: DataFrame, threshold: float) -> float:
    """Share of the true links of ``AUDITED`` vectors, drawn by hash, that were found."""
    drawn = nodes.orderBy(F.xxhash64("node"), "node").limit(AUDITED).collect()
    queries = [(r.space, r.node, np.array(r.embedding, dtype=float) / np.linalg.norm(r.embedding)) for r in drawn]

    def count(batches):
        for batch in batches:
            for space, group in batch.groupby("space"):
                x = _unit(group["embedding"])
                for where, node, q in queries:
                    if where == space:
                        near = (x @ q >= threshold) & (group["node"].to_numpy() != node)
                        yield pd.DataFrame({"node": [node], "true": [int(group["copies"].to_numpy()[near].sum())]})

    true = nodes.mapInPandas(count, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    others = F.coalesce("others", F.lit(0))
    total = true.join(found, "node", "left").agg(F.sum("true"), F.sum(F.least("true", others))).first()
    return total[1] / total[0] if total[0] else 1.0


def _links(nodes: DataFrame, threshold: float, overlap: int) -> DataFrame:
    """``node, others, reached``: how many vectors a node links with, and the smallest node it reaches.

    A node has a row for each pair of parts that it has links in.
    """
    shard = ["space", "shard"]
    shards = tables.stored(_dealt(nodes, threshold, overlap), "vector-shards")
    parts = shards.groupBy(*shard).agg(F.ceil(F.count(F.lit(1)) / PART_SIZE).cast("int").alias("parts"))
    shards = shards.join(F.broadcast(parts), shard).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))

    def neighbours(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["node"].to_numpy()
        return pd.DataFrame({"node": ids, "near": [ids[g[g >= 0]] for g in build_graph(_unit(group["embedding"]))]})

    graph = (shards.groupBy(*shard, "part").applyInPandas(neighbours, "node long, near array<long>")
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        ids, x, copies = group["node"].to_numpy(), _unit(group["embedding"]), group["copies"].to_numpy()
        ends, home, part = (group["low"][0], group["high"][0]), group["home"].to_numpy(), group["part"].to_numpy()
        others, found = np.zeros(len(ids), dtype=np.int64), []
        for a, b in {ends, ends[::-1]}:
            queries, targets = np.flatnonzero(home & (part == a)), np.flatnonzero(part == b)
            if not len(queries) or not len(targets):
                continue
            linked = _linked(ids[targets], group["near"][targets])
            own = np.searchsorted(targets, queries) if a == b else None
            hit = np.concatenate([
                range_search(x[targets], linked, x[queries[i:i + _BLOCK]], None if own is None else own[i:i + _BLOCK], threshold)
                for i in range(0, len(queries), _BLOCK)])
            others[queries] += hit @ copies[targets]
            found.append((queries, targets, hit))
        out = pd.DataFrame({"node": ids, "others": others, "reached": _smallest_reached(ids, found)})
        return out[(out["others"] > 0) | (out["node"] != out["reached"])]

    # every two parts of a shard meet once
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = (shards.join(graph, "node").select("*", other)
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    return tables.stored(pairs.groupBy(*shard, "low", "high").applyInPandas(
        search, "node long, others long, reached long"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept, recall`` for ``vec_id, embedding, label``.

    Vectors link when their labels are equal and their cosine reaches ``threshold``.
    Null labels, and vectors that are null, empty, zero or not finite in a component,
    link with nothing; neither do vectors of different lengths.  ``component_id`` is
    the smallest id reached by links and ``kept`` marks that vector.  ``recall`` is
    measured against a full comparison for a fixed number of vectors; below ``LEAST_RECALL``, the
    search is repeated in more shards.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), "label")
    nodes = tables.stored(_nodes(vectors), "vector-nodes")
    for overlap in OVERLAPS:
        found = _links(nodes, threshold, overlap)
        counts = found.groupBy("node").agg(F.sum("others").alias("others"))
        recall = _audit(nodes, counts, threshold)
        if recall >= LEAST_RECALL:
            break
    groups = connected_components(found.where("node != reached").select(F.col("node").alias("src"), F.col("reached").alias("dst")))
    joined = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "space", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    space = F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string"))
    return (vectors.withColumn("space", space).join(joined, ["space", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"), F.lit(recall).alias("recall"))
            .select("vec_id", "n_links", "component_id",
                    F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"), "recall"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.98."""
    return near_duplicate_vectors(tables.embeddings(spark, data_dir), threshold=0.98)
