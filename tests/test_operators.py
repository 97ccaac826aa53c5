"""Distributed operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fallwatch.operators.bandjoin import band_join
from fallwatch.operators.components import connected_components
from fallwatch.operators.ranking import rank_in_groups

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def events(spark):
    """Three keys, one of them hot, with ties, gaps and a null value column."""
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b"])
        ts = T0 + dt.timedelta(seconds=rng.choice([rng.randint(0, 40_000), 1000, 1000]))
        val = None if rng.random() < 0.3 else rng.randint(0, 9)
        rows.append((key, ts, i, val))
    return spark.createDataFrame(rows, "k string, ts timestamp, id long, v int")


def test_rank_in_groups_equals_row_number(spark):
    rng = random.Random(3)
    rows = [("big" if rng.random() < 0.9 else "small", float(rng.randint(0, 3)), f"m{i:05d}")
            for i in range(4000)]
    df = spark.createDataFrame(rows, "s string, score double, member string").repartition(7)
    w = Window.partitionBy("s").orderBy("score", "member")
    want = {(r.member, r.rank) for r in df.select("member", F.row_number().over(w).alias("rank")).collect()}
    got = rank_in_groups(df, ["s"], ["score", "member"])
    assert {(r.member, r.rank) for r in got.collect()} == want


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_band_join_equals_nested_loop(spark, how):
    rng = random.Random(11)
    left = [(rng.choice("xyz"), T0 + dt.timedelta(seconds=rng.randint(0, 3000)), i)
            for i in range(300)]
    right = [(rng.choice("xyz"), T0 + dt.timedelta(seconds=rng.randint(0, 3000)), j)
             for j in range(300)]
    ldf = spark.createDataFrame(left, "c string, t timestamp, li int")
    rdf = spark.createDataFrame(right, "c string, rt timestamp, rj int")
    got = band_join(ldf, rdf, ["c"], "t", "rt", 60, how=how)
    pairs = {(li, rj) for (c, t, li) in left for (c2, rt, rj) in right
             if c == c2 and abs((t - rt).total_seconds()) <= 60}
    if how == "inner":
        assert sorted((r.li, r.rj) for r in got.collect()) == sorted(pairs)
    else:
        matched = {li for li, _ in pairs}
        want = matched if how == "left_semi" else {li for (_, _, li) in left} - matched
        assert sorted(r.li for r in got.collect()) == sorted(want)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


@pytest.mark.parametrize("shape", ["random", "chain", "star"])
def test_connected_components_equal_union_find(spark, shape):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    if shape == "chain":
        order = nodes[:]
        rng.shuffle(order)
        edges = list(zip(order, order[1:80]))
    elif shape == "star":
        edges = [(nodes[50], n) for n in nodes[:100]]
    else:
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    e = spark.createDataFrame(edges, "src string, dst string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.component for r in connected_components(e, n).collect()}
    assert got == _union_find(nodes, edges)
