"""Connected components and keyed merges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from costlake.operators import graph
from costlake.operators.graph import connected_components
from costlake.operators.merge import insert_if_absent, upsert


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # A long chain, the slowest case for label propagation.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    nodes += [f"c{i:03d}" for i in range(41)]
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
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == want


@pytest.mark.parametrize("edges", [1 << 20, 100])
def test_a_long_chain_is_one_component(spark, monkeypatch, edges):
    monkeypatch.setattr(graph, "EDGES", edges)
    chain = spark.createDataFrame([(i, i + 1) for i in range(3000)], "src bigint, dst bigint")
    steps, checkpoint = [], type(chain).checkpoint
    monkeypatch.setattr(type(chain), "checkpoint", lambda df, eager=True: steps.append(1) or checkpoint(df, eager))
    got = connected_components(spark.range(3002).select(F.col("id").alias("node")), chain)
    assert got.groupBy("component").count().orderBy("component").collect() == [(0, 3001), (3001, 1)]
    if edges > 3000:  # settled before the first round, so the driver plans few steps
        assert len(steps) <= 5


def test_insert_if_absent_replay_adds_nothing(spark):
    store = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, k string, v string")
    batch = spark.createDataFrame([("a", "new", 1), ("c", "z", 2), ("c", "later", 3), (None, "loose", 4)],
                                  "k string, v string, _ord int")
    applies = F.col("k").isNotNull()
    once, new = insert_if_absent(store, batch, ["k"], applies)
    rows = {(r.k, r.v) for r in once.collect()}
    assert rows == {("a", "x"), ("b", "y"), ("c", "z"), (None, "loose")}
    assert once.select("id").distinct().count() == 4
    twice, _ = insert_if_absent(once, batch.where(F.col("k").isNotNull()), ["k"], applies)
    assert twice.count() == once.count()


def test_upsert_last_row_wins_and_keeps_ids(spark):
    store = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id bigint, k string, v string")
    batch = spark.createDataFrame([("a", "first", 1), ("a", "second", 2), ("c", "z", 1)],
                                  "k string, v string, _ord int")
    out = upsert(store, batch, ["k"], {"v": F.col("b.v")}, {"k": F.col("b.k"), "v": F.col("b.v")})
    got = {r.k: (r.id, r.v) for r in out.collect()}
    assert got["a"] == (1, "second") and got["b"] == (2, "y") and got["c"][1] == "z"
    assert got["c"][0] > 2
