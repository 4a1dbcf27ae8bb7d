"""Connected components against union-find on chains and random graphs."""

from __future__ import annotations

import random

import pytest

from logloom.operators.graph import connected_components, large_star


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(ns) for ns in comp.values() for n in ns}


def test_edges_of_a_hub_are_split(spark, capsys):
    """A node with most of the edges is spread over several tasks of the join."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hub = spark.range(2, 200_000, 1, 8).selectExpr("id AS a", "1L AS b")
        linked = large_star(hub)
        assert len(linked.collect()) == 199_998
        linked.explain()
        assert "skew=true" in capsys.readouterr().out
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("case",["chain", "shuffled_chain", "random", "self_loops"])
def test_components_match_union_find(spark, case):
    rng = random.Random(7)
    if case == "chain":
        edges = [(i, i + 1) for i in range(1, 300)]
    elif case == "shuffled_chain":
        order = list(range(1, 300))
        rng.shuffle(order)
        edges = list(zip(order, order[1:]))
    elif case == "random":
        edges = [(rng.randrange(500), rng.randrange(500)) for _ in range(400)]
    else:
        edges = [(1, 1), (2, 3), (3, 3), (4, 2)]
    df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = {n: c for n, c in union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == expected
