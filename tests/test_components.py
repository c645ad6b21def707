"""Connected components against a union-find computed in plain Python."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from resalytics.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def graphs():
    rng = random.Random(11)
    names = [f"u{rng.randint(0, 40)}" for _ in range(120)]
    yield "random", [(rng.choice(names), rng.choice(names)) for _ in range(70)]
    # A path is the slowest case for label propagation; the star rounds halve it.
    yield "long path", [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    # One hub holding most edges, a self-loop, a repeated edge and NULL ends.
    hub = [("hub", f"x{i:02d}") for i in range(40)]
    yield "hub", hub + [("a", "a"), ("b", "c"), ("c", "b"), (None, "q"), ("r", None), ("x03", "y")]
    yield "empty", []


@pytest.mark.parametrize("name,edges", list(graphs()), ids=[g[0] for g in graphs()])
def test_components_match_union_find(spark, name, edges):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from([f"n{i}" for i in range(12)] + [None]), st.sampled_from([f"n{i}" for i in range(12)])),
        max_size=25,
    )
)
def test_components_property(spark, edges):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)
