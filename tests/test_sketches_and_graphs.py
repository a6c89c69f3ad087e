"""Heavy hitters and connected components against brute force on built rows."""

from __future__ import annotations

import random
from collections import Counter

from dwellspark.operators.components import component_sizes, connected_components, link_components
from dwellspark.operators.sketches import heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    values = ["hot"] * 6000 + ["warm"] * 250 + ["mild"] * 120 + ["cool"] * 40
    values += [f"v{rng.randrange(3000)}" for _ in range(11590)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "link string").repartition(6)
    n = len(values)
    exact = Counter(values)
    got = {r["link"]: r["est_rows"] for r in heavy_hitters(df, "link", 0.01, 0.001).collect()}
    for value, count in exact.items():
        if count >= 0.01 * n:
            assert value in got
    for value, est in got.items():
        assert exact[value] >= 0.005 * n
        assert abs(exact[value] - est) <= 0.001 * n


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for node, group in edges:
        find(node)
        by_group.setdefault(group, []).append(node)
    for nodes in by_group.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    return {node: (min(ms), len(ms)) for ms in members.values() for node in ms}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # A long chain needs many rounds; random groups add branching; singletons stay alone.
    edges = [(f"c{i:03d}", f"g{i}") for i in range(40)] + [(f"c{i + 1:03d}", f"g{i}") for i in range(40)]
    edges += [(f"n{rng.randrange(200):03d}", f"r{rng.randrange(150)}") for _ in range(300)]
    edges += [("z", "solo"), ("z", "solo")]
    df = spark.createDataFrame(edges, "link string, grp string")
    got = {r["link"]: (r["component"], r["component_size"]) for r in component_sizes(connected_components(df, "link", "grp"), "link").collect()}
    assert got == union_find(edges)


def test_long_chain_settles_without_a_round_limit(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(7, 7), (2000, 2000), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in link_components(chain, "a", "b").collect()}
    assert got == {**dict.fromkeys(range(1001), 0), 2000: 2000}


def test_no_links_give_no_components(spark):
    assert link_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []
